SELECT foto_mes, feature, $_description
FROM (SELECT *, true AS is_row FROM ($_cells))
GROUP BY foto_mes, feature
