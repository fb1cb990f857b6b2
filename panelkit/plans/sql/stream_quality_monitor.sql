SELECT foto_mes, feature, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(*) FILTER (value = 0) AS n_zero, 100 * n_null / n_rows AS null_pct, 100 * n_zero / n_rows AS zero_pct,
    coalesce(bool_and(value = 0), false) AS broken
FROM ($_cells)
GROUP BY foto_mes, feature
