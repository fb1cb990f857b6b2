SELECT *
FROM (SELECT DISTINCT * FROM segment_members WHERE segment_no IS NOT NULL)
JOIN ($_labelled) USING (numero_de_cliente, foto_mes)
