WITH scores AS (
    SELECT numero_de_cliente, foto_mes, avg(prob) AS score FROM (SELECT DISTINCT * FROM model_scores) GROUP BY ALL
)
SELECT foto_mes, segment_no, count(*) AS members, count(*) FILTER (clase_ternaria = 'CONTINUA') AS stayers,
    count(*) FILTER (clase_ternaria LIKE 'BAJA%') AS leavers, avg(score) AS mean_prob,
    median(ctrx_quarter) AS median_ctrx_quarter, median(mcaja_ahorro) AS median_mcaja_ahorro,
    median(mpasivos_margen) AS median_mpasivos_margen, median(mcuentas_saldo) AS median_mcuentas_saldo,
    median(mpayroll) AS median_mpayroll
FROM ($_members) LEFT JOIN scores USING (numero_de_cliente, foto_mes)
GROUP BY foto_mes, segment_no
