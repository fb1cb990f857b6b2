WITH departures AS (
    SELECT numero_de_cliente, segment_no, foto_mes // 100 * 12 + foto_mes % 100 + 2 AS leaving
    FROM ($_members) WHERE clase_ternaria = 'BAJA+2'
)
SELECT segment_no, foto_mes // 100 * 12 + foto_mes % 100 - leaving AS meses_hasta_baja, count(*) AS n_rows,
    avg(mcomisiones) AS mean_mcomisiones, avg(ctrx_quarter) AS mean_ctrx_quarter,
    avg(mcuentas_saldo) AS mean_mcuentas_saldo
FROM departures JOIN customer_months USING (numero_de_cliente)
WHERE meses_hasta_baja < 0
GROUP BY ALL
