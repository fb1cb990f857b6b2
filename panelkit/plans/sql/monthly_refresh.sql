WITH merged AS (
    SELECT numero_de_cliente, foto_mes, foto_mes // 100 * 12 + foto_mes % 100 AS step,
        CASE WHEN winner.versions IS NULL THEN 'kept' WHEN is_stored THEN 'updated' ELSE 'inserted' END AS merge_action,
        if(merge_action = 'kept', earlier.ctrx_quarter, winner.ctrx_quarter) AS ctrx_quarter,
        if(merge_action = 'kept', earlier.mcuentas_saldo, winner.mcuentas_saldo) AS mcuentas_saldo,
        earlier.clase_ternaria AS clase_before
    FROM (SELECT *, true AS is_stored FROM ($_labelled)) earlier
    FULL JOIN ($stream_extract_upsert) winner USING (numero_de_cliente, foto_mes)
)
SELECT numero_de_cliente, foto_mes, merge_action, ctrx_quarter, mcuentas_saldo,
    ctrx_quarter::BIGINT - lag(ctrx_quarter) OVER history AS ctrx_quarter_delta1, clase_before,
    CASE
        WHEN step = max(step) OVER () THEN NULL
        WHEN lead(step, 1) OVER history IS DISTINCT FROM step + 1 THEN 'BAJA+1'
        WHEN step + 1 = max(step) OVER () THEN NULL
        WHEN lead(step, 2) OVER history IS DISTINCT FROM step + 2 THEN 'BAJA+2'
        ELSE 'CONTINUA'
    END AS clase_ternaria
FROM merged
WINDOW history AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
