WITH grid AS (
    SELECT numero_de_cliente, unnest((SELECT list(DISTINCT foto_mes) FROM customer_months)) AS foto_mes
    FROM (SELECT DISTINCT numero_de_cliente FROM customer_months)
), flags AS (
    SELECT numero_de_cliente, foto_mes, coalesce(present, 0) AS mes_0,
        lead(coalesce(present, 0), 1) OVER months AS mes_1,
        lead(coalesce(present, 0), 2) OVER months AS mes_2
    FROM grid LEFT JOIN (SELECT *, 1 AS present FROM customer_months) USING (numero_de_cliente, foto_mes)
    WINDOW months AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
)
SELECT *,
    CASE
        WHEN mes_0 = 0 OR mes_1 IS NULL THEN NULL
        WHEN mes_1 = 0 THEN 'BAJA+1'
        WHEN mes_2 = 0 THEN 'BAJA+2'
        WHEN mes_2 = 1 THEN 'CONTINUA'
    END AS clase_ternaria
FROM flags
