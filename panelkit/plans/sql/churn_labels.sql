WITH indexed AS (
    SELECT numero_de_cliente, foto_mes, foto_mes // 100 * 12 + foto_mes % 100 AS step FROM customer_months
)
SELECT now.numero_de_cliente, now.foto_mes,
    CASE
        WHEN now.step = (SELECT max(step) FROM indexed) THEN NULL
        WHEN one_on.step IS NULL THEN 'BAJA+1'
        WHEN now.step + 1 = (SELECT max(step) FROM indexed) THEN NULL
        WHEN two_on.step IS NULL THEN 'BAJA+2'
        ELSE 'CONTINUA'
    END AS clase_ternaria
FROM indexed now
LEFT JOIN indexed one_on ON one_on.numero_de_cliente = now.numero_de_cliente AND one_on.step = now.step + 1
LEFT JOIN indexed two_on ON two_on.numero_de_cliente = now.numero_de_cliente AND two_on.step = now.step + 2
