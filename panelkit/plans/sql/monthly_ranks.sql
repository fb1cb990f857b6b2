SELECT numero_de_cliente, foto_mes,
    percent_rank() OVER by_tenure AS relative_rank,
    cume_dist() OVER by_tenure AS cumulative_share,
    ntile(4) OVER untied AS quartile,
    ntile(10) OVER untied AS decile
FROM customer_months
WINDOW by_tenure AS (PARTITION BY foto_mes ORDER BY cliente_antiguedad NULLS LAST),
    untied AS (PARTITION BY foto_mes ORDER BY cliente_antiguedad NULLS LAST, numero_de_cliente)
