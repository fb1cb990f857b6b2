WITH totals AS (
    SELECT foto_mes, threshold, count(*) FILTER (ctrx_quarter < threshold) AS contacts,
        count(*) FILTER (ctrx_quarter < threshold AND hit) AS hits,
        sum(if(ctrx_quarter < threshold, ganancia, 0))::BIGINT AS profit
    FROM (SELECT foto_mes, ctrx_quarter, hit, ganancia, unnest(range(33)) AS threshold FROM ($_settled))
    GROUP BY foto_mes, threshold
)
SELECT *, row_number() OVER (PARTITION BY foto_mes ORDER BY profit DESC, threshold) = 1 AS is_best FROM totals
