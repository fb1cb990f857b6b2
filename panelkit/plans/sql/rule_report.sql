WITH selected AS (
    SELECT foto_mes, hit, ganancia,
        unnest(['everybody', 'ctrx_lt_20', 'ctrx_lt_4', 'ctrx_and_margin']) AS rule_name,
        unnest([true, ctrx_quarter < 20, ctrx_quarter < 4, ctrx_quarter < 18 AND mpasivos_margen < 29.8]) AS chosen
    FROM ($_settled)
)
SELECT foto_mes, rule_name, count(*) FILTER (chosen) AS contacts, count(*) FILTER (chosen AND hit) AS hits,
    hits / nullif(contacts, 0) AS hit_rate, hit_rate / nullif(avg(hit::INT), 0) AS lift,
    sum(if(chosen, ganancia, 0))::BIGINT AS profit
FROM selected
GROUP BY foto_mes, rule_name
