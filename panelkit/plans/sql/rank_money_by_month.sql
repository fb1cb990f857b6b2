SELECT numero_de_cliente, foto_mes,
    CASE WHEN COLUMNS('^(master_m|visa_m|m[^a]|ma[^s]).*') IS NOT NULL THEN percent_rank() OVER (
        PARTITION BY foto_mes, COLUMNS('^(master_m|visa_m|m[^a]|ma[^s]).*') IS NULL
        ORDER BY COLUMNS('^(master_m|visa_m|m[^a]|ma[^s]).*')
    ) END AS "\0"
FROM customer_months
