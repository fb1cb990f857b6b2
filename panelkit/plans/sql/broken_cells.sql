SELECT feature, foto_mes, n_rows, n_null,
    count(*) FILTER (n_zero + n_null < n_rows) OVER (PARTITION BY feature) AS healthy_months
FROM ($stream_quality_monitor)
QUALIFY broken
