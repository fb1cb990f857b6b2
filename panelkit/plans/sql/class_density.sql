WITH tenures AS (
    SELECT foto_mes, clase_ternaria, cliente_antiguedad::DOUBLE AS value FROM ($_labelled)
    WHERE clase_ternaria IS NOT NULL AND cliente_antiguedad IS NOT NULL
), grid AS (
    SELECT foto_mes, clase_ternaria, min(value) AS low, max(value) AS high, unnest(range(512)) AS point_no,
        0.9 * pow(count(*), -0.2)
            * least(stddev(value), nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0) / 1.34)
            AS bandwidth
    FROM tenures GROUP BY foto_mes, clase_ternaria HAVING min(value) < max(value)
), points AS (
    SELECT *, low + (high - low) * point_no / 511 AS x FROM grid
)
SELECT foto_mes, clase_ternaria, point_no, bandwidth, x,
    avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
FROM points JOIN tenures USING (foto_mes, clase_ternaria)
GROUP BY ALL
