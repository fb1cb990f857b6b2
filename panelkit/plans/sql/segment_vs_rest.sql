WITH cells AS (
    SELECT foto_mes, segment_no, unnest(['mcaja_ahorro', 'mpasivos_margen']) AS feature,
        unnest([mcaja_ahorro, mpasivos_margen]) AS value, true AS is_row
    FROM ($_members)
), sides AS (
    SELECT DISTINCT foto_mes, segment_no, feature, unnest(['segment', 'rest']) AS side FROM cells
)
SELECT sides.*, $_description
FROM sides LEFT JOIN cells
    ON cells.foto_mes = sides.foto_mes AND cells.feature = sides.feature
    AND (cells.segment_no = sides.segment_no) = (side = 'segment')
GROUP BY ALL
