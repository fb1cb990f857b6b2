WITH ranked AS (
    SELECT *, clase_ternaria <> 'CONTINUA' AS leaves, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM ($_judged_scores) WHERE prob IS NOT NULL
    WINDOW rising AS (PARTITION BY model_id, foto_mes ORDER BY prob)
)
SELECT model_id, foto_mes, count(*) AS n_rows,
    count(*) FILTER (leaves AND NOT hit) AS n_baja1, count(*) FILTER (hit) AS n_baja2,
    (avg(midrank) FILTER (hit) - (n_baja2 + 1) / 2) / nullif(n_rows - n_baja2, 0) AS auc_baja2,
    (avg(midrank) FILTER (leaves) - (n_baja1 + n_baja2 + 1) / 2) / nullif(n_rows - n_baja1 - n_baja2, 0) AS auc_any
FROM ranked
GROUP BY model_id, foto_mes
