SELECT experimento, foto_mes, meta_modelo, row_number() OVER ranking AS position,
    (sum(ganancia) OVER ranking)::BIGINT AS gan_acum,
    count(*) OVER (PARTITION BY experimento, foto_mes, meta_modelo) AS n_rows
FROM (
    SELECT experimento, foto_mes, meta_modelo, numero_de_cliente, ganancia, round(avg(prob), 12) AS score
    FROM ($_judged_scores) JOIN model_runs USING (model_id) GROUP BY ALL
)
WINDOW ranking AS (PARTITION BY experimento, foto_mes, meta_modelo ORDER BY score DESC NULLS LAST, numero_de_cliente)
