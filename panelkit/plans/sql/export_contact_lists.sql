WITH means AS (
    SELECT experimento, foto_mes, numero_de_cliente, count(prob) AS models, round(avg(prob), 12) AS prob
    FROM (SELECT DISTINCT * FROM model_scores) JOIN model_runs USING (model_id)
    GROUP BY experimento, foto_mes, numero_de_cliente
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY experimento, foto_mes) AS n_rows,
        row_number() OVER (PARTITION BY experimento, foto_mes ORDER BY prob DESC NULLS LAST, numero_de_cliente)
            AS position
    FROM means
)
SELECT * EXCLUDE (n_rows),
    list_min([cut FOR cut IN range(9000, 13001, 500) IF position <= (cut * n_rows + 161999) // 162000]) AS first_cut
FROM ranked
