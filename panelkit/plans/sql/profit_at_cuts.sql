WITH sized AS (SELECT *, count(*) OVER (PARTITION BY model_id, foto_mes) AS n_rows FROM ($gain_curve))
SELECT model_id, foto_mes, cut, position AS contacts, (gan_acum + 20000 * position) // 800000 AS hits,
    gan_acum AS profit, prob AS last_prob
FROM (SELECT *, unnest(range(6000, 19001, 500)) AS cut FROM sized)
WHERE position = (cut * n_rows + 161999) // 162000
