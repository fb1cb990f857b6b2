SELECT experimento, foto_mes, cut, count(*) AS replicates, avg(gan_acum) AS mean_profit,
    min(gan_acum) AS min_profit, max(gan_acum) AS max_profit,
    row_number() OVER (PARTITION BY experimento, foto_mes ORDER BY avg(gan_acum) DESC, cut) = 1 AS is_best
FROM (SELECT *, unnest(range(10500, 12001, 500)) AS cut FROM ($_replicate_curves))
WHERE position = (cut * n_rows + 161999) // 162000
GROUP BY experimento, foto_mes, cut
