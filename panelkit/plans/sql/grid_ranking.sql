SELECT cp, maxdepth, minsplit, minbucket, count(*) AS runs, avg(ganancia_test) AS mean_profit,
    stddev(ganancia_test) AS sd_profit, min(ganancia_test) AS min_profit, max(ganancia_test) AS max_profit,
    row_number() OVER (ORDER BY round(avg(ganancia_test), 2) DESC, cp, maxdepth, minsplit, minbucket) AS position,
    (SELECT count(DISTINCT semilla) FROM grid_log) - count(*) AS pending
FROM (SELECT DISTINCT * FROM grid_log WHERE ganancia_test IS NOT NULL)
GROUP BY cp, maxdepth, minsplit, minbucket
