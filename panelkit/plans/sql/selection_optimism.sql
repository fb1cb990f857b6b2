SELECT semilla, cp, maxdepth, minsplit, minbucket, ganancia_test AS own_profit,
    count(*) OVER rivals AS other_runs, avg(ganancia_test) OVER rivals AS others_mean,
    own_profit - others_mean AS optimism
FROM (SELECT DISTINCT * FROM grid_log WHERE ganancia_test IS NOT NULL)
WINDOW rivals AS (
    PARTITION BY cp, maxdepth, minsplit, minbucket
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY row_number() OVER (PARTITION BY semilla ORDER BY ganancia_test DESC, cp, maxdepth, minsplit, minbucket) = 1
