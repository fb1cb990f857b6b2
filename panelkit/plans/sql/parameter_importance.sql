WITH trials AS (
    SELECT *, avg(metrica) OVER (PARTITION BY search_id) AS overall,
        count(DISTINCT metrica) OVER (PARTITION BY search_id) > 1 AS varies
    FROM ($_binned_trials)
)
SELECT search_id, parameter_name, bin_no, count(*) AS trials, min(value) AS low, max(value) AS high,
    avg(metrica) AS mean_metrica,
    if(varies, sum(count(*) * pow(avg(metrica) - overall, 2)) OVER bins
        / sum(sum(pow(metrica - overall, 2))) OVER bins, NULL) AS variance_share
FROM trials
GROUP BY search_id, parameter_name, bin_no, overall, varies
WINDOW bins AS (PARTITION BY search_id, parameter_name)
