WITH ranged AS (
    SELECT *, min(value) OVER (PARTITION BY feature) AS lowest, max(value) OVER (PARTITION BY feature) - lowest AS span
    FROM ($_cells) WHERE value IS NOT NULL
), binned AS (
    SELECT *, if(span = 0, 1, least(floor(20 * (value - lowest) / span) + 1, 20))::INT AS bin_no FROM ranged
)
SELECT feature, foto_mes, bin_no, lowest + span * (bin_no - 1) / 20 AS low, lowest + span * bin_no / 20 AS high,
    count(*) AS n_values
FROM binned
GROUP BY feature, foto_mes, bin_no, lowest, span
