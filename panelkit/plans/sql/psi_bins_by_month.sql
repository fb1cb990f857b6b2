WITH cells AS MATERIALIZED ($_cells),
base AS (
    SELECT feature, list(value ORDER BY value) AS sorted, (count(*) - 1) * unnest(range(11)) AS tenths
    FROM cells WHERE foto_mes = 202102 AND value IS NOT NULL GROUP BY feature
), edges AS (
    SELECT DISTINCT feature, sorted[tenths // 10 + 1]
        + coalesce((sorted[tenths // 10 + 2] - sorted[tenths // 10 + 1]) * (tenths % 10) / 10, 0) AS low
    FROM base
), bins AS (
    SELECT feature, row_number() OVER rising AS bin_no, low, lead(low) OVER rising AS high,
        lead(low, 2) OVER rising IS NULL AS is_last
    FROM edges WINDOW rising AS (PARTITION BY feature ORDER BY low) QUALIFY high IS NOT NULL
), counted AS (
    SELECT feature, foto_mes, bin_no, low, high, count(value) AS month_values,
        count(*) FILTER (value >= low AND (value < high OR is_last AND value = high)) AS month_count
    FROM bins JOIN cells USING (feature) GROUP BY ALL
)
SELECT feature, foto_mes, bin_no, low, high,
    max(month_count) FILTER (foto_mes = 202102) OVER (PARTITION BY feature, bin_no) AS base_count,
    month_count, month_values
FROM counted
