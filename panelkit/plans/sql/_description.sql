count(value) AS n_values, count(is_row) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct,
avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
