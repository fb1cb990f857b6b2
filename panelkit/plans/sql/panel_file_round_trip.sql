SELECT unnest(['csv', 'csv_gz', 'tsv']) AS file_format, column_name, count(*) AS n_rows,
    count(*) - count(value) AS n_null, min(value) AS min_value, max(value) AS max_value, sum(abs(value)) AS abs_sum
FROM (SELECT COLUMNS(*)::DOUBLE FROM customer_months) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
