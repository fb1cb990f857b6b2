SELECT *, ntile(5) OVER (PARTITION BY search_id, parameter_name ORDER BY value, line_no) AS bin_no
FROM (
    SELECT DISTINCT search_id, line_no, metrica, num_iterations::DOUBLE AS num_iterations, learning_rate,
        feature_fraction, min_data_in_leaf::DOUBLE AS min_data_in_leaf, num_leaves::DOUBLE AS num_leaves
    FROM search_log WHERE metrica IS NOT NULL
) UNPIVOT (value FOR parameter_name IN (COLUMNS(* EXCLUDE (search_id, line_no, metrica))))
