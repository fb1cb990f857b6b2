SELECT search_id, line_no, metrica, num_iterations, learning_rate, feature_fraction, min_data_in_leaf, num_leaves,
    round_even(min_data_in_leaf / undersampling, 0)::BIGINT AS final_min_data_in_leaf
FROM search_log
WHERE metrica IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY metrica DESC, line_no) = 1
