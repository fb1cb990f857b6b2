WITH trials AS ($_binned_trials),
pairs AS (
    SELECT search_id, a.parameter_name AS parameter_a, b.parameter_name AS parameter_b,
        a.bin_no AS bin_a, b.bin_no AS bin_b, a.metrica,
        ['num_iterations', 'learning_rate', 'feature_fraction', 'min_data_in_leaf', 'num_leaves'] AS names
    FROM trials a JOIN trials b USING (search_id, line_no)
)
SELECT search_id, parameter_a, parameter_b, bin_a, bin_b, count(*) AS trials, avg(metrica) AS mean_metrica,
    max(metrica) AS best_metrica
FROM pairs
WHERE list_position(names, parameter_a) < list_position(names, parameter_b)
GROUP BY ALL
