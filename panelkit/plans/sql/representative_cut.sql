SELECT experimento, foto_mes, cut AS best_cut, mean_profit AS target, meta_modelo, position, gan_acum
FROM ($replicate_summary) JOIN ($_replicate_curves) USING (experimento, foto_mes)
WHERE is_best
QUALIFY row_number() OVER (
    PARTITION BY experimento, foto_mes ORDER BY abs(gan_acum - mean_profit), meta_modelo, position
) = 1
