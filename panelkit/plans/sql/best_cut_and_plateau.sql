WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY model_id, foto_mes) AS n_rows, (1000 * n_rows + 161999) // 162000 AS half
    FROM ($gain_curve)
), smoothed AS (
    SELECT *, if(count(*) OVER around = 2 * half + 1, avg(gan_acum) OVER around, NULL) AS plateau
    FROM sized
    WINDOW around AS (PARTITION BY model_id, foto_mes ORDER BY position ROWS BETWEEN half PRECEDING AND half FOLLOWING)
)
SELECT model_id, foto_mes, n_rows, max(gan_acum) AS best_profit,
    first(position ORDER BY gan_acum DESC, position) AS best_position,
    first(prob ORDER BY gan_acum DESC, position) AS best_prob,
    max(plateau) AS plateau_profit,
    first(position ORDER BY plateau DESC, position) FILTER (plateau IS NOT NULL) AS plateau_position
FROM smoothed
GROUP BY model_id, foto_mes, n_rows
