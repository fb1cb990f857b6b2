WITH cells AS (
    SELECT day, feature, value, CASE WHEN day + 2 <= max(day) OVER () THEN clase_ternaria = 'BAJA+2' END AS hit
    FROM (SELECT day, clase_ternaria, n_events::DOUBLE AS n_events, purchase_value FROM ($daily_churn_panel))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (n_events, purchase_value))
),
counts AS (
    SELECT day, feature, count(*) AS n_rows, count(*) - count(value) AS n_null, count(*) FILTER (value = 0) AS n_zero,
        avg(hit::INT) FILTER (value IS NULL) AS null_hit_rate
    FROM cells GROUP BY day, feature
),
areas AS (
    SELECT day, feature, avg((sign(leaver.value - other.value) + 1) / 2) AS auc
    FROM cells leaver JOIN cells other USING (day, feature) WHERE leaver.hit AND NOT other.hit GROUP BY day, feature
)
SELECT day, feature, n_rows, n_null, n_zero, 100 * n_null / n_rows AS null_pct, 100 * n_zero / n_rows AS zero_pct,
    n_zero > 0 AND n_zero + n_null = n_rows AS broken, auc, null_hit_rate,
    auc - first_value(auc) OVER (PARTITION BY feature ORDER BY day) AS auc_shift
FROM counts LEFT JOIN areas USING (day, feature)
