WITH days AS (
    SELECT user_id, ts::DATE AS day, count(*) AS n_events,
        sum(value) FILTER (event_type = 'purchase' AND isfinite(value)) AS purchase_value
    FROM (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) GROUP BY ALL
),
labelled AS (
    SELECT now.*, row_number() OVER (PARTITION BY now.user_id ORDER BY now.day) AS step,
        CASE
            WHEN now.day = (SELECT max(day) FROM days) THEN NULL
            WHEN one_on.day IS NULL THEN 'BAJA+1'
            WHEN now.day + 1 = (SELECT max(day) FROM days) THEN NULL
            WHEN two_on.day IS NULL THEN 'BAJA+2'
            ELSE 'CONTINUA'
        END AS clase_ternaria
    FROM days now
    LEFT JOIN days one_on ON one_on.user_id = now.user_id AND one_on.day = now.day + 1
    LEFT JOIN days two_on ON two_on.user_id = now.user_id AND two_on.day = now.day + 2
)
SELECT user_id, day, clase_ternaria, n_events, purchase_value,
    lag(n_events, 1) OVER history AS n_events_lag1,
    lag(n_events, 2) OVER history AS n_events_lag2,
    n_events - n_events_lag1 AS n_events_delta1,
    n_events - n_events_lag2 AS n_events_delta2,
    nullif(regr_slope(n_events, step) OVER recent, 'NaN') AS n_events_tend6,
    lag(purchase_value, 1) OVER history AS purchase_value_lag1,
    lag(purchase_value, 2) OVER history AS purchase_value_lag2,
    purchase_value - purchase_value_lag1 AS purchase_value_delta1,
    purchase_value - purchase_value_lag2 AS purchase_value_delta2,
    nullif(regr_slope(purchase_value, step) OVER recent, 'NaN') AS purchase_value_tend6
FROM labelled
WINDOW history AS (PARTITION BY user_id ORDER BY day), recent AS (PARTITION BY user_id ORDER BY day ROWS 5 PRECEDING)
