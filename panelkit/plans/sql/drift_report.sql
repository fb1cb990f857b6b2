WITH rates AS (
    SELECT feature,
        max(null_pct) FILTER (foto_mes = 202102) AS null_base,
        max(null_pct) FILTER (foto_mes = 202104) AS null_current,
        abs(null_current - null_base) AS null_gap,
        max(zero_pct) FILTER (foto_mes = 202102) AS zero_base,
        max(zero_pct) FILTER (foto_mes = 202104) AS zero_current,
        abs(zero_current - zero_base) AS zero_gap
    FROM ($stream_quality_monitor) GROUP BY feature
), shares AS (
    SELECT feature, base_count / sum(base_count) OVER (PARTITION BY feature) AS expected,
        month_count / month_values AS actual
    FROM ($psi_bins_by_month) WHERE foto_mes = 202104 AND month_values > 0
), binned AS (
    SELECT feature, sum(CASE
        WHEN expected = 0 AND actual = 0 THEN 0
        WHEN expected = 0 OR actual = 0 THEN 'Infinity'::DOUBLE
        ELSE (actual - expected) * ln(actual / expected) END) AS over_bins
    FROM shares GROUP BY feature
)
SELECT rates.*, over_bins + CASE WHEN null_base > 0 AND null_current > 0
    THEN (null_current - null_base) / 100 * ln(null_current / null_base) ELSE 0 END AS psi
FROM rates LEFT JOIN binned USING (feature)
