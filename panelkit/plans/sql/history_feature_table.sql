WITH base AS (
    SELECT *, foto_mes % 100 AS kmes,
        ctrx_quarter::DOUBLE * CASE cliente_antiguedad WHEN 1 THEN 5 WHEN 2 THEN 2 WHEN 3 THEN 1.2 ELSE 1 END
            AS ctrx_quarter_normalizado,
        mpayroll / nullif(cliente_edad, 0) AS mpayroll_sobre_edad,
        row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes) AS step
    FROM ($_labelled)
)
SELECT numero_de_cliente, foto_mes, clase_ternaria, kmes, ctrx_quarter_normalizado, mpayroll_sobre_edad,
    lag(ctrx_quarter_normalizado, 1) OVER history AS ctrx_quarter_normalizado_lag1,
    lag(ctrx_quarter_normalizado, 2) OVER history AS ctrx_quarter_normalizado_lag2,
    ctrx_quarter_normalizado - ctrx_quarter_normalizado_lag1 AS ctrx_quarter_normalizado_delta1,
    ctrx_quarter_normalizado - ctrx_quarter_normalizado_lag2 AS ctrx_quarter_normalizado_delta2,
    nullif(regr_slope(ctrx_quarter_normalizado, step) OVER recent, 'NaN') AS ctrx_quarter_normalizado_tend6,
    lag(mcuentas_saldo, 1) OVER history AS mcuentas_saldo_lag1,
    lag(mcuentas_saldo, 2) OVER history AS mcuentas_saldo_lag2,
    mcuentas_saldo - mcuentas_saldo_lag1 AS mcuentas_saldo_delta1,
    mcuentas_saldo - mcuentas_saldo_lag2 AS mcuentas_saldo_delta2,
    nullif(regr_slope(mcuentas_saldo, step) OVER recent, 'NaN') AS mcuentas_saldo_tend6,
    lag(master_finiciomora, 1) OVER history AS master_finiciomora_lag1,
    lag(master_finiciomora, 2) OVER history AS master_finiciomora_lag2,
    master_finiciomora - master_finiciomora_lag1 AS master_finiciomora_delta1,
    master_finiciomora - master_finiciomora_lag2 AS master_finiciomora_delta2,
    nullif(regr_slope(master_finiciomora, step) OVER recent, 'NaN') AS master_finiciomora_tend6
FROM base
WINDOW history AS (PARTITION BY numero_de_cliente ORDER BY foto_mes),
    recent AS (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS 5 PRECEDING)
