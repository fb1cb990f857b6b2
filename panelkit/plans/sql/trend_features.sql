SELECT numero_de_cliente, foto_mes,
    nullif(regr_slope(ctrx_quarter, step) OVER recent, 'NaN') AS ctrx_quarter_tend6,
    if(ctrx_quarter_tend6 IS NULL, NULL, min(ctrx_quarter) OVER recent) AS ctrx_quarter_min6,
    if(ctrx_quarter_tend6 IS NULL, NULL, max(ctrx_quarter) OVER recent) AS ctrx_quarter_max6,
    if(ctrx_quarter_tend6 IS NULL, NULL, avg(ctrx_quarter) OVER recent) AS ctrx_quarter_avg6,
    if(abs(ctrx_quarter_avg6) > 1e-6, ctrx_quarter / ctrx_quarter_avg6, NULL)
        AS ctrx_quarter_ratioavg6,
    if(abs(ctrx_quarter_max6) > 1e-6, ctrx_quarter / ctrx_quarter_max6, NULL)
        AS ctrx_quarter_ratiomax6,
    nullif(regr_slope(mcuenta_corriente, step) OVER recent, 'NaN') AS mcuenta_corriente_tend6,
    if(mcuenta_corriente_tend6 IS NULL, NULL, min(mcuenta_corriente) OVER recent) AS mcuenta_corriente_min6,
    if(mcuenta_corriente_tend6 IS NULL, NULL, max(mcuenta_corriente) OVER recent) AS mcuenta_corriente_max6,
    if(mcuenta_corriente_tend6 IS NULL, NULL, avg(mcuenta_corriente) OVER recent) AS mcuenta_corriente_avg6,
    if(abs(mcuenta_corriente_avg6) > 1e-6, mcuenta_corriente / mcuenta_corriente_avg6, NULL)
        AS mcuenta_corriente_ratioavg6,
    if(abs(mcuenta_corriente_max6) > 1e-6, mcuenta_corriente / mcuenta_corriente_max6, NULL)
        AS mcuenta_corriente_ratiomax6,
    nullif(regr_slope(visa_finiciomora, step) OVER recent, 'NaN') AS visa_finiciomora_tend6,
    if(visa_finiciomora_tend6 IS NULL, NULL, min(visa_finiciomora) OVER recent) AS visa_finiciomora_min6,
    if(visa_finiciomora_tend6 IS NULL, NULL, max(visa_finiciomora) OVER recent) AS visa_finiciomora_max6,
    if(visa_finiciomora_tend6 IS NULL, NULL, avg(visa_finiciomora) OVER recent) AS visa_finiciomora_avg6,
    if(abs(visa_finiciomora_avg6) > 1e-6, visa_finiciomora / visa_finiciomora_avg6, NULL)
        AS visa_finiciomora_ratioavg6,
    if(abs(visa_finiciomora_max6) > 1e-6, visa_finiciomora / visa_finiciomora_max6, NULL)
        AS visa_finiciomora_ratiomax6
FROM (SELECT *, row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes) AS step FROM customer_months)
WINDOW recent AS (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS 5 PRECEDING)
