SELECT numero_de_cliente, foto_mes,
    greatest(master_fvencimiento, visa_fvencimiento) AS tc_fvencimiento_mayor,
    least(master_fvencimiento, visa_fvencimiento) AS tc_fvencimiento_menor,
    coalesce(master_msaldototal, 0) + coalesce(visa_msaldototal, 0) AS tc_saldo_total,
    tc_saldo_total / nullif(coalesce(master_mlimitecompra, 0) + coalesce(visa_mlimitecompra, 0), 0) AS tc_uso,
    row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes) AS observed_months,
    avg(ctrx_quarter) OVER recent AS ctrx_quarter_media_3,
    min(ctrx_quarter) OVER recent AS ctrx_quarter_min_3,
    max(ctrx_quarter) OVER recent AS ctrx_quarter_max_3,
    nullif(regr_slope(ctrx_quarter, cliente_antiguedad) OVER recent, 'NaN') AS ctrx_quarter_slope_3,
    nullif(regr_slope(active_quarter, cliente_antiguedad) OVER recent, 'NaN') AS active_quarter_slope_3,
    nullif(regr_slope(cliente_vip, cliente_antiguedad) OVER recent, 'NaN') AS cliente_vip_slope_3,
    nullif(regr_slope(internet, cliente_antiguedad) OVER recent, 'NaN') AS internet_slope_3,
    nullif(regr_slope(cliente_edad, cliente_antiguedad) OVER recent, 'NaN') AS cliente_edad_slope_3,
    nullif(regr_slope(cliente_antiguedad, cliente_antiguedad) OVER recent, 'NaN') AS cliente_antiguedad_slope_3,
    nullif(regr_slope(mrentabilidad, cliente_antiguedad) OVER recent, 'NaN') AS mrentabilidad_slope_3
FROM customer_months
WINDOW recent AS (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS 3 PRECEDING)
