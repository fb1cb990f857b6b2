SELECT numero_de_cliente, foto_mes,
    avg(mrentabilidad) OVER (PARTITION BY numero_de_cliente) AS avg_mrentabilidad,
    if(mrentabilidad - avg_mrentabilidad > 1e-6, 'mayor', 'menor') AS comparacion,
    lag(mrentabilidad, 1) OVER history AS mrentabilidad_menos_1,
    lag(mrentabilidad, 2) OVER history AS mrentabilidad_menos_2,
    lead(mrentabilidad, 1) OVER history AS mrentabilidad_mas_1,
    lead(mrentabilidad, 2) OVER history AS mrentabilidad_mas_2
FROM customer_months
WINDOW history AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
