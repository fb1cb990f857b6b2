WITH checked AS (
    SELECT *, foto_mes // 100 * 12 + foto_mes % 100 AS step,
        bool_and(mrentabilidad = 0) OVER (PARTITION BY foto_mes) AS mrentabilidad_broken,
        if(mrentabilidad_broken, NULL, mrentabilidad::DOUBLE) AS mrentabilidad_nulled,
        bool_and(mcomisiones = 0) OVER (PARTITION BY foto_mes) AS mcomisiones_broken,
        if(mcomisiones_broken, NULL, mcomisiones::DOUBLE) AS mcomisiones_nulled,
        bool_and(ctrx_quarter = 0) OVER (PARTITION BY foto_mes) AS ctrx_quarter_broken,
        if(ctrx_quarter_broken, NULL, ctrx_quarter::DOUBLE) AS ctrx_quarter_nulled,
        bool_and(ccajas_otras = 0) OVER (PARTITION BY foto_mes) AS ccajas_otras_broken,
        if(ccajas_otras_broken, NULL, ccajas_otras::DOUBLE) AS ccajas_otras_nulled
    FROM customer_months
)
SELECT now.numero_de_cliente, now.foto_mes,
    now.mrentabilidad_nulled,
    if(now.mrentabilidad_broken, (earlier.mrentabilidad_nulled + later.mrentabilidad_nulled) / 2, now.mrentabilidad)
        AS mrentabilidad_interpolated,
    now.mcomisiones_nulled,
    if(now.mcomisiones_broken, (earlier.mcomisiones_nulled + later.mcomisiones_nulled) / 2, now.mcomisiones)
        AS mcomisiones_interpolated,
    now.ctrx_quarter_nulled,
    if(now.ctrx_quarter_broken, (earlier.ctrx_quarter_nulled + later.ctrx_quarter_nulled) / 2, now.ctrx_quarter)
        AS ctrx_quarter_interpolated,
    now.ccajas_otras_nulled,
    if(now.ccajas_otras_broken, (earlier.ccajas_otras_nulled + later.ccajas_otras_nulled) / 2, now.ccajas_otras)
        AS ccajas_otras_interpolated
FROM checked now
LEFT JOIN checked earlier ON earlier.numero_de_cliente = now.numero_de_cliente AND earlier.step = now.step - 1
LEFT JOIN checked later ON later.numero_de_cliente = now.numero_de_cliente AND later.step = now.step + 1
