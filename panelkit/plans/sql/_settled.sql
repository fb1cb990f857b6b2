SELECT *, clase_ternaria = 'BAJA+2' AS hit, if(clase_ternaria = 'BAJA+2', 780000, -20000)::BIGINT AS ganancia
FROM ($_labelled)
QUALIFY foto_mes // 100 * 12 + foto_mes % 100 + 2 <= max(foto_mes // 100 * 12 + foto_mes % 100) OVER ()
