SELECT foto_mes,
    count(*) FILTER (clase_ternaria = 'CONTINUA') AS continua,
    count(*) FILTER (clase_ternaria = 'BAJA+1') AS baja_1,
    count(*) FILTER (clase_ternaria = 'BAJA+2') AS baja_2,
    count(*) FILTER (clase_ternaria IS NULL) AS unlabelled,
    count(*) AS n_rows
FROM ($churn_labels)
GROUP BY foto_mes
