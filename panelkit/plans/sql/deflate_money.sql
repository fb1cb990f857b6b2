SELECT numero_de_cliente, customer_months.foto_mes,
    if(ipc > 0, mcuentas_saldo / ipc, NULL) AS mcuentas_saldo_ipc,
    if(dolar_oficial > 0, mcuentas_saldo / dolar_oficial, NULL) AS mcuentas_saldo_dolar_oficial,
    if(dolar_blue > 0, mcuentas_saldo / dolar_blue, NULL) AS mcuentas_saldo_dolar_blue,
    if(uva > 0, mcuentas_saldo / uva, NULL) AS mcuentas_saldo_uva,
    if(ipc > 0, mpayroll / ipc, NULL) AS mpayroll_ipc,
    if(ipc > 0, mrentabilidad / ipc, NULL) AS mrentabilidad_ipc,
    if(ipc > 0, visa_msaldototal / ipc, NULL) AS visa_msaldototal_ipc
FROM customer_months LEFT JOIN price_index USING (foto_mes)
