SELECT numero_de_cliente, foto_mes,
    (ctrx_quarter - avg(ctrx_quarter) OVER peers) / nullif(stddev(ctrx_quarter) OVER peers, 0) AS ctrx_quarter_z,
    ln(if(ctrx_quarter > -1, ctrx_quarter + 1, NULL)) AS ctrx_quarter_log,
    (mcuentas_saldo - avg(mcuentas_saldo) OVER peers) / nullif(stddev(mcuentas_saldo) OVER peers, 0) AS mcuentas_saldo_z,
    ln(if(mcuentas_saldo > -1, mcuentas_saldo + 1, NULL)) AS mcuentas_saldo_log,
    (mpayroll - avg(mpayroll) OVER peers) / nullif(stddev(mpayroll) OVER peers, 0) AS mpayroll_z,
    ln(if(mpayroll > -1, mpayroll + 1, NULL)) AS mpayroll_log
FROM customer_months
WINDOW peers AS (PARTITION BY foto_mes)
