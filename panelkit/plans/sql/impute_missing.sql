WITH training AS (SELECT * FROM customer_months WHERE foto_mes = 202102)
SELECT numero_de_cliente, foto_mes,
    coalesce(master_finiciomora, (SELECT avg(master_finiciomora) FROM training)) AS master_finiciomora_mean,
    coalesce(master_finiciomora, (SELECT median(master_finiciomora) FROM training)) AS master_finiciomora_median,
    coalesce(master_finiciomora, median(master_finiciomora) OVER peers) AS master_finiciomora_month_median,
    coalesce(master_finiciomora, -999) AS master_finiciomora_sentinel,
    coalesce(visa_mconsumototal, (SELECT avg(visa_mconsumototal) FROM training)) AS visa_mconsumototal_mean,
    coalesce(visa_mconsumototal, (SELECT median(visa_mconsumototal) FROM training)) AS visa_mconsumototal_median,
    coalesce(visa_mconsumototal, median(visa_mconsumototal) OVER peers) AS visa_mconsumototal_month_median,
    coalesce(visa_mconsumototal, -999) AS visa_mconsumototal_sentinel,
    coalesce(tmobile_app, (SELECT avg(tmobile_app) FROM training)) AS tmobile_app_mean,
    coalesce(tmobile_app, (SELECT median(tmobile_app) FROM training)) AS tmobile_app_median,
    coalesce(tmobile_app, median(tmobile_app) OVER peers) AS tmobile_app_month_median,
    coalesce(tmobile_app, -999) AS tmobile_app_sentinel
FROM customer_months
WINDOW peers AS (PARTITION BY foto_mes)
