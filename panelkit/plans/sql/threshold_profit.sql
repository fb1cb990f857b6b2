SELECT model_id, foto_mes, count(*) AS n_rows, count(*) FILTER (hit) AS positives,
    count(*) FILTER (prob > 0.025) AS contacts,
    count(*) FILTER (prob > 0.025 AND hit) AS hits,
    sum(if(prob > 0.025, ganancia, 0))::BIGINT AS profit,
    count(*) FILTER (prob >= 0.025) AS contacts_inclusive,
    sum(if(prob >= 0.025, ganancia, 0))::BIGINT AS profit_inclusive
FROM ($_judged_scores)
GROUP BY model_id, foto_mes
