SELECT model_id, foto_mes, numero_de_cliente, prob, row_number() OVER ranking AS position, ganancia,
    (sum(ganancia) OVER ranking)::BIGINT AS gan_acum
FROM ($_judged_scores)
WINDOW ranking AS (PARTITION BY model_id, foto_mes ORDER BY prob DESC NULLS LAST, numero_de_cliente)
