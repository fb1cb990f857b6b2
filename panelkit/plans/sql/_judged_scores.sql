SELECT model_id, foto_mes, numero_de_cliente, prob, clase_ternaria, hit, ganancia
FROM (SELECT DISTINCT * FROM model_scores) JOIN ($_settled) USING (numero_de_cliente, foto_mes)
