SELECT * FROM customer_months JOIN ($churn_labels) USING (numero_de_cliente, foto_mes)
