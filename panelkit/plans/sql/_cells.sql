SELECT foto_mes, feature, value
FROM (SELECT foto_mes, COLUMNS(* EXCLUDE (numero_de_cliente, foto_mes))::DOUBLE FROM customer_months)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (foto_mes))))
