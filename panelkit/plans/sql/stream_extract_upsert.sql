SELECT numero_de_cliente, foto_mes, file_id, line_no, ctrx_quarter, mcuentas_saldo,
    count(*) OVER (PARTITION BY numero_de_cliente, foto_mes) AS versions
FROM ($ingest_extracts)
JOIN (SELECT DISTINCT file_id, line_no, delivered_at FROM extract_lines) USING (file_id, line_no)
WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY numero_de_cliente, foto_mes ORDER BY delivered_at DESC, file_id DESC, line_no DESC
) = 1
