WITH layout AS (
    SELECT cid + 1 AS field_no, name, type FROM pragma_table_info('customer_months')
), split AS (
    SELECT DISTINCT file_id, line_no,
        string_split(coalesce(raw_line, ''), if(ends_with(file_name, '.tsv'), chr(9), ',')) AS pieces
    FROM extract_lines
), fields AS (
    SELECT file_id, line_no, trim(unnest(pieces), ' ' || chr(13)) AS field, generate_subscripts(pieces, 1) AS field_no
    FROM split
), typed AS (
    SELECT *, field_no > 2 AND field IN ('', 'NA', 'NaN', 'Inf', '-Inf') AS is_missing,
        CASE
            WHEN field_no = 1 THEN regexp_full_match(field, '[0-9]{1,18}')
            WHEN field_no = 2 THEN regexp_full_match(field, '[0-9]{4}(0[1-9]|1[0-2])')
            WHEN type = 'INTEGER' THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS INT) IS NOT NULL
            ELSE regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        END AS is_valid
    FROM fields LEFT JOIN layout USING (field_no)
), verdicts AS (
    SELECT file_id, line_no,
        CASE
            WHEN bool_or(field_no = 1 AND field = 'numero_de_cliente') THEN 'header'
            WHEN count(*) <> 154 THEN 'field_count'
            WHEN bool_or(field_no <= 2 AND NOT is_valid) THEN 'bad_key'
            WHEN bool_or(NOT is_valid AND NOT is_missing) THEN 'bad_value'
            ELSE 'ok'
        END AS status
    FROM typed GROUP BY ALL
)
SELECT file_id, line_no, status,
    max(field) FILTER (status = 'ok' AND field_no = 1)::BIGINT AS numero_de_cliente,
    max(field) FILTER (status = 'ok' AND field_no = 2)::INT AS foto_mes,
    max(field) FILTER (status = 'ok' AND is_valid AND name = 'ctrx_quarter')::INT AS ctrx_quarter,
    max(field) FILTER (status = 'ok' AND is_valid AND name = 'mcuentas_saldo')::DOUBLE AS mcuentas_saldo,
    sum(is_missing::INT) FILTER (status = 'ok')::INT AS null_features
FROM typed JOIN verdicts USING (file_id, line_no)
GROUP BY ALL
