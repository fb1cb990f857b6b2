WITH trials AS (
    SELECT DISTINCT *, epoch(strptime(replace(fecha, '.', ' '), '%Y%m%d %H%M%S'))::BIGINT AS logged FROM search_log
)
SELECT search_id, line_no, logged - min(logged) OVER (PARTITION BY search_id) AS elapsed_s,
    max(metrica) OVER so_far AS metrica_mejor,
    metrica IS NOT NULL AND coalesce(metrica > max(metrica) OVER earlier, true) AS improved,
    if(metrica IS NULL, NULL, row_number() OVER (PARTITION BY search_id ORDER BY metrica DESC NULLS LAST, line_no))
        AS trial_rank,
    coalesce(iter <= lag(iter) OVER so_far, false) AS restarted
FROM trials
WINDOW so_far AS (PARTITION BY search_id ORDER BY line_no),
    earlier AS (PARTITION BY search_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
