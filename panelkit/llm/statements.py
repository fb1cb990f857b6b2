"""Reference DuckDB queries over views of the input tables. Tests compare the output of some corpus jobs against them."""

_SPLIT_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_SPLIT_WORDS_SQL.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT doc_id, place, word, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_SPLIT_WORDS_SQL.format(_LOWER_ASCII_SQL.format("text"))} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place:place + 3], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingles
    FROM split
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, len(shingles) AS n_shingles, min(one) AS component_id FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
),
urls AS (SELECT page_id, {_LOWER_ASCII_SQL.format("part.host")} AS host, part.path AS path FROM parts),
rules(domain, folder, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, domain || folder AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, folder)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || folder) DESC) = 1
"""

INFILLING_ROUND_TRIP_SQL = """
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens,
        len(tokens) AS n, [('0x' || sha256('1:' || doc_id)[8 * k + 1:8 * k + 8])::BIGINT FOR k IN range(4)] AS draws,
        list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts
    FROM documents
),
parts AS (
    SELECT doc_id, whole, n,
        coalesce(array_to_string(tokens[1:cuts[1]], ''), '') AS prefix,
        coalesce(array_to_string(tokens[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(tokens[cuts[2] + 1:n], ''), '') AS suffix,
        CASE
            WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM split
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(prefix)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
"""
