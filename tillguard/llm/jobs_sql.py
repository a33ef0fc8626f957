"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

KEY_PHRASE_POSITIONS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), places AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word) OVER later] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, lead(word) OVER later, lead(word, 2) OVER later] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, lead(word) OVER later, lead(word, 2) OVER later] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM numbered WINDOW later AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

BASE_QUALITY = r"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
), windows AS (
    SELECT *, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS triple
    FROM words WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS is_repeated FROM windows
), covered AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_covered
    FROM repeats
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_equal
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY ALL
)
SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
    coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
    coalesce(max(n_equal), 0) AS n_dup_lines, count(*) FILTER (is_covered) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id) GROUP BY doc_id
"""

SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER smaller - source_size))
        / (sum(weight) OVER () - sum(weight) OVER smaller + weight) AS words_per_weight
    FROM sources WINDOW smaller AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(words_per_weight) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, decision) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(decision, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
