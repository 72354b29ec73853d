"""DuckDB SQL reference implementations of the exact columns of selected corpus queries, used as test oracles."""

TEXT_METRICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS gram
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows WHERE len(gram) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
         range(5) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS next
    FROM (
        SELECT is_item, id, least(len(words), 10) AS width,
               unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
), windows AS (
    SELECT id AS item_id, width, next FROM ahead WHERE is_item AND len(next) = width
), hits AS (
    SELECT d.id, w.item_id::TEXT AS item, unnest(range(d.place, d.place + w.width)) AS place
    FROM ahead d, (SELECT DISTINCT width FROM windows) widths JOIN windows w ON d.next[:widths.width] = w.next
    WHERE NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS words_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
"""
