"""DuckDB reference queries for the corpus jobs whose results are exactly specified."""

CONTAINED_ITEMS_SQL = r"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS terms
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION SELECT item_id, true, text FROM benchmark)
),
shingles AS (
    SELECT DISTINCT id, is_item,
        unnest([array_to_string(terms[i:i + 4], ' ') FOR i IN range(1, greatest(len(terms) - 3, 2))]) AS shingle
    FROM texts WHERE len(terms) > 0
),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE is_item)
SELECT id AS doc_id, item_id, n_shingles, count(*) AS n_shared, n_shared / n_shingles AS containment
FROM shingles JOIN items USING (shingle) WHERE NOT is_item
GROUP BY id, item_id, n_shingles HAVING 5 * n_shared >= 4 * n_shingles
"""

REPEATED_WORDS_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, unnest(range(len(list))) AS place, len(list) AS size FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM words
),
repeats AS (SELECT *, place + 13 <= size AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_later FROM windows),
marked AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
