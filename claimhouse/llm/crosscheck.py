"""Independent DuckDB reference SQL for the deterministic corpus queries. Shingles are compared as text, not hashes."""

JACCARD_JOIN_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM words WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS common
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY ALL
), links AS (
    SELECT pairs.doc_id, partner
    FROM pairs JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = partner
    WHERE 100 * common >= 75 * (one.size + other.size - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
)
SELECT
    doc_id,
    size AS n_shingles,
    min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links,
    doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY sizes.doc_id, size
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = f"SELECT * EXCLUDE (n_links) FROM ({JACCARD_JOIN_SQL})"

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT side, id, regexp_extract_all(regexp_replace(
        replace(lower(text), 'ß', 'ss'),
        '[\p{Thai}\p{Lao}\p{Myanmar}\p{Khmer}\p{Hiragana}\p{Katakana}\p{Han}]', ' \0 ', 'g'
    ), '[\pL\pM\pN]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM words WHERE side = 'item' AND len(words) > 0
), shingles AS (
    SELECT DISTINCT side, id, array_to_string(words[place:place + width - 1], ' ') AS shingle
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS place
        FROM words, widths WHERE side = 'document' OR width = least(len(words), 5)
    )
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item'
), leaks AS (
    SELECT held.id AS doc_id, items.id AS item_id, count(*) / size AS containment
    FROM shingles held JOIN items USING (shingle)
    WHERE held.side = 'document'
    GROUP BY held.id, items.id, size
    HAVING count(*) / size >= 0.75
)
SELECT
    doc_id,
    count(item_id) > 0 AS contaminated,
    coalesce(max(containment), 0) AS containment,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""
