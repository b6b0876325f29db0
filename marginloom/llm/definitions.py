"""Reference DuckDB queries for the corpus jobs that can be expressed in plain SQL."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), ranked AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digits,
           row_number() OVER equal_payloads = 1 AS is_original, first_value(page_id) OVER equal_payloads AS original
    FROM payloads
    WINDOW equal_payloads AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digits, 1 + 10 * (n // 8), 10))::BIGINT >> (35 - 5 * (n % 8))) & 31)
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       CASE WHEN is_original THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN NOT is_original THEN original END AS refers_to
FROM ranked
"""

# Use translate() because DuckDB's lower() also lowercases non-ASCII letters.
LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SOURCE_AUDIT_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           {LOWERCASE_TEXT_SQL} AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), vocabulary AS (
    SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, lang_n, coalesce(n, 0) AS n
    FROM sources JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
), shares AS MATERIALIZED (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_n + 1) // sum(lang_n + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 200
"""

# Words at edit distance 1 are found by joining on their single-character deletion variants.
SPELLING_GROUPS_SQL = rf"""
WITH RECURSIVE occurrences AS (
    SELECT unnest(regexp_extract_all({LOWERCASE_TEXT_SQL}, '[a-zÀ-ÿ]+')) AS word FROM documents
), words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), deletions AS MATERIALIZED (
    SELECT word, place, substr(word, 1, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), pairs AS (
    SELECT a.word, b.word AS near FROM deletions a JOIN deletions b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT d.word, d.rest FROM deletions d JOIN words w ON w.word = d.rest
    UNION SELECT d.rest, d.word FROM deletions d JOIN words w ON w.word = d.rest
), commonest AS (
    SELECT p.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS near, max(n) AS near_n
    FROM pairs p JOIN words w ON w.word = p.near GROUP BY p.word
), forms AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN near_n >= 2 * n THEN near END AS form, CASE WHEN near_n >= 2 * n THEN near_n END AS form_n
    FROM words LEFT JOIN commonest USING (word)
), roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT f.word, r.root FROM forms f JOIN roots r ON r.word = f.form
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""

CONTAMINATION_REPORT_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS size
    FROM benchmark
), item_windows AS MATERIALIZED (
    SELECT item_id, size,
           unnest([array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS run
    FROM items WHERE size > 0
), following AS (
    SELECT doc, place,
           list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), text_windows AS (
    SELECT doc, place, array_to_string(words[1:size], ' ') AS run
    FROM following JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
), hits AS (
    SELECT doc, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc, item_id, unnest(range(place, place + size)) AS place FROM text_windows JOIN item_windows USING (run)
    )
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc)
"""
