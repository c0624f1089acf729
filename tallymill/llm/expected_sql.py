"""DuckDB reference queries for the corpus job results that can be expressed in SQL."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id, size,
        unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""
