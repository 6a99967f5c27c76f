"""DuckDB reference SQL for the queries in `queries` that have deterministic results."""

HAMMING_NEIGHBORS_SQL = """
WITH codes AS (
    SELECT vec_id, (len(embedding) + 7) // 8 AS n_bytes,
           rpad(array_to_string(list_transform(
               embedding, lambda x: coalesce(x > 0 AND NOT isnan(x), false)::INT), ''),
               8 * n_bytes::INT, '0') AS bits
    FROM embeddings WHERE len(embedding) > 0),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, hamming(q.bits, c.bits)::INT AS distance
    FROM codes q JOIN codes c USING (n_bytes) WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank,
       vec_id, distance
FROM pairs QUALIFY rank <= 10
"""

PAGE_DIGESTS_SQL = """
WITH captures AS (
    SELECT page_id, url, encode(coalesce(html, '')) AS payload,
           unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages)
SELECT page_id, octet_length(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1]), '')
           AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
       replace(coalesce(url, 'about:blank'), ' ', '%20') AS url, true AS intact
FROM captures
"""

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(
        text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(w) - 3, 1)), lambda i: array_to_string(w[i + 1:i + 4], ' '))) AS shingle
    FROM texts WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""
