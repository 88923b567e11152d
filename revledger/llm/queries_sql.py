"""DuckDB reference SQL for the predefined corpus queries."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM digests
WINDOW best AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 90 * (a.size + b.size - overlap)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT links.doc_id, reached FROM reach JOIN links ON links.other = reach.doc_id AND reached < links.doc_id)
SELECT doc_id, size AS n_shingles, (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""

# Template: format with the name of the turns table.
CONVERSATION_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {turns}),
wholes AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS lines,
           coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS trained,
           sum(length('<turn>' || role || '<says>' || text || '</turn>')
               + len(regexp_extract_all(role || ' ' || text, '\\|<turn>|<says>|</turn>'))) AS formatted_chars
    FROM turns
    GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256,
       formatted_chars::BIGINT AS formatted_chars
FROM wholes
"""
