"""What some of the corpus queries return, stated a second time as plain DuckDB SQL. The tests compare the two."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 2] FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
          FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL)
    JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE a <> b AND 100 * shared >= 90 * (one.size + other.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = member
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM (SELECT doc_id, min(member) AS component_id FROM reached GROUP BY doc_id) LEFT JOIN sizes USING (doc_id)
"""
