"""DuckDB SQL reference implementations of some corpus queries, for validation on small data."""

from blotter.llm.sharding import KEY_BITS, SHARD_BYTES

DOCUMENT_SHARDS = f"""
WITH hashed AS (
    SELECT doc_id, coalesce(strlen(text), 0) AS n_bytes,
           lpad(bin(('0x' || left(md5(doc_id::VARCHAR), {KEY_BITS // 4}))::BIGINT), {KEY_BITS}, '0')
               AS bits
    FROM documents
), prefixes AS (
    SELECT doc_id, n_bytes, depth::INTEGER AS depth, 'b' || left(bits, depth) AS shard
    FROM hashed, range({KEY_BITS + 1}) AS depths(depth)
), fitting AS (
    SELECT * FROM prefixes
    QUALIFY sum(n_bytes) OVER (PARTITION BY shard) <= {SHARD_BYTES}
         OR count(*) OVER (PARTITION BY shard) = 1
)
SELECT doc_id, arg_min(shard, depth) AS shard, min(depth) AS depth, n_bytes
FROM fitting GROUP BY doc_id, n_bytes
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           unnest(range(len(words))) AS place
    FROM worded
), runs AS (
    SELECT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM numbered QUALIFY place = 0 OR place + 4 <= n_words
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM runs
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
