"""Brute-force DuckDB reference queries that the tests use to verify the output of selected jobs."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}')"

# Computes connected components as the transitive closure of links(one, other) over nodes(id).
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.one
), components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT id, unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))])
           AS shingle
    FROM worded WHERE len(words) > 0
), nodes AS (
    SELECT id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (id) GROUP BY id
), overlap AS (
    SELECT a.id AS one, b.id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM overlap JOIN nodes a ON one = a.id JOIN nodes b ON other = b.id
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), {_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id::TEXT AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT DISTINCT item, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
), docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + width)) AS word
    FROM passages JOIN windows USING (width, passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM nodes
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_max([abs(x) FOR x IN vector]) > 0
), links AS (
    SELECT a.id AS one, b.id AS other FROM usable a JOIN usable b ON a.id != b.id AND len(a.vector) = len(b.vector)
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.95
), {_COMPONENTS_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links ON id = one GROUP BY ALL
"""

# DuckDB has no checksum function, so compute the CRC-32 of the bytes of ``word`` bit by bit.
_WORD_BYTES = (
    "[('0x' || substr(hex(word), 2 * i + 1, 2))::BIGINT FOR i IN range(strlen(word))]"
)
_WORD_BITS = f"flatten([[(octet >> place) & 1 FOR place IN range(8)] FOR octet IN {_WORD_BYTES}])"
_CRC_STEP = "lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384)"
_WORD_CRC32 = (
    f"xor(list_reduce({_WORD_BITS}, {_CRC_STEP}, 4294967295::BIGINT), 4294967295)"
)

BENCHMARK_IMPORTANCE = f"""
WITH features AS (
    SELECT doc_id, false AS is_target, unnest({_WORDS_SQL}) AS word FROM documents
    UNION ALL
    SELECT NULL, true, unnest({_WORDS_SQL}) FROM benchmark
), buckets AS (
    SELECT word, {_WORD_CRC32} % 10000 AS bucket FROM (SELECT DISTINCT word FROM features)
), counts AS (
    SELECT bucket, count_if(is_target) AS t, count_if(NOT is_target) AS s FROM features JOIN buckets USING (word)
    GROUP BY bucket
), gains AS (
    SELECT bucket, (t + 1)::DOUBLE * (sum(s) OVER () + 10000) / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000)) AS ratio,
           floor(1000 * ln(ratio))::BIGINT AS gain
    FROM counts
), weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform,
           weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM documents LEFT JOIN (features JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place,
           count_if(n_features >= 20) OVER () * 10 // 100 AS drawn
    FROM weighed
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= drawn THEN place END AS rank FROM ordered
"""
