"""DuckDB reference queries for testing the parts of the corpus job results that can be expressed in SQL."""

_WORD = r"[^\x20\x09-\x0D]+"

REPETITION_COUNTS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '{_WORD}') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{_WORD}')) AS lines
    FROM documents),
windows AS (
    SELECT row_no, place FROM (
        SELECT row_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
        FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
        WINDOW onward AS (PARTITION BY row_no ORDER BY place))
    WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1),
repeats AS (
    SELECT row_no, count(DISTINCT covered) AS repeated
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS covered FROM windows) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row_no)"""

NEAREST_EMBEDDINGS = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT asking.row_no, asking.vec_id AS query_id, other.vec_id,
        list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON other.vec_id <> asking.vec_id WHERE asking.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""

SOURCE_SIZES = f"""
SELECT doc_id, words AS size, (sum(words) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '{_WORD}')) AS words FROM documents)"""
