"""Brute-force DuckDB reference SQL for the corpus queries with deterministic results."""

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest,
            min(page_id) OVER (PARTITION BY html) AS original,
            payload_bytes >= 100 AND original < page_id AS revisits
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
        if(revisits, 'revisit', 'response') AS record_type,
        if(revisits, original, NULL) AS refers_to,
        if(revisits, 1, greatest(ceil(payload_bytes / 65536), 1))::BIGINT AS n_chunks
    FROM payloads"""

# Reference for quality_verdicts, excluding the columns that depend on calibrated cutoffs.
TEXT_STATISTICS = f"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN_SQL}) AS words,
            [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
        FROM documents),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT doc_id, place,
            word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
        FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
    covered AS (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
        FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1)),
    repeats AS (SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY ALL)
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)"""

SHINGLE_LINK_COUNTS = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN_SQL}
        ) AS words FROM documents),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
            greatest(len(words) - 3, 1) AS last_start
        FROM texts),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM places QUALIFY place <= last_start),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) WHERE a <> b GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
        WHERE 100 * common >= 85 * (x.n + y.n - common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
        (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""

SHINGLE_COMPONENTS = (
    f"SELECT doc_id, n_shingles, component_id FROM ({SHINGLE_LINK_COUNTS})"
)
