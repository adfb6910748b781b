"""Independent DuckDB reference queries that validate the Spark corpus results expressible in plain SQL."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC) = 1 AS kept,
    sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)"""

QUALITY_VERDICTS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), windows AS (
    SELECT doc, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS spelling
    FROM places
    WINDOW text AS (PARTITION BY doc ORDER BY place)
), repeated AS (
    SELECT doc, place FROM windows QUALIFY count(spelling) OVER (PARTITION BY doc, spelling) > 1
), repeats AS (
    SELECT doc, count(DISTINCT covered) AS covered_words
    FROM (SELECT doc, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY doc
), lines AS (
    SELECT
        doc,
        line,
        length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars,
        len(regexp_extract_all(regexp_replace(line || ' ', '[\s\v]', '  ', 'g'), ' [|>»›•·] ')) + 1 AS items,
        regexp_replace(lower(line), '^[\s\v[:punct:]]+|[\s\v[:punct:]]+$', '', 'g') AS caption,
        CASE
            WHEN chars = 0 THEN NULL
            WHEN items >= 3 AND length(line) <= 30 * items THEN 'navigation'
            WHEN length(line) <= 200 AND caption IN (
                'back to top', 'contact us', 'home', 'log in', 'next page', 'previous page', 'read more', 'sign in',
                'sign up', 'skip to content'
            ) THEN 'navigation'
            WHEN length(line) <= 200 AND list_bool_or([contains(lower(line), phrase) FOR phrase IN [
                'all rights reserved', 'cookie policy', 'enable javascript', 'lorem ipsum', 'privacy policy',
                'subscribe to our newsletter', 'terms of service', 'terms of use', 'use cookies', 'uses cookies'
            ]]) THEN 'boilerplate'
            WHEN NOT regexp_matches(line, '[.!?…؟।]["'')\]»”’]*([\s\v]|$)|[。！？]') THEN 'punctuation'
            WHEN len(regexp_extract_all(line, '[\p{P}\p{S}]')) > greatest(8, 0.18::DOUBLE * length(line))
                THEN 'punctuation'
        END AS fault
    FROM (SELECT doc, unnest(string_split(body, chr(10))) AS line FROM docs)
), totals AS (
    SELECT
        doc,
        sum(chars)::BIGINT AS word_chars,
        count(*) FILTER (chars > 0) - count(DISTINCT line) FILTER (chars > 0) AS n_dup_lines,
        count(*) FILTER (fault = 'navigation') AS navigation_lines,
        count(*) FILTER (fault = 'boilerplate') AS boilerplate_lines,
        count(*) FILTER (fault = 'punctuation') AS punctuation_lines,
        sum(if(fault IS NULL, 0, chars)) / greatest(sum(chars), 1) AS lost_share
    FROM lines
    GROUP BY doc
)
SELECT
    doc_id,
    len(words) AS n_words,
    word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines,
    coalesce(covered_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND lost_share <= 0.3 AS kept,
    navigation_lines,
    boilerplate_lines,
    punctuation_lines,
    lost_share
FROM docs NATURAL JOIN totals NATURAL LEFT JOIN repeats"""

# Covers the licence detection columns that depend only on the base phrases.
LICENSE_PHRASES_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), hits AS (
    SELECT doc_id, place, CASE
        WHEN word || ' ' || lead(word) OVER text = 'cc by' THEN 'cc-by'
        ELSE CASE word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text
            WHEN 'general public license' THEN 'gpl'
            WHEN 'all rights reserved' THEN 'reserved'
        END
    END AS label
    FROM places
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(label) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs NATURAL LEFT JOIN hits
GROUP BY ALL"""

# Covers the URL filter columns that depend only on the explicit rules.
URL_RULE_MATCHES_SQL = """
SELECT
    page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
    CASE
        WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
        WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
        WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
        WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/'
    END AS rule
FROM pages"""

ARCHIVED_PAGES_SQL = """
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND row_number() OVER copies > 1, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_value(page_id) OVER copies, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
WINDOW copies AS (PARTITION BY payload ORDER BY page_id DESC)"""
