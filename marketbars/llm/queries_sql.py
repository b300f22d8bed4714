"""DuckDB reference SQL for the corpus queries, covering the columns that do not depend on a model."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWERED = f"(SELECT doc_id, {_ASCII_LOWER.format('text')} AS text FROM documents)"

LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM {_LOWERED}
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), labelled AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER w = 'by' THEN 'cc-by'
        WHEN word = 'general' AND lead(word) OVER w = 'public' AND lead(word, 2) OVER w = 'license' THEN 'gpl'
        WHEN word = 'all' AND lead(word) OVER w = 'rights' AND lead(word, 2) OVER w = 'reserved' THEN 'reserved'
    END AS label
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM labelled WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""

DOCUMENT_AND_SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size FROM documents
"""

BASE_QUALITY = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER w AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER w = 8
), covered AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS repeated FROM covered GROUP BY doc_id) USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT doc_id, {_WORDS} AS words FROM {_LOWERED})
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER w AS shingle FROM numbered
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER w = 5 OR place = 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner FROM sized one JOIN sized other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reachable.doc_id) AS n_shingles,
    min(reached) AS component_id, (SELECT count(*) FROM links WHERE doc_id = reachable.doc_id) AS n_links
FROM reachable GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    NULL::VARCHAR AS error
FROM payloads
"""

QUOTED_ITEMS = r"""
SELECT doc_id, item_id FROM documents JOIN benchmark ON contains(
    regexp_replace(lower(documents.text), '[^\pL\pN]', '', 'g'),
    regexp_replace(lower(benchmark.text), '[^\pL\pN]', '', 'g')
)
"""

URL_RULE_MATCHES = f"""
WITH rules(name, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
addresses AS (
    SELECT page_id, {_ASCII_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(name || prefix, length(name || prefix)) AS rule
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || name) AND starts_with(path, prefix)
GROUP BY ALL
"""
