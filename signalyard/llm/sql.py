"""DuckDB reference SQL defining the results of the corpus queries without hashes, automata or files."""

from signalyard.llm.url_filter import BLOCKED_GLOBS

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_URL_PARTS = (
    "regexp_extract(url, '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query'])"
)
_NORMALIZED_HOST = r"regexp_replace(regexp_replace(lower(part.host), '(?s)^.*@', ''), '\.?(:[0-9]*)?$', '')"
_NORMALIZED_PATH_QUERY = r"""
lower(array_to_string([
    if(regexp_full_match(piece, '(?i)%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)'),
       chr(try_cast('0x' || piece[2:] AS integer)), piece)
    FOR piece IN regexp_extract_all(
        regexp_replace('/' || part.path, '/(\.?/)+', '/', 'g') || part.query, '(?si)%[0-9a-f]{2}|.'
    )
], ''))
"""

QUALITY_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, source, text, regexp_extract_all(text, {_WORD_PATTERN}) AS words
    FROM (SELECT DISTINCT source, text FROM documents)
),
lines AS (
    SELECT id, source, line, len(regexp_extract_all(line, {_WORD_PATTERN})) AS size,
           regexp_replace(lower(line), '[[:punct:][:space:]]', '', 'g') AS letters,
           if(letters = '', regexp_replace(line, '[[:space:]]', '', 'g'),
              regexp_replace(letters, '[0-9]+', '0', 'g')) AS normalised
    FROM (SELECT id, source, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE size > 0
),
line_sets AS (
    SELECT id, line_set, count(DISTINCT line_set) OVER (PARTITION BY source) AS on_host
    FROM (
        SELECT id, texts.source, list_sort(list_distinct(list(normalised))) AS line_set
        FROM texts LEFT JOIN lines USING (id) GROUP BY id, texts.source
    )
),
marked_lines AS (
    SELECT *, count(DISTINCT line_set) OVER (PARTITION BY source, normalised)
              > greatest(5, 0.001 * on_host) AS boilerplate
    FROM lines JOIN line_sets USING (id)
),
line_counts AS (
    SELECT id, count(*) - count(DISTINCT line) AS duplicates,
           count(*) FILTER (boilerplate) AS removed, sum(size) FILTER (boilerplate) AS lost
    FROM marked_lines GROUP BY id
),
windows AS (
    SELECT id, place, list(word) OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS five
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
repeated_windows AS (
    SELECT id, place FROM windows QUALIFY count(*) OVER (PARTITION BY id, five) > 1
),
repeats AS (
    SELECT id, count(DISTINCT place + step) AS repeated
    FROM (SELECT *, unnest(range(5)) AS step FROM repeated_windows) GROUP BY id
)
SELECT doc_id,
       coalesce(len(words), 0) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       coalesce(len(regexp_extract_all(t.text, '[#*$%&|<>]')), 0) AS n_symbols,
       coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND n_words - coalesce(lost, 0) >= 10
           AND 100 * coalesce(lost, 0) <= 70 * n_words AS kept,
       coalesce(lost, 0)::bigint AS n_removed_words,
       coalesce(removed, 0)::integer AS n_removed_lines
FROM texts t
JOIN documents d ON d.text IS NOT DISTINCT FROM t.text AND d.source IS NOT DISTINCT FROM t.source
LEFT JOIN line_counts USING (id)
LEFT JOIN repeats USING (id)
"""

URL_VERDICTS = rf"""
WITH sites(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
globs AS (
    SELECT unnest(patterns) AS pattern, generate_subscripts(patterns, 1) AS place
    FROM (SELECT {list(BLOCKED_GLOBS)} AS patterns)
),
parsed AS (
    SELECT page_id, part.path AS path, {_NORMALIZED_HOST} || {_NORMALIZED_PATH_QUERY} AS canonical,
           translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM (SELECT page_id, {_URL_PARTS} AS part FROM (SELECT page_id, concat(url) AS url FROM pages))
),
matched AS (
    SELECT *, (
        SELECT arg_max(s, length(s.host || s.path)) FROM sites s
        WHERE ends_with('.' || p.host, '.' || s.host) AND starts_with(p.path, s.path)
    ) AS site, (
        SELECT first(pattern ORDER BY length(pattern) DESC, place) FROM globs
        WHERE regexp_full_match(canonical, '(?s)' || replace(
            replace(replace(pattern, '.', '\.'), '*', '[^/]*'), '[^/]*[^/]*', '.*'
        ))
    ) AS pattern
    FROM parsed p
)
SELECT page_id, host, path, site.host || site.path AS rule,
       coalesce(site.verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern AS "glob"
FROM matched
"""

CAPTURE_INDEX = rf"""
WITH records AS (
    SELECT page_id, strlen(concat(html)) AS payload_bytes, sha256(concat(html)) AS payload_digest,
           array_to_string([
               if(sign BETWEEN '!' AND '~', sign, url_encode(sign))
               FOR sign IN string_split(concat(url), '')
           ], '') AS url
    FROM pages
),
keyed AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original,
           array_to_string(list_reverse(
               string_split(regexp_replace({_NORMALIZED_HOST}, '^www[0-9]*\.', ''), '.')
           ), ',') || ')' || {_NORMALIZED_PATH_QUERY} AS url_key
    FROM (SELECT *, {_URL_PARTS} AS part FROM records)
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id IS DISTINCT FROM original, 'revisit', 'response')
           AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to,
       url_key,
       position - min(position) OVER (PARTITION BY url_key) + 1 AS version,
       position
FROM (SELECT *, row_number() OVER (ORDER BY url_key, page_id NULLS LAST) - 1 AS position FROM keyed)
"""

SOURCE_DIVERGENCES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS MATERIALIZED (
    SELECT id, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
vocabulary AS (
    SELECT lang, term,
           1 + 1000000000 * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT id) >= 10
),
models AS MATERIALIZED (
    SELECT lang, source, term, q, count(id) AS seen,
           1 + 1000000000 * (seen + 2) // sum(count(id) + 2) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM docs)
    LEFT JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, q
),
valued AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM models a JOIN models b
        ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM models WHERE seen > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM valued QUALIFY part = 'pair' OR rank <= 10
"""
