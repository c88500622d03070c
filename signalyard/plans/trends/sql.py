"""Independent DuckDB SQL reference implementations of the trend queries."""

_POSTS_CTES = r"""
objects AS (
    SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value END AS doc
    FROM post_messages
),
posts AS (
    SELECT msg_id, ts, value, doc,
        CASE WHEN json_type(doc, '$.id') LIKE '%INT' THEN (doc ->> '$.id')::BIGINT END AS post_id,
        CASE WHEN json_type(doc, '$.user.id') LIKE '%INT'
            THEN (doc ->> '$.user.id')::BIGINT END AS user_id,
        CASE WHEN json_type(doc, '$.created_at') = 'VARCHAR'
            THEN doc ->> '$.created_at' END AS created_at,
        CASE WHEN json_type(doc, '$.lang') = 'VARCHAR' THEN doc ->> '$.lang' END AS lang,
        CASE WHEN json_type(doc, '$.text') = 'VARCHAR' THEN doc ->> '$.text' END AS text,
        TRY_CAST((doc -> '$.coordinates.coordinates[0]')::VARCHAR AS DOUBLE) AS longitude,
        TRY_CAST((doc -> '$.coordinates.coordinates[1]')::VARCHAR AS DOUBLE) AS latitude,
        list_transform(
            coalesce(json_extract(doc, '$.entities.hashtags[*]'), []),
            lambda entry: CASE WHEN json_type(entry, '$.text') = 'VARCHAR'
                AND regexp_full_match(entry ->> '$.text', '[\x00-\x7f]*')
                THEN '#' || lower(entry ->> '$.text') END
        ) AS tags
    FROM objects
),
selected AS (
    SELECT *,
        list_transform(regexp_extract_all(text, '[\pL\p{Nd}]+'), lambda word: lower(word)) AS words,
        coalesce(user_id IN (1001, 1002, 1003), false) AS by_follow,
        coalesce(list_has_all(words, ['night', 'market']) OR list_has_all(words, ['solar', 'roof'])
            OR list_contains(words, 'tram'), false) AS by_track,
        CASE WHEN longitude BETWEEN -122.75 AND -121.75 AND latitude BETWEEN 36.8 AND 37.8
                THEN 'west'
            WHEN longitude BETWEEN -74 AND -73 AND latitude BETWEEN 40 AND 41 THEN 'east'
        END AS area
    FROM posts
)"""

OCCURRENCES_CTES = f"""{_POSTS_CTES},
occurrences AS (
    SELECT *, (epoch_us(ts) // 5000000 + 1) * 5000 AS batch_ms
    FROM (
        SELECT msg_id, ts, user_id, lang, by_track, area, unnest(tags) AS hashtag,
            (generate_subscripts(tags, 1) - 1)::INT AS position
        FROM selected
    )
    WHERE hashtag IS NOT NULL
),
ranking AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, hashtag) AS rank, hashtag, count(*) AS count
    FROM occurrences GROUP BY hashtag
)"""

TRENDING_HASHTAGS = f"""
WITH {OCCURRENCES_CTES}
SELECT rank::INT AS rank, hashtag, count FROM ranking WHERE rank <= 25
"""

HASHTAG_OCCURRENCES = (
    f"WITH {OCCURRENCES_CTES} SELECT msg_id, position, ts, hashtag FROM occurrences"
)

HASHTAG_MIN_COUNT = f"WITH {OCCURRENCES_CTES} SELECT * FROM ranking WHERE count >= 2"

HASHTAG_TOTALS = f"WITH {OCCURRENCES_CTES} SELECT hashtag, count FROM ranking"

HASHTAG_CLOUD_SIZES = f"""
WITH {OCCURRENCES_CTES}
SELECT rank::INT AS rank, hashtag, count AS weight,
    (count - min(count) OVER ()) / max(count) OVER () * 60 + 15 AS size
FROM ranking WHERE rank <= 20
"""

EXACT_HASHTAG_REACH = f"""
WITH {OCCURRENCES_CTES}
SELECT hashtag, count(*) AS count, count(DISTINCT user_id) AS authors
FROM occurrences GROUP BY hashtag
"""

TRENDING_BY_AREA = f"""
WITH {OCCURRENCES_CTES}
SELECT area, hashtag,
    (row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, hashtag))::INT AS rank,
    count(*) AS count
FROM occurrences WHERE lang = 'en' AND area IS NOT NULL
GROUP BY area, hashtag QUALIFY rank <= 25
"""

POST_VALIDATION = f"""
WITH {_POSTS_CTES}
SELECT msg_id,
    CASE WHEN coalesce(value, '') = '' THEN 'empty' WHEN doc IS NULL THEN 'corrupt'
        WHEN post_id IS NULL THEN 'notice' ELSE 'post' END AS status,
    CASE WHEN status = 'corrupt' THEN value END AS corrupt_record,
    post_id,
    list_count(tags)::INT AS tags_kept,
    (len(tags) - list_count(tags))::INT AS tags_dropped,
    post_id IS NOT NULL AND msg_id > min(msg_id) OVER (PARTITION BY post_id) AS redelivered
FROM posts
"""

POPULARITY_DOCUMENT = f"""
WITH {OCCURRENCES_CTES}
SELECT to_json({{'popularity':
        coalesce(list({{'text': hashtag, 'weight': count}} ORDER BY rank), [])
    }})::VARCHAR AS document,
    count(*)::INT AS entries
FROM ranking WHERE rank <= 25
"""

PUBLISHED_POSTS = f"""
WITH {_POSTS_CTES}
SELECT post_id, user_id, text, by_follow, by_track, area IS NOT NULL AS by_location
FROM selected WHERE lang = 'en' AND (by_follow OR by_track OR area IS NOT NULL)
"""

ARCHIVED_POSTS = f"""
WITH {_POSTS_CTES}
SELECT post_id, user_id, created_at, lang, text, len(tags)::INT AS tag_entries
FROM posts WHERE post_id IS NOT NULL
"""

HASHTAG_BATCH_COUNTS = f"""
WITH {OCCURRENCES_CTES}
SELECT batch_ms, hashtag, count(*) AS count,
    (row_number() OVER (PARTITION BY batch_ms ORDER BY count(*) DESC, hashtag))::INT AS rank
FROM occurrences GROUP BY batch_ms, hashtag
"""

FIRST_LINES_OF_BATCHES = f"""
SELECT batch_ms, rank,
    replace(replace(replace(hashtag, '%', '%25'), chr(10), '%0A'), chr(13), '%0D') || ' ' || count
        AS line
FROM ({HASHTAG_BATCH_COUNTS}) WHERE rank <= 10
"""

TRACKED_RANKING = f"""
WITH {OCCURRENCES_CTES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, hashtag))::INT AS rank, hashtag,
    count(*) AS weight
FROM occurrences WHERE lang = 'en' AND by_track GROUP BY hashtag QUALIFY rank <= 25
"""

RANKING_AFTER_EACH_BATCH = f"""
WITH {OCCURRENCES_CTES}
SELECT batches.batch_ms,
    (row_number() OVER (PARTITION BY batches.batch_ms ORDER BY count(*) DESC, hashtag))::INT
        AS rank,
    hashtag, count(*) AS weight
FROM (SELECT DISTINCT batch_ms FROM occurrences) AS batches
JOIN occurrences ON occurrences.batch_ms <= batches.batch_ms
GROUP BY batches.batch_ms, hashtag QUALIFY rank <= 25
"""
