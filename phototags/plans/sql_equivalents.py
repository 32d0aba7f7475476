"""The same queries stated in SQL (DuckDB dialect), where SQL can state the result exactly.

Timestamps are returned as UTC TIMESTAMP values whatever the session's time
zone.  Each constant is a complete query over views named after the input tables
(post_messages, media_fetches, detector_candidates, class_lines, reply_log,
stored_tags, anchor_lines).  Tests run them in DuckDB and compare with the
Spark queries.  A body counts as a decodable image here when it is a PNG
with its IEND chunk present; the Spark side decodes fully.  NaN tests compare
the value's text with 'nan': a NaN predicate pushed into DuckDB's Parquet
scan is pruned by row-group statistics and misses NaN rows.  DuckDB's JSON
reader accepts a trailing comma, which strict JSON does not, so an object
ending in ",}" is rejected explicitly.
"""

# Valid posts, latest versions, photos with a usable download, and the kept,
# named, snapped and numbered boxes of every such post.
TAG_PIPELINE_CTES = r"""
WITH msg AS (
    SELECT topic, "partition" AS part, "offset" AS off, timezone('UTC', "timestamp") AS ts, try(decode(value)) AS v
    FROM post_messages
),
checked AS (
    SELECT *,
        CASE
            WHEN v IS NULL OR NOT coalesce(json_valid(v), false) OR json_type(v) <> 'OBJECT'
                OR regexp_matches(v, ',\s*}\s*$') THEN 'bad_json'
            WHEN json_type(v, '$.id') IS NOT NULL AND json_type(v, '$.id') NOT IN ('NULL', 'UBIGINT', 'BIGINT')
                THEN 'bad_json'
            WHEN json_type(v, '$.id') IS NULL OR json_type(v, '$.id') = 'NULL'
                OR coalesce(json_type(v, '$.id_str'), 'NULL') = 'NULL'
                OR NOT list_contains(json_keys(v), 'text')
                OR coalesce(json_type(v, '$.user.screen_name'), 'NULL') = 'NULL' THEN 'missing_field'
            WHEN coalesce(json_array_length(v, '$.entities.media'), 0) = 0 THEN 'no_media'
        END AS error
    FROM msg
),
valid AS (
    SELECT topic, part, off, ts,
        json_extract_string(v, '$.id') AS key,
        json_extract_string(v, '$.text') AS text,
        json_extract_string(v, '$.user.screen_name') AS screen_name,
        CAST(json_extract(v, '$.user.id') AS BIGINT) AS user_id,
        json_extract_string(v, '$.entities.media[0].media_url') AS media_url,
        coalesce(json_array_length(v, '$.entities.media'), 0) AS media_count,
        json_extract_string(v, '$.lang') AS lang,
        json_extract_string(v, '$.entities.hashtags[*].text') AS hashtags,
        coalesce(json_type(v, '$.place'), 'NULL') <> 'NULL' AS has_place,
        json_extract_string(v, '$.place.country_code') AS country_code,
        error
    FROM checked
    WHERE error IS NULL OR error = 'no_media'
),
latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, part DESC, off DESC) = 1
),
image_urls AS (
    SELECT DISTINCT media_url FROM media_fetches
    WHERE status = 200 AND body IS NOT NULL
      AND starts_with(hex(body), '89504E470D0A1A0A')
      AND ends_with(hex(body), '49454E44AE426082')
),
posts AS (
    SELECT * FROM latest WHERE media_url IN (SELECT media_url FROM image_urls)
),
runs AS (
    SELECT media_url, max(scored_at) AS scored_at FROM detector_candidates GROUP BY media_url
),
cand AS (
    SELECT c.media_url, c.det_index, c.class_id, c.score, c.img_width, c.img_height,
        CAST(c.box_top AS DOUBLE) AS t, CAST(c.box_left AS DOUBLE) AS l,
        CAST(c.box_bottom AS DOUBLE) AS b, CAST(c.box_right AS DOUBLE) AS r
    FROM detector_candidates c JOIN runs USING (media_url, scored_at)
    WHERE NOT (CAST(c.score AS VARCHAR) = 'nan') AND c.score >= CAST(0.3 AS FLOAT)
      AND NOT ((CAST(c.box_top AS VARCHAR) = 'nan') OR (CAST(c.box_left AS VARCHAR) = 'nan') OR (CAST(c.box_bottom AS VARCHAR) = 'nan') OR (CAST(c.box_right AS VARCHAR) = 'nan'))
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY media_url, class_id ORDER BY score DESC, det_index) AS rn
    FROM cand
),
walk AS (
    WITH RECURSIVE w(media_url, class_id, rn, kept) AS (
        SELECT media_url, class_id, rn, [struct_pack(d := det_index, t := t, l := l, b := b, r := r)]
        FROM ranked WHERE rn = 1
        UNION ALL
        SELECT w.media_url, w.class_id, x.rn,
            CASE WHEN list_bool_or(list_transform(w.kept, lambda k:
                    greatest(0.0, least(k.r, x.r) - greatest(k.l, x.l))
                  * greatest(0.0, least(k.b, x.b) - greatest(k.t, x.t))
                  > 0.5 * (greatest(0.0, k.b - k.t) * greatest(0.0, k.r - k.l)
                         + greatest(0.0, x.b - x.t) * greatest(0.0, x.r - x.l)
                         - greatest(0.0, least(k.r, x.r) - greatest(k.l, x.l))
                         * greatest(0.0, least(k.b, x.b) - greatest(k.t, x.t)))))
                THEN w.kept
                ELSE list_append(w.kept, struct_pack(d := x.det_index, t := x.t, l := x.l, b := x.b, r := x.r))
            END
        FROM w JOIN ranked x ON x.media_url = w.media_url AND x.class_id = w.class_id AND x.rn = w.rn + 1
    )
    SELECT media_url, class_id, unnest(arg_max(kept, rn)).d AS det_index FROM w GROUP BY media_url, class_id
),
kept AS (
    SELECT c.*, regexp_replace(cl.line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS class
    FROM cand c JOIN walk USING (media_url, class_id, det_index)
    LEFT JOIN class_lines cl ON cl.line_no = c.class_id
),
post_boxes AS (
    SELECT p.key AS post_key, p.screen_name, p.user_id, k.*
    FROM posts p JOIN kept k USING (media_url)
),
bad_posts AS (
    SELECT DISTINCT post_key FROM post_boxes WHERE class IS NULL
),
tags AS (
    SELECT post_key || '-' || CAST(row_number() OVER (PARTITION BY post_key
                ORDER BY class_id DESC, score ASC, det_index DESC) - 1 AS VARCHAR) AS key,
        post_key, class, CAST(score AS DOUBLE) AS score,
        CAST(greatest(0, floor(l + 0.5)) AS INTEGER) AS x1,
        CAST(greatest(0, floor(t + 0.5)) AS INTEGER) AS y1,
        CAST(least(img_width, floor(r + 0.5)) AS INTEGER) AS x2,
        CAST(least(img_height, floor(b + 0.5)) AS INTEGER) AS y2,
        class_id, det_index, img_width, img_height
    FROM post_boxes
    WHERE post_key NOT IN (SELECT post_key FROM bad_posts)
)
"""

POST_OBJECT_TAGS = TAG_PIPELINE_CTES + """
SELECT key, post_key, class, score, x1, y1, x2, y2 FROM tags
"""

TAGS_AS_STRINGS = TAG_PIPELINE_CTES + """
SELECT key, post_key, class, CAST(score AS VARCHAR) AS score,
    CAST(x1 AS VARCHAR) AS x1, CAST(y1 AS VARCHAR) AS y1, CAST(x2 AS VARCHAR) AS x2, CAST(y2 AS VARCHAR) AS y2
FROM tags
"""

CLASS_COUNTS = TAG_PIPELINE_CTES + """
SELECT class, count(*) AS tags, count(DISTINCT post_key) AS posts, avg(score) AS mean_score
FROM tags GROUP BY class
"""

POSTS_TABLE_ROWS = TAG_PIPELINE_CTES + """
SELECT key, 'twitter' AS source, screen_name AS "user", text AS message, true AS has_image
FROM posts WHERE key NOT IN (SELECT post_key FROM bad_posts)
"""

DETECTIONS_PER_POST_HISTOGRAM = TAG_PIPELINE_CTES + """
SELECT CAST(coalesce(n, 0) AS INTEGER) AS tags, count(*) AS posts
FROM (SELECT p.key, (SELECT count(*) FROM tags t WHERE t.post_key = p.key) AS n
      FROM posts p WHERE p.key NOT IN (SELECT post_key FROM bad_posts))
GROUP BY 1
"""

INVERTED_BOX_REPORT = TAG_PIPELINE_CTES + """
SELECT key, x1, y1, x2, y2 FROM tags WHERE x2 <= x1 OR y2 <= y1
"""

TOP_POSTS_PER_CLASS = TAG_PIPELINE_CTES + """
SELECT class, CAST(rank AS INTEGER) AS rank, post_key AS key, best FROM (
    SELECT class, post_key, best,
        row_number() OVER (PARTITION BY class ORDER BY best DESC, post_key ASC) AS rank
    FROM (SELECT class, post_key, max(score) AS best FROM tags GROUP BY class, post_key)
) WHERE rank <= 5
"""

SUPPRESS_OVERLAPS = TAG_PIPELINE_CTES + """
SELECT media_url, det_index, class_id, score FROM cand JOIN walk USING (media_url, class_id, det_index)
"""

REJECT_REASON_COUNTS = TAG_PIPELINE_CTES + """
, records AS (
    SELECT DISTINCT ON (topic, part, off) topic, part, off, error,
        CASE WHEN error IS NULL THEN json_extract_string(v, '$.entities.media[0].media_url') END AS media_url
    FROM checked
),
reasons AS (
    SELECT coalesce(error,
        CASE WHEN NOT EXISTS (SELECT 1 FROM media_fetches f WHERE f.media_url = r.media_url AND f.status = 200)
             THEN 'fetch_failed'
             WHEN r.media_url NOT IN (SELECT media_url FROM image_urls) THEN 'bad_image' END) AS reason
    FROM records r
)
SELECT reason, count(*) AS records FROM reasons WHERE reason IS NOT NULL GROUP BY reason
"""

STREAM_OFFSET_PROGRESS = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, min("offset") AS first_offset,
    max("offset") AS last_offset, max("offset") + 1 AS next_offset,
    max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps
FROM post_messages GROUP BY topic, "partition"
"""

LATEST_SCORING_RUNS = """
WITH runs AS (
    SELECT media_url, max(scored_at) AS scored_at, count(DISTINCT scored_at) AS runs
    FROM detector_candidates GROUP BY media_url
)
SELECT r.media_url, timezone('UTC', r.scored_at) AS scored_at, r.runs, count(*) AS candidates,
    count(*) FILTER (WHERE NOT (CAST(c.score AS VARCHAR) = 'nan') AND c.score >= CAST(0.3 AS FLOAT)) AS above_threshold
FROM runs r JOIN detector_candidates c USING (media_url, scored_at)
GROUP BY r.media_url, r.scored_at, r.runs
"""

SNAP_BOXES = """
SELECT media_url, timezone('UTC', scored_at) AS scored_at, det_index,
    CAST(greatest(0, floor(CAST(box_left AS DOUBLE) + 0.5)) AS INTEGER) AS x1,
    CAST(greatest(0, floor(CAST(box_top AS DOUBLE) + 0.5)) AS INTEGER) AS y1,
    CAST(least(img_width, floor(CAST(box_right AS DOUBLE) + 0.5)) AS INTEGER) AS x2,
    CAST(least(img_height, floor(CAST(box_bottom AS DOUBLE) + 0.5)) AS INTEGER) AS y2
FROM detector_candidates
WHERE NOT ((CAST(box_top AS VARCHAR) = 'nan') OR (CAST(box_left AS VARCHAR) = 'nan') OR (CAST(box_bottom AS VARCHAR) = 'nan') OR (CAST(box_right AS VARCHAR) = 'nan'))
"""

PARSE_CLASS_LIST = """
WITH named AS (
    SELECT line_no AS class_id, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS class
    FROM class_lines
)
SELECT class_id, class, count(*) OVER (PARTITION BY class) > 1 AS duplicate FROM named
"""

REPLY_DELIVERY_STATUS = """
WITH attempts AS (
    SELECT DISTINCT in_reply_to, sent_at, attempt, outcome, reply_id FROM reply_log
)
SELECT a.in_reply_to, count(*) AS attempts,
    CASE WHEN bool_or(outcome = 'sent') THEN 'sent'
         ELSE arg_max(outcome, struct_pack(s := sent_at, a := attempt, o := outcome)) END AS state,
    min(reply_id) FILTER (WHERE outcome = 'sent') AS reply_id,
    (SELECT count(*) FROM reply_log r WHERE r.in_reply_to = a.in_reply_to) - count(*) AS duplicates
FROM attempts a GROUP BY a.in_reply_to
"""


CLASS_COOCCURRENCE = TAG_PIPELINE_CTES + """
, pc AS (SELECT DISTINCT post_key, class FROM tags)
SELECT a.class AS class_a, b.class AS class_b, count(*) AS posts
FROM pc a JOIN pc b ON a.post_key = b.post_key AND a.class < b.class
GROUP BY a.class, b.class
"""

POSTS_WITHOUT_TAGS = TAG_PIPELINE_CTES + """
SELECT key, screen_name AS "user", media_url FROM posts p
WHERE NOT EXISTS (SELECT 1 FROM post_boxes b WHERE b.post_key = p.key)
"""

POSTS_WITH_ALL_CLASSES = TAG_PIPELINE_CTES + """
SELECT post_key AS key, count(*) FILTER (WHERE class IN ('pedestrian', 'phone')) AS matched
FROM tags GROUP BY post_key
HAVING bool_or(class = 'pedestrian') AND bool_or(class = 'phone')
"""

USER_PHOTO_ACTIVITY = TAG_PIPELINE_CTES + """
, per_post AS (
    SELECT l.key, l.user_id, l.screen_name, l.ts, l.part, l.off,
        p.key IS NOT NULL AS with_image,
        (SELECT count(*) FROM post_boxes b WHERE b.post_key = l.key) AS tags
    FROM latest l LEFT JOIN posts p ON p.key = l.key
)
SELECT user_id, arg_max(screen_name, struct_pack(t := ts, p := part, o := off)) AS screen_name,
    count(*) AS posts, count(*) FILTER (WHERE with_image) AS with_image, sum(tags) AS tags
FROM per_post GROUP BY user_id
"""

HOT_IMAGE_REUSE = TAG_PIPELINE_CTES + """
SELECT media_url, count(*) AS posts, count(DISTINCT user_id) AS users, min(ts) AS first_seen
FROM latest WHERE media_url IS NOT NULL GROUP BY media_url HAVING count(*) >= 2
"""

POST_RECORDS = TAG_PIPELINE_CTES + """
SELECT key, 'twitter' AS source, screen_name AS "user", text AS message FROM latest WHERE media_count > 0
"""

FIRST_MEDIA_URL = TAG_PIPELINE_CTES + """
SELECT DISTINCT part AS "partition", off AS "offset", key, media_url FROM valid
"""

COMPOSE_REPLIES = TAG_PIPELINE_CTES + """
SELECT post_key AS in_reply_to,
    '@' || any_value(screen_name) || ' thanks for you tweet! Here is what I (a machine) can see: '
        || string_agg(class, ', ' ORDER BY class_id DESC, score ASC, det_index DESC) AS status
FROM post_boxes WHERE post_key NOT IN (SELECT post_key FROM bad_posts) GROUP BY post_key
"""

REPLY_OUTBOX = COMPOSE_REPLIES.replace(
    "GROUP BY post_key", "AND post_key NOT IN (SELECT in_reply_to FROM reply_log WHERE outcome = 'sent') GROUP BY post_key"
)

ANNOTATION_LAYOUT = TAG_PIPELINE_CTES + """
SELECT post_key, CAST(split_part(key, '-', -1) AS INTEGER) AS n,
    class || ' ' || printf('%.2f', round_even(score, 2)) AS label,
    CAST(floor(0.03 * img_height + 0.5) AS INTEGER) AS font_size,
    CAST((img_width + img_height) // 300 AS INTEGER) AS thickness,
    x1 AS text_x,
    CAST(CASE WHEN y1 - floor(0.03 * img_height + 0.5) >= 0 THEN y1 - floor(0.03 * img_height + 0.5)
         ELSE y1 + 1 END AS INTEGER) AS text_y
FROM tags
"""

CLASS_BOX_COVERAGE = TAG_PIPELINE_CTES + """
SELECT class, count(*) AS boxes,
    avg(greatest(0, least(img_width, floor(r + 0.5)) - greatest(0, floor(l + 0.5)))
        * greatest(0, least(img_height, floor(b + 0.5)) - greatest(0, floor(t + 0.5)))
        / (CAST(img_width AS DOUBLE) * img_height)) AS mean_share
FROM post_boxes WHERE class IS NOT NULL GROUP BY class
"""

TAGS_TABLE_MERGE = TAG_PIPELINE_CTES + """
SELECT key, post_key, class, score, x1, y1, x2, y2 FROM stored_tags
WHERE post_key NOT IN (SELECT key FROM posts)
UNION ALL
SELECT key, post_key, class, CAST(score AS VARCHAR), CAST(x1 AS VARCHAR), CAST(y1 AS VARCHAR),
    CAST(x2 AS VARCHAR), CAST(y2 AS VARCHAR)
FROM tags
"""

STALE_TAG_REPORT = TAG_PIPELINE_CTES + """
, fresh AS (
    SELECT post_key || '-' || CAST(row_number() OVER (PARTITION BY post_key ORDER BY class_id DESC, score ASC,
        det_index DESC) - 1 AS VARCHAR) AS key
    FROM post_boxes WHERE post_key NOT IN (SELECT post_key FROM bad_posts)
)
SELECT s.key, s.post_key,
    CASE WHEN s.post_key IN (SELECT key FROM valid) THEN 'stale' ELSE 'orphan' END AS reason
FROM stored_tags s WHERE s.post_key NOT IN (SELECT key FROM valid)
    OR s.post_key IN (SELECT key FROM posts) AND s.key NOT IN (SELECT key FROM fresh)
"""

FILTER_CANDIDATE_SCORES = """
SELECT c.media_url, timezone('UTC', c.scored_at) AS scored_at, c.det_index, c.class_id, c.score
FROM detector_candidates c
JOIN (SELECT media_url, max(scored_at) AS scored_at FROM detector_candidates GROUP BY media_url) r
    USING (media_url, scored_at)
WHERE CAST(c.score AS VARCHAR) <> 'nan' AND c.score >= CAST(0.3 AS FLOAT)
"""

ATTACH_CLASS_NAMES = """
SELECT c.media_url, timezone('UTC', c.scored_at) AS scored_at, c.det_index,
    regexp_replace(l.line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS class, l.line_no IS NULL AS bad_class
FROM detector_candidates c LEFT JOIN class_lines l ON l.line_no = c.class_id
"""

CANDIDATE_VALIDATION = """
SELECT * FROM (
    SELECT c.media_url, timezone('UTC', c.scored_at) AS scored_at, c.det_index,
        CASE WHEN CAST(score AS VARCHAR) = 'nan' OR CAST(box_top AS VARCHAR) = 'nan'
                  OR CAST(box_left AS VARCHAR) = 'nan' OR CAST(box_bottom AS VARCHAR) = 'nan'
                  OR CAST(box_right AS VARCHAR) = 'nan' THEN 'nan'
             WHEN l.line_no IS NULL THEN 'bad_class'
             WHEN box_bottom < box_top OR box_right < box_left THEN 'inverted'
             WHEN box_right < 0 OR box_left > img_width OR box_bottom < 0 OR box_top > img_height THEN 'outside'
        END AS problem
    FROM detector_candidates c LEFT JOIN class_lines l ON l.line_no = c.class_id
) WHERE problem IS NOT NULL
"""


CLASS_MIX_BY_LANGUAGE = TAG_PIPELINE_CTES + """
, lang_posts AS (SELECT coalesce(lang, 'und') AS lang, count(*) AS n
    FROM posts WHERE key NOT IN (SELECT post_key FROM bad_posts) GROUP BY 1),
per_class AS (
    SELECT coalesce(p.lang, 'und') AS lang, b.class, count(DISTINCT b.post_key) AS posts
    FROM tags b JOIN posts p ON p.key = b.post_key GROUP BY 1, 2
)
SELECT c.lang, c.class, c.posts, c.posts / l.n AS share FROM per_class c JOIN lang_posts l USING (lang)
"""

PHOTOS_BY_PLACE_CLASS = TAG_PIPELINE_CTES + """
SELECT p.country_code, b.class, count(DISTINCT b.post_key) AS posts
FROM post_boxes b JOIN posts p ON p.key = b.post_key
WHERE b.class IS NOT NULL AND p.has_place
GROUP BY p.country_code, b.class
"""

HASHTAG_CLASS_COUNTS = TAG_PIPELINE_CTES + """
, post_tags AS (
    SELECT DISTINCT key AS post_key, lower(unnest(hashtags)) AS tag FROM posts
),
post_classes AS (SELECT DISTINCT post_key, class FROM post_boxes WHERE class IS NOT NULL)
SELECT t.tag, c.class, count(*) AS posts
FROM post_tags t JOIN post_classes c USING (post_key)
WHERE t.tag IS NOT NULL
GROUP BY t.tag, c.class
"""

HOURLY_POST_VOLUME = TAG_PIPELINE_CTES + """
, records AS (
    SELECT DISTINCT ON (topic, part, off) topic, part, off, ts, error,
        CASE WHEN error IS NULL OR error = 'no_media'
             THEN json_extract_string(v, '$.entities.media[0].media_url') END AS media_url
    FROM checked
)
SELECT date_trunc('hour', ts) AS hour, count(*) AS records,
    count(*) FILTER (WHERE error IS NULL OR error = 'no_media') AS valid,
    count(*) FILTER (WHERE (error IS NULL OR error = 'no_media')
                       AND media_url IN (SELECT media_url FROM image_urls)) AS with_image
FROM records GROUP BY 1
"""

LATEST_POST_VERSIONS = TAG_PIPELINE_CTES + """
SELECT l.key, l.text, l.screen_name,
    (SELECT count(DISTINCT (v.topic, v.part, v.off)) FROM valid v WHERE v.key = l.key) AS versions, l.ts AS "timestamp"
FROM latest l
"""

SCORED_IMAGE_COVERAGE = TAG_PIPELINE_CTES + """
, run_counts AS (
    SELECT u.media_url,
        (SELECT count(DISTINCT scored_at) FROM detector_candidates c WHERE c.media_url = u.media_url) AS full_runs,
        (SELECT count(DISTINCT scored_at) FROM head_outputs h WHERE h.media_url = u.media_url) AS tiny_runs
    FROM image_urls u
)
SELECT media_url, full_runs, tiny_runs, full_runs > 0 OR tiny_runs > 0 AS scored FROM run_counts
"""

HEAD_DEPTH_VALIDATION = """
SELECT media_url, model, timezone('UTC', scored_at) AS scored_at, count(*) AS "rows",
    count(*) FILTER (WHERE len(class_logits) <> (SELECT count(*) FROM class_lines)
        OR CAST(tx AS VARCHAR) = 'nan' OR CAST(ty AS VARCHAR) = 'nan' OR CAST(tw AS VARCHAR) = 'nan'
        OR CAST(th AS VARCHAR) = 'nan' OR CAST(objectness AS VARCHAR) = 'nan'
        OR list_contains(list_transform(class_logits, lambda x: CAST(x AS VARCHAR)), 'nan')) AS bad_rows,
    bad_rows = 0 AS ok
FROM head_outputs GROUP BY media_url, model, 3
"""

# PNG header fields read from the bytes: width and height (big-endian at
# offsets 16 and 20) and colour type (offset 25).
_PNG_IMAGES = r"""
WITH bodies AS (
    SELECT DISTINCT media_url, body FROM media_fetches WHERE status = 200 AND body IS NOT NULL
),
images AS (
    SELECT media_url, octet_length(body) AS body_length,
        starts_with(hex(body), '89504E470D0A1A0A') AND ends_with(hex(body), '49454E44AE426082') AS ok,
        CAST(('0x' || substr(hex(body), 33, 8)) AS INTEGER) AS w,
        CAST(('0x' || substr(hex(body), 41, 8)) AS INTEGER) AS h,
        substr(hex(body), 51, 2) AS ct
    FROM bodies
)
"""

DECODE_MEDIA_IMAGES = _PNG_IMAGES + """
SELECT media_url, CAST(body_length AS INTEGER) AS body_length,
    CASE WHEN ok THEN w END AS width, CASE WHEN ok THEN h END AS height,
    CASE WHEN ok THEN CASE ct WHEN '00' THEN 1 WHEN '02' THEN 3 ELSE 4 END END AS channels,
    CASE WHEN ok THEN NULL ELSE 'bad_image' END AS error
FROM images
"""

IMAGE_SIZE_PROFILE = _PNG_IMAGES + """
SELECT w AS width, h AS height, count(DISTINCT media_url) AS images, w / h AS aspect, w < 32 OR h < 32 AS under_32
FROM images WHERE ok GROUP BY w, h
"""

LETTERBOX_GEOMETRY = _PNG_IMAGES + """
, g AS (
    SELECT media_url, w, h, least(CAST(416 AS DOUBLE) / w, CAST(416 AS DOUBLE) / h) AS scale
    FROM images WHERE ok
),
s AS (
    SELECT *, CAST(floor(w * scale) AS INTEGER) AS new_w, CAST(floor(h * scale) AS INTEGER) AS new_h FROM g
)
SELECT media_url, w AS width, h AS height, scale, new_w, new_h,
    (416 - new_w) // 2 AS pad_x, (416 - new_h) // 2 AS pad_y,
    w - w % 32 AS rounded_w, h - h % 32 AS rounded_h, (w - w % 32) = 0 OR (h - h % 32) = 0 AS too_small
FROM s
"""

# Query name -> its SQL statement, for the queries above.
BY_QUERY = {
    "post_object_tags": POST_OBJECT_TAGS,
    "explode_tags": POST_OBJECT_TAGS,
    "tags_as_strings": TAGS_AS_STRINGS,
    "posts_table_rows": POSTS_TABLE_ROWS,
    "inverted_box_report": INVERTED_BOX_REPORT,
    "reject_reason_counts": REJECT_REASON_COUNTS,
    "stream_offset_progress": STREAM_OFFSET_PROGRESS,
    "posts_without_tags": POSTS_WITHOUT_TAGS,
    "posts_with_all_classes": POSTS_WITH_ALL_CLASSES,
    "hot_image_reuse": HOT_IMAGE_REUSE,
    "post_records": POST_RECORDS,
    "first_media_url": FIRST_MEDIA_URL,
    "annotation_layout": ANNOTATION_LAYOUT,
    "hourly_post_volume": HOURLY_POST_VOLUME,
    "latest_post_versions": LATEST_POST_VERSIONS,
    "scored_image_coverage": SCORED_IMAGE_COVERAGE,
    "decode_media_images": DECODE_MEDIA_IMAGES,
    "image_size_profile": IMAGE_SIZE_PROFILE,
    "letterbox_geometry": LETTERBOX_GEOMETRY,
}
