"""DuckDB SQL stating what the review-record jobs return, used to test them.

Timestamps compare in UTC; run with the DuckDB time zone set to UTC.
"""

from __future__ import annotations

EXTRACT_TEXT = "SELECT DISTINCT review_id, date, text FROM reviews"

REVIEW_DEDUP_LATEST = r"""
SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM reviews
QUALIFY date = max(date) OVER (PARTITION BY review_id)
"""

# Every reason is checked on the distinct (review_id, date) records.
REVIEW_VALIDATION = r"""
WITH records AS (
  SELECT review_id, date, count(*) AS copies, any_value(text) AS text, any_value(stars) AS stars,
         any_value(business_id) AS business_id, any_value(user_id) AS user_id
  FROM reviews GROUP BY review_id, date),
flags AS (
  SELECT r.*,
         r.business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
           AS unknown_business,
         r.user_id NOT IN (SELECT user_id FROM reviewers WHERE user_id IS NOT NULL) AS unknown_user
  FROM records r)
SELECT review_id, date, 'repeat' AS reason, (copies - 1)::BIGINT AS rows FROM flags WHERE copies > 1
UNION ALL
SELECT review_id, date, 'null_text', copies FROM flags
  WHERE text IS NULL OR regexp_full_match(text, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')
UNION ALL
SELECT review_id, date, 'bad_stars', copies FROM flags WHERE stars IS NULL OR stars NOT BETWEEN 1 AND 5
UNION ALL
SELECT review_id, date, 'bad_date', copies FROM flags
  WHERE date < TIMESTAMP '2005-01-01' OR date >= TIMESTAMP '2019-01-01'
UNION ALL
SELECT review_id, date, 'unknown_business', copies FROM flags WHERE unknown_business
UNION ALL
SELECT review_id, date, 'unknown_user', copies FROM flags WHERE unknown_user
"""

PREPARE_CORPUS = r"""
WITH latest AS (""" + REVIEW_DEDUP_LATEST + r"""),
toks AS (
  SELECT review_id,
         list_filter(string_split_regex(lower(regexp_replace(coalesce(text, ''),
                     '[^\p{L}\p{N}_ \t\n\r\f]', '', 'g')), '[ \t\n\r\f]+'), lambda x: x <> '')
           AS tokens
  FROM latest)
SELECT review_id, array_to_string(tokens, ' ') AS value FROM toks WHERE len(tokens) > 50
"""

REVIEW_UPSERT_MERGE = r"""
WITH latest AS (""" + REVIEW_DEDUP_LATEST + r"""),
changes AS (SELECT DISTINCT * FROM review_updates),
winners AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY event_at DESC, update_id DESC) = 1)
SELECT review_id, user_id, business_id, stars, text, date AS updated_at, 'base' AS source
FROM latest WHERE review_id NOT IN (SELECT review_id FROM winners)
UNION ALL
SELECT review_id, user_id, business_id, stars, text, event_at, 'feed'
FROM winners WHERE op <> 'delete'
"""

REVIEW_HISTORY = r"""
WITH feed AS (
  SELECT * FROM review_updates
  QUALIFY row_number() OVER (PARTITION BY review_id, event_at ORDER BY update_id DESC) = 1),
versions AS (
  SELECT DISTINCT review_id, date AS valid_from, user_id, business_id, stars, text, 'base' AS source, 'upsert' AS op
  FROM reviews r WHERE NOT EXISTS (SELECT 1 FROM feed f WHERE f.review_id = r.review_id AND f.event_at <= r.date)
  UNION ALL
  SELECT review_id, event_at, user_id, business_id, stars, text, 'feed', op FROM feed),
periods AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY review_id ORDER BY valid_from) AS valid_to FROM versions)
SELECT review_id, valid_from, valid_to, user_id, business_id, stars, text, source FROM periods WHERE op <> 'delete'
"""

CORPUS_LINE_CHECKS = r"""
WITH lines AS (
  SELECT line_no, value,
         len(list_filter(string_split_regex(lower(regexp_replace(value,
             '[^\p{L}\p{N}_ \t\n\r\f]', '', 'g')), '[ \t\n\r\f]+'), lambda x: x <> '')) AS n,
         lower(regexp_replace(value, '[^\p{L}\p{N}_ \t\n\r\f]', '', 'g')) AS cleaned,
         array_to_string(list_filter(string_split_regex(value,
             '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}\x{001C}-\x{001F}]+'),
             lambda x: x <> ''), ' ') AS respaced,
         min(line_no) OVER (PARTITION BY value) AS first_line_no
  FROM review_lines)
SELECT line_no, 'empty' AS reason, NULL::BIGINT AS first_line_no FROM lines WHERE n = 0
UNION ALL SELECT line_no, 'short', NULL FROM lines WHERE n BETWEEN 1 AND 50
UNION ALL SELECT line_no, 'not_clean', NULL FROM lines WHERE cleaned <> value
UNION ALL SELECT line_no, 'spacing', NULL FROM lines WHERE respaced <> value
UNION ALL SELECT line_no, 'repeat', first_line_no FROM lines WHERE first_line_no < line_no
"""

STREAM_TERM_DF_DAILY = r"""
WITH changes AS (
  SELECT DISTINCT update_id, review_id, event_at, text FROM review_updates
  WHERE op = 'upsert' AND text IS NOT NULL),
toks AS (
  SELECT review_id, CAST(event_at AS DATE) AS day,
         list_filter(string_split_regex(lower(regexp_replace(text,
             '[^\p{L}\p{N}_ \t\n\r\f]', '', 'g')), '[ \t\n\r\f]+'), lambda x: x <> '') AS tokens
  FROM changes),
terms AS (SELECT DISTINCT day, unnest(tokens) AS term, review_id FROM toks)
SELECT day, term, count(*)::BIGINT AS reviews FROM terms GROUP BY day, term
"""

BY_QUERY = {
    "extract_text": EXTRACT_TEXT,
    "review_dedup_latest": REVIEW_DEDUP_LATEST,
    "review_validation": REVIEW_VALIDATION,
    "prepare_corpus": PREPARE_CORPUS,
    "review_upsert_merge": REVIEW_UPSERT_MERGE,
    "review_history": REVIEW_HISTORY,
    "review_feed_stream_merge": REVIEW_UPSERT_MERGE,
    "corpus_line_checks": CORPUS_LINE_CHECKS,
    "stream_term_df_daily": STREAM_TERM_DF_DAILY,
}
