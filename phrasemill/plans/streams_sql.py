"""DuckDB reference SQL for the queries in ``plans.streams`` that have exact results.

Each statement computes a stream's final output in batch over the full tables.
"""

from phrasemill.plans.cleaning_sql import SANITIZE_COMMENT_DUMP
from phrasemill.plans.shared_sql import (
    LATEST_COMMENTS,
    LATEST_TITLES,
    RATED_COMMENTS,
    SUBMISSION_ID,
    UTC_DAY,
    cleaned,
    vectorized,
    vocabulary,
)
from phrasemill.plans.vocabularies_sql import CORPUS, EXAMPLES

STREAM_SANITIZE_DUMP = f"SELECT * EXCLUDE (body) FROM ({SANITIZE_COMMENT_DUMP})"

STREAM_COMMENT_TITLES = f"""
SELECT id, retrieved_on, submission_id, title
FROM forum_comments JOIN {LATEST_TITLES} ON submission_id = {SUBMISSION_ID}"""

STREAM_RATINGS_MEET_COMMENTS = (
    f"SELECT id, retrieved_on, body, labeldjt, positive, negative FROM {RATED_COMMENTS}"
)

STREAM_LATEST_COMMENTS = f"""
SELECT id, retrieved_on, score, parsed, rows_seen
FROM {cleaned(LATEST_COMMENTS)} JOIN (SELECT id, count(*) AS rows_seen FROM forum_comments GROUP BY id) USING (id)"""

STREAM_VOCABULARY = f"SELECT term, occurrences, documents FROM {vocabulary(CORPUS)}"

STREAM_FEATURIZE = f"""
WITH docs AS MATERIALIZED {CORPUS}
SELECT id, retrieved_on, features, len(items) - known AS unknown_count
FROM {vectorized("docs", vocabulary(EXAMPLES))}"""

STREAM_DAILY_TOP_BIGRAMS = f"""
SELECT utc_day, row_number() OVER (PARTITION BY utc_day ORDER BY count(*) DESC, bigram)::INT AS place,
       bigram, count(*) AS occurrences
FROM (SELECT {UTC_DAY} AS utc_day, unnest(pairs) AS bigram FROM {cleaned("forum_comments")})
GROUP BY utc_day, bigram QUALIFY place <= 10"""
