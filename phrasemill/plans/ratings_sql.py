"""DuckDB SQL equivalents of the queries in ``plans.ratings``."""

from phrasemill.plans.shared_sql import (
    LATEST_COMMENTS,
    LATEST_TITLES,
    SUBMISSION_ID,
    UTC_DAY,
)
from phrasemill.plans.threads_sql import REPLY_ROOTS

_LABELS = """(
    SELECT input_id, unnest(['labeldem', 'labelgop', 'labeldjt']) AS label_name,
           unnest([labeldem, labelgop, labeldjt]) AS label_value FROM comment_labels)"""

_PAIRS = f"{_LABELS} JOIN {LATEST_COMMENTS} ON id = input_id"

_SENTIMENT = """count(*) AS ratings, count(*) FILTER (label_value = 1) AS positives,
       count(*) FILTER (label_value = -1) AS negatives, (positives - negatives) / ratings AS net_sentiment"""

LABEL_FLAGS = f"""
SELECT *, coalesce(label_value = 1, false) AS positive, coalesce(label_value = -1, false) AS negative FROM {_LABELS}"""

LABEL_DISTRIBUTION = f"""
SELECT label_name, label_value, count(*) AS ratings, count(DISTINCT input_id) AS rated_ids,
       count(*) / (SELECT count(*) FROM comment_labels) AS rating_share,
       coalesce(label_value IN (1, 0, -1, -99), false) AS in_domain
FROM {_LABELS} GROUP BY label_name, label_value"""

LABEL_CONFLICTS = f"""
SELECT input_id, label_name, count(*) AS ratings, count(*) FILTER (label_value = 1) AS positives,
       count(*) FILTER (label_value = 0) AS neutrals, count(*) FILTER (label_value = -1) AS negatives,
       count(*) FILTER (label_value IS NULL OR label_value NOT IN (1, 0, -1)) AS unusable,
       count(DISTINCT label_value) FILTER (label_value IN (1, 0, -1)) > 1 AS conflicting
FROM {_LABELS} GROUP BY input_id, label_name HAVING count(*) > 1"""

RATER_AGREEMENT = f"""
WITH verdicts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS no, count(*) OVER (PARTITION BY input_id, label_name) - 1 AS others
    FROM {_LABELS} WHERE label_value IN (1, 0, -1) QUALIFY others > 0),
observed AS (
    SELECT label_name, count(DISTINCT input_id) AS comment_count, count(DISTINCT a.no) AS ratings,
           sum((a.label_value = b.label_value)::INT / a.others) / ratings AS agreement
    FROM verdicts a JOIN verdicts b USING (input_id, label_name) WHERE a.no <> b.no GROUP BY label_name),
expected AS (
    SELECT label_name, sum(n * (n - 1)) / (sum(n) * (sum(n) - 1)) AS chance
    FROM (SELECT label_name, count(*) AS n FROM verdicts GROUP BY label_name, label_value) GROUP BY label_name)
SELECT observed.*, 1 - (1 - agreement) / nullif(1 - chance, 0) AS alpha
FROM observed JOIN expected USING (label_name)"""

RATED_COMMENT_EDITS = """
SELECT id, ratings, count(*) AS fetches, count(DISTINCT [body]) AS versions,
       first(body ORDER BY retrieved_on) AS first_body, last(body ORDER BY retrieved_on) AS latest_body
FROM forum_comments JOIN (SELECT input_id AS id, count(*) AS ratings FROM comment_labels GROUP BY 1) USING (id)
GROUP BY id, ratings HAVING versions > 1"""

RATED_SENTIMENT_BY_DEPTH = f"""
SELECT if(broken_chain, NULL, reply_depth) AS reply_depth, label_name, {_SENTIMENT}
FROM {_LABELS} JOIN ({REPLY_ROOTS}) ON id = input_id GROUP BY 1, 2"""

RATED_SENTIMENT_BY_DAY = (
    f"SELECT {UTC_DAY} AS utc_day, label_name, {_SENTIMENT} FROM {_PAIRS} GROUP BY 1, 2"
)

RATED_SENTIMENT_BY_FLAIR = (
    f"SELECT author_flair_text, label_name, {_SENTIMENT} FROM {_PAIRS} GROUP BY 1, 2"
)

RATED_SENTIMENT_BY_SUBMISSION = f"""
SELECT submission_id, title, {_SENTIMENT}
FROM {_PAIRS} JOIN {LATEST_TITLES} ON submission_id = {SUBMISSION_ID} WHERE label_name = 'labeldjt' GROUP BY 1, 2"""
