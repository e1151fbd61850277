"""DuckDB reference SQL for the queries in ``plans.scoring`` that have exact results."""

from phrasemill.plans.shared_sql import (
    LATEST_COMMENTS,
    doc_term_counts,
    cleaned,
    documents,
    vocabulary,
)
from phrasemill.plans.vocabularies_sql import EXAMPLES


def _log_odds(label: str) -> str:
    return f"""(
    WITH counts AS (
        SELECT term, sum(tf * {label}::INT) AS ones, sum(tf * (NOT {label})::INT) AS zeros
        FROM {doc_term_counts("examples")} SEMI JOIN vocab USING (term) JOIN examples USING (doc) GROUP BY term),
    weights AS (
        SELECT term, ln((ones + 1) / (sum(ones) OVER () + count(*) OVER ()))
                     - ln((zeros + 1) / (sum(zeros) OVER () + count(*) OVER ())) AS weight FROM counts)
    SELECT id, coalesce(sum(tf * weight), 0) + (
        SELECT ln((count(*) FILTER ({label}) + 1) / (count(*) FILTER (NOT {label}) + 1)) FROM examples
    ) AS {label}_log_odds
    FROM docs LEFT JOIN {doc_term_counts("docs")} USING (doc) LEFT JOIN weights USING (term) GROUP BY id)"""


def _explanations_sql(label: str) -> str:
    return f"""(
    WITH counts AS (
        SELECT term, sum(tf * {label}::INT) + 1 AS ones, sum(tf * (NOT {label})::INT) + 1 AS zeros
        FROM {doc_term_counts("examples")} SEMI JOIN vocab USING (term) JOIN examples USING (doc) GROUP BY term),
    weights AS (SELECT term, ln((ones / sum(ones) OVER ()) / (zeros / sum(zeros) OVER ())) AS weight FROM counts)
    SELECT id, '{label}' AS task, if(weight > 0, 'for', 'against') AS direction,
           row_number() OVER (
               PARTITION BY id, weight > 0
               ORDER BY abs(tf * weight) DESC, sign(weight) * term_index DESC)::INT AS place,
           term, tf AS occurrences, tf * weight AS contribution
    FROM docs JOIN {doc_term_counts("docs")} USING (doc) JOIN weights USING (term) JOIN vocab USING (term)
    WHERE weight <> 0 QUALIFY place <= 3)"""


def _propagation_step_sql(step: int) -> str:
    return f"""
words_{step} AS MATERIALIZED (
    SELECT word, count(*) AS documents, count(anchor) AS anchored_documents, avg(value) AS value
    FROM edges JOIN comments_{step - 1} USING (id) GROUP BY word),
comments_{step} AS MATERIALIZED (
    SELECT id, coalesce(anchor, avg(value)) AS value FROM edges JOIN words_{step} USING (word) GROUP BY id, anchor)"""


NAIVE_BAYES_SENTIMENT = f"""
WITH examples AS MATERIALIZED {EXAMPLES}, vocab AS MATERIALIZED {vocabulary("examples")},
     docs AS MATERIALIZED {documents(LATEST_COMMENTS, "id")}
SELECT * FROM {_log_odds("positive")} JOIN {_log_odds("negative")} USING (id)"""

SENTIMENT_EXPLANATIONS = f"""
WITH examples AS MATERIALIZED {EXAMPLES}, vocab AS MATERIALIZED {vocabulary("examples")},
     docs AS MATERIALIZED {documents(LATEST_COMMENTS, "id")}
FROM {_explanations_sql("positive")} UNION ALL FROM {_explanations_sql("negative")}"""

WORD_POLARITY_PROPAGATION = f"""
WITH edges AS MATERIALIZED (
    SELECT id, word, anchor
    FROM (SELECT id, unnest(list_distinct(words)) AS word FROM {cleaned(LATEST_COMMENTS)})
    LEFT JOIN (SELECT input_id AS id, avg(labeldjt) AS anchor FROM comment_labels
               WHERE labeldjt IN (1, 0, -1) GROUP BY input_id) USING (id)
    QUALIFY count(*) OVER (PARTITION BY word) >= 5),
comments_0 AS (SELECT DISTINCT id, coalesce(anchor, 0) AS value FROM edges),
{",".join(_propagation_step_sql(step) for step in range(1, 11))}
SELECT word, documents, anchored_documents, (1 + value) / 2 AS polarity FROM words_10"""
