"""DuckDB SQL equivalents of the queries in ``plans.phrases`` that have exact results."""

from phrasemill.plans.shared_sql import (
    LATEST_COMMENTS,
    LATEST_TITLES,
    SUBMISSION_ID,
    UTC_DAY,
    doc_term_counts,
    cleaned,
    ngram_rows,
    vocabulary,
)
from phrasemill.plans.vocabularies_sql import CORPUS, EXAMPLES

TOP_TERMS_BY_COMMUNITY = f"""
SELECT community, n, row_number() OVER (PARTITION BY community, n ORDER BY count(*) DESC, ngram)::INT AS place,
       ngram, count(*) AS occurrences, count(DISTINCT doc) AS documents
FROM {ngram_rows("forum_comments", "community")} GROUP BY community, n, ngram QUALIFY place <= 20"""

TOP_PHRASES_BY_SUBMISSION = f"""
SELECT submission_id,
       row_number() OVER (PARTITION BY submission_id ORDER BY count(DISTINCT doc) DESC, ngram)::INT AS place,
       title, ngram AS phrase, count(DISTINCT doc) AS documents
FROM {ngram_rows(LATEST_COMMENTS, f"{SUBMISSION_ID} AS submission_id")} JOIN {LATEST_TITLES} USING (submission_id)
WHERE n > 1 GROUP BY submission_id, title, ngram QUALIFY place <= 5"""

RISING_TERMS_BY_MONTH = f"""
WITH docs AS MATERIALIZED (SELECT doc, items, date_trunc('month', {UTC_DAY}) AS month FROM {CORPUS}),
counts AS MATERIALIZED (
    SELECT month, term, count(*) AS documents FROM docs JOIN {doc_term_counts("docs")} USING (doc) GROUP BY ALL),
grown AS (
    SELECT this.*, coalesce(earlier.documents, 0) AS previous_documents,
           (this.documents + 1) / (previous_documents + 1) AS growth
    FROM counts this
    LEFT JOIN counts earlier ON earlier.term = this.term AND earlier.month = this.month - INTERVAL 1 MONTH
    WHERE this.documents >= 5 AND this.month - INTERVAL 1 MONTH IN (SELECT month FROM docs))
SELECT strftime(month, '%Y-%m') AS utc_month,
       row_number() OVER (PARTITION BY month ORDER BY growth DESC, term)::INT AS place,
       term, documents, previous_documents, growth
FROM grown QUALIFY place <= 50"""

TERM_LABEL_ASSOCIATION = f"""
WITH docs AS MATERIALIZED {EXAMPLES},
labelled AS (SELECT doc, unnest(['positive', 'negative']) AS task, unnest([positive, negative]) AS flag FROM docs),
totals AS (
    SELECT task, count(*) FILTER (flag) AS ones, count(*) FILTER (NOT flag) AS zeros FROM labelled GROUP BY task),
tables AS (
    SELECT task, term, count(*) FILTER (flag)::DOUBLE AS a, count(*) FILTER (NOT flag)::DOUBLE AS b,
           ones - a AS c, zeros - b AS d
    FROM {doc_term_counts("docs")} SEMI JOIN {vocabulary("docs")} USING (term) JOIN labelled USING (doc) JOIN totals USING (task)
    GROUP BY task, term, ones, zeros)
SELECT task, term, a::BIGINT AS with_label, b::BIGINT AS without_label,
       (a + b + c + d) * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square,
       sign(a * d - b * c)::INT AS direction
FROM tables"""

PHRASE_COLLOCATIONS = f"""
WITH runs AS MATERIALIZED (
    SELECT doc, n, unnest([s[i : i + n - 1] FOR i IN range(1, len(s) - n + 2)]) AS words
    FROM (SELECT doc, unnest(sentences) AS s
          FROM (SELECT row_number() OVER () AS doc, sentences FROM {cleaned("forum_comments")})),
         (VALUES (1), (2), (3)) AS sizes(n)),
counts AS MATERIALIZED (
    SELECT words, n, count(*) AS occurrences, count(DISTINCT doc) AS documents,
           sum(count(*)) OVER (PARTITION BY n) AS total
    FROM runs GROUP BY words, n),
shares AS MATERIALIZED (SELECT words[1] AS word, occurrences / total AS share FROM counts WHERE n = 1)
SELECT array_to_string(words, ' ') AS phrase, n, occurrences, documents,
       total * a.share * b.share * coalesce(c.share, 1) AS expected_occurrences,
       occurrences / expected_occurrences AS lift
FROM counts JOIN shares a ON a.word = words[1] JOIN shares b ON b.word = words[2]
LEFT JOIN shares c ON c.word = words[3] WHERE documents >= 5"""
