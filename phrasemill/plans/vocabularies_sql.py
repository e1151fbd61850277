"""DuckDB SQL equivalents of the queries in ``plans.vocabularies``."""

from phrasemill.plans.shared_sql import (
    COMMENT_LINES,
    RATED_COMMENTS,
    UTC_MONTH,
    accepted,
    doc_term_counts,
    documents,
    term_counts,
    vectorized,
    vocabulary,
)

CORPUS = documents("forum_comments", "id, retrieved_on, created_utc, author")
EXAMPLES = documents(RATED_COMMENTS, "id, positive, negative")

_OLD_AND_NEW = f"(SELECT id, body FROM forum_comments UNION ALL SELECT id, body FROM {accepted(COMMENT_LINES)})"

TERM_FREQUENCIES = f"SELECT * FROM {term_counts(CORPUS)}"

CORPUS_VOCABULARY = f"SELECT * FROM {vocabulary(CORPUS)}"

COUNT_VECTORS = f"""
WITH docs AS MATERIALIZED {CORPUS}, vocab AS MATERIALIZED {vocabulary("docs")}
SELECT id, (SELECT count(*) FROM vocab)::INT AS vector_size, nonzeros, known AS known_terms, features
FROM {vectorized("docs", "vocab", "term_index || ':' || tf", "term_index")}"""

DOCUMENT_TERM_COUNTS = f"""
WITH docs AS MATERIALIZED {CORPUS}
SELECT id, retrieved_on, term, tf AS occurrences
FROM docs JOIN {doc_term_counts("docs")} USING (doc) SEMI JOIN {vocabulary("docs")} USING (term)"""

BINARY_TRAINING_SET = f"""
WITH docs AS MATERIALIZED {EXAMPLES}
SELECT id, features, nonzeros, positive::INT AS positive, negative::INT AS negative
FROM {vectorized("docs", vocabulary("docs"), "term")}"""

VOCABULARY_INCREMENTAL_MERGE = f"""
SELECT term, fresh.term_index, earlier.term_index AS old_index, fresh.occurrences, fresh.documents
FROM {vocabulary(documents(_OLD_AND_NEW, "id"))} fresh LEFT JOIN {vocabulary(CORPUS)} earlier USING (term)"""

VOCABULARY_FLOOR_SWEEP = f"""
WITH counts AS MATERIALIZED {term_counts(CORPUS)}
SELECT min_documents, count(term) AS qualifying_terms, least(count(term), 262144) AS vocabulary_size,
       coalesce(sum(occurrences) FILTER (place <= 262144), 0)::BIGINT AS covered_occurrences,
       covered_occurrences / (SELECT sum(occurrences) FROM counts) AS coverage
FROM (SELECT *, row_number() OVER (PARTITION BY min_documents ORDER BY occurrences DESC) AS place
      FROM (SELECT unnest([1, 2, 3, 5, 10, 20, 50, 100]) AS min_documents)
      LEFT JOIN counts ON documents >= min_documents)
GROUP BY min_documents"""

VOCABULARY_COVERAGE_BY_MONTH = f"""
WITH docs AS MATERIALIZED {CORPUS}
SELECT {UTC_MONTH} AS utc_month, count(*) AS documents, sum(len(items))::BIGINT AS all_terms,
       sum(known)::BIGINT AS known_terms, count(*) FILTER (nonzeros = 0) AS empty_vectors,
       known_terms / nullif(all_terms, 0) AS coverage
FROM {vectorized("docs", vocabulary(EXAMPLES))} GROUP BY utc_month"""

TOKEN_QUIRK_IMPACT = f"""
SELECT term AS feature,
       coalesce(legacy.documents, 0) AS token_documents, coalesce(clean.documents, 0) AS term_documents,
       CASE WHEN term_documents < 5 THEN 'only_token' WHEN token_documents < 5 THEN 'only_term'
            ELSE 'miscounted' END AS effect
FROM {term_counts(documents("forum_comments", "id", "tokens"))} legacy
FULL JOIN {term_counts(CORPUS)} clean USING (term)
WHERE token_documents <> term_documents AND greatest(token_documents, term_documents) >= 5"""
