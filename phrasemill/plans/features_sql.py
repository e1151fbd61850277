"""DuckDB SQL equivalents of the queries in ``plans.features``."""

from phrasemill.plans.ingest_sql import INGEST_LABELED_COMMENTS
from phrasemill.plans.shared_sql import (
    COMMENT_LINES,
    FLAGS,
    JOINED_LINES,
    accepted,
    cleaned,
    documents,
    vectorized,
    vocabulary,
)


def _labelled_features(source: str) -> str:
    return f"""
    WITH docs AS MATERIALIZED {documents(source, "id, labeldjt", "tokens")}
    SELECT id, labeldjt, len(items) AS token_count, features, {FLAGS} FROM {vectorized("docs", vocabulary("docs"))}"""


_JOINED_VOCABULARY = vocabulary(documents(accepted(JOINED_LINES), "id", "tokens"))

SENTIMENT_FEATURES = _labelled_features(accepted(JOINED_LINES))

DUMPS_TO_FEATURES = _labelled_features(
    f"(SELECT id, labeldjt, nullif(body, '') AS body FROM ({INGEST_LABELED_COMMENTS}))"
)

SENTIMENT_VOCABULARY = f"""
SELECT term AS token, term_index AS token_index, occurrences, documents FROM {_JOINED_VOCABULARY}"""

FEATURIZE_NEW_DUMP = f"""
WITH docs AS MATERIALIZED {documents(accepted(COMMENT_LINES), "line_id, id", "tokens")}
SELECT line_id, id, len(items) AS token_count, len(items) - known AS unknown_count, features
FROM {vectorized("docs", _JOINED_VOCABULARY)}"""

SQL_TOKEN_PROJECTION = f"""
SELECT id, labeldjt, unigrams || ' ' || bigrams || ' ' || trigrams AS body FROM {cleaned(accepted(JOINED_LINES))}"""
