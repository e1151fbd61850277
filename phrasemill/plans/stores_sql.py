"""DuckDB reference SQL for the queries in ``plans.stores``."""

from phrasemill.plans.shared_sql import (
    COMMENT_LINES,
    LATEST_COMMENTS,
    UTC_MONTH,
    accepted,
    cleaned,
)

_WINNING_VALUES = ", ".join(
    f"if(outcome = 'kept', stored.{name}, offered.{name}) AS {name}"
    for name in (
        "id",
        "body",
        "created_utc",
        "link_id",
        "author_flair_text",
        "retrieved_on",
    )
)

_MERGED = f"""(
    SELECT CASE WHEN stored.id IS NULL THEN 'inserted'
                WHEN offered.retrieved_on > stored.retrieved_on THEN 'updated' ELSE 'kept' END AS outcome,
           outcome = 'inserted' OR (outcome = 'updated' AND offered.body IS DISTINCT FROM stored.body) AS recleaned,
           {_WINNING_VALUES}
    FROM {LATEST_COMMENTS} stored FULL JOIN (
        FROM {accepted(COMMENT_LINES)}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, line_id DESC) = 1
    ) offered ON offered.id = stored.id)"""

COMMENT_STORE_UPSERT = f"SELECT id, body, created_utc, link_id, author_flair_text, retrieved_on, outcome FROM {_MERGED}"

CLEANED_STORE_REFRESH = f"""
SELECT id, retrieved_on, parsed, unigrams, bigrams, trigrams, recleaned FROM {cleaned(_MERGED)}"""

CLEANED_STORE_BACKFILL = f"""
SELECT {UTC_MONTH} AS utc_month, count(*) AS row_count, count(*) FILTER (body IS NULL) AS null_bodies,
       count(*) FILTER (parsed = '') AS empty_texts, coalesce(sum(length(parsed)), 0)::BIGINT AS parsed_chars,
       coalesce(sum(len(words)), 0)::BIGINT AS unigram_count, coalesce(sum(len(pairs)), 0)::BIGINT AS bigram_count,
       coalesce(sum(len(triples)), 0)::BIGINT AS trigram_count
FROM {cleaned("forum_comments")} GROUP BY utc_month"""
