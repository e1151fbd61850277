"""DuckDB SQL equivalents of the queries in ``plans.feature_lists``."""

from phrasemill.plans.shared_sql import (
    LATEST_TITLES,
    SUBMISSION_ID,
    cleaned,
    ngram_rows,
    join_with_spaces,
)

_COMMENTS = cleaned("forum_comments")

TOKEN_ARRAYS = f"""
SELECT id, retrieved_on, (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS token
FROM {_COMMENTS}"""

TERM_ARRAYS = f"""
SELECT id, if(body IS NULL, NULL, {join_with_spaces("c.terms")}) AS terms, len(c.terms)::INT AS term_count FROM {_COMMENTS} c"""

NGRAM_OCCURRENCES = f"""
SELECT id, retrieved_on, sentence_no, word_no, n, ngram FROM {ngram_rows("forum_comments", "id, retrieved_on")}"""

COMMUNITY_TERM_ARRAYS = f"""
SELECT id, {join_with_spaces("terms || coalesce(names, [])")} AS features, len(terms)::INT AS term_count,
       coalesce(len(names), 0)::INT AS community_count
FROM {_COMMENTS} LEFT JOIN (
    SELECT author, list_sort(list(DISTINCT 'community:' || community)) AS names FROM forum_comments
    WHERE author <> '[deleted]' AND community IS NOT NULL GROUP BY author) USING (author)"""

TITLE_CONTEXT_FEATURES = f"""
SELECT id, submission_id, {join_with_spaces("c.terms || ['title:' || term FOR term IN s.terms]")} AS features,
       len(list_intersect(c.terms, s.terms))::INT AS shared_terms
FROM {_COMMENTS} c JOIN {cleaned(LATEST_TITLES, "title")} s ON submission_id = {SUBMISSION_ID}"""
