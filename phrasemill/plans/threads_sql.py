"""DuckDB reference SQL for the queries in ``plans.threads``."""

from phrasemill.plans.shared_sql import LATEST_COMMENTS, RATED_COMMENTS, SUBMISSION_ID


def _join_audit_sql(name: str, left_table: str, left_key: str, right_table: str) -> str:
    return f"""
    SELECT '{name}' AS join_name, count(*) AS left_rows, count(*) FILTER (matches = 0) AS unmatched_rows,
           count(*) FILTER (matches > 1) AS multiplied_rows, coalesce(sum(matches), 0)::BIGINT AS joined_rows,
           coalesce(max(key_rows), 0)::BIGINT AS largest_key_rows
    FROM (SELECT matches, sum(matches) OVER (PARTITION BY left_key) AS key_rows
          FROM (SELECT left_key, (SELECT count(*) FROM {right_table} WHERE id = left_key) AS matches
                FROM (SELECT {left_key} AS left_key FROM {left_table})))"""


LABELED_COMMENTS = f"""
SELECT id, body, created_utc, link_id, author_flair_text, labeldem, labelgop, labeldjt FROM {RATED_COMMENTS}"""

COMMENTS_WITH_TITLES = f"""
SELECT c.id, body, c.created_utc, c.author_flair_text, s.id AS submission_id, title
FROM forum_comments c JOIN forum_submissions s ON s.id = {SUBMISSION_ID}"""

JOIN_KEY_AUDIT = " UNION ALL ".join(
    [
        _join_audit_sql(
            "rating_comment", "comment_labels", "input_id", "forum_comments"
        ),
        _join_audit_sql(
            "rating_submission", "comment_labels", "input_id", "forum_submissions"
        ),
        _join_audit_sql(
            "comment_submission_raw", "forum_comments", "link_id", "forum_submissions"
        ),
        _join_audit_sql(
            "comment_submission", "forum_comments", SUBMISSION_ID, "forum_submissions"
        ),
    ]
)

REPLY_ROOTS = f"""
WITH RECURSIVE comments AS MATERIALIZED (SELECT id, parent_id FROM {LATEST_COMMENTS}),
chains AS (
    SELECT id, id AS root_id, 0 AS reply_depth, coalesce(starts_with(parent_id, 't1_'), true) AS broken
    FROM comments c ANTI JOIN comments parent ON c.parent_id = 't1_' || parent.id
    UNION ALL
    SELECT c.id, root_id, reply_depth + 1, broken FROM chains JOIN comments c ON c.parent_id = 't1_' || chains.id)
SELECT id, root_id, reply_depth, coalesce(broken, true) AS broken_chain FROM comments LEFT JOIN chains USING (id)"""
