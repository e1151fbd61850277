"""DuckDB SQL equivalents of the queries in ``plans.ingest``."""

from phrasemill.plans.shared_sql import (
    COMMENT_LINES,
    RATING_LINES,
    SUBMISSION_ID,
    SUBMISSION_LINES,
    accepted,
)

_JOINED_COLUMNS = """input_id, body, labeldem, labelgop, labeldjt, c.created_utc::TEXT AS created_utc, link_id,
       c.author_flair_text, c.id, title"""

_DELIVERED_RATED = (
    f"{accepted(RATING_LINES)} JOIN {accepted(COMMENT_LINES)} c ON id = input_id"
)

INGEST_LABELED_COMMENTS = f"""
SELECT {_JOINED_COLUMNS} FROM {_DELIVERED_RATED} JOIN {accepted(SUBMISSION_LINES)} ON submission_id = {SUBMISSION_ID}"""

INGEST_SAME_ID_JOIN = f"""
SELECT input_id, labeldem, labelgop, labeldjt, submission_id, title, id, body, created_utc, link_id, author_flair_text
FROM {_DELIVERED_RATED} JOIN {accepted(SUBMISSION_LINES)} ON submission_id = input_id"""

ARCHIVE_JOINED_EXPORT = f"""
SELECT {_JOINED_COLUMNS}
FROM comment_labels JOIN forum_comments c ON c.id = input_id JOIN forum_submissions s ON s.id = {SUBMISSION_ID}"""
