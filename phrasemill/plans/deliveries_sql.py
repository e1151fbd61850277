"""DuckDB SQL equivalents of the queries in ``plans.deliveries``."""

from phrasemill.plans.shared_sql import (
    COMMENT_LINES,
    JOINED_LINES,
    RATING_LINES,
    SUBMISSION_LINES,
)

READ_COMMENT_DUMP = f"""
SELECT line_id, status, id, body, created_utc, link_id, author_flair_text, retrieved_on FROM {COMMENT_LINES}"""

READ_SUBMISSION_DUMP = f"SELECT * EXCLUDE (file_name) FROM {SUBMISSION_LINES}"

READ_LABEL_CSV = f"""
SELECT * EXCLUDE (file_name),
       if(status = 'accepted',
          len([x FOR x IN [labeldem, labelgop, labeldjt] IF x IN (1, 0, -1, -99)]) = 3, NULL) AS in_domain
FROM {RATING_LINES}"""

READ_JOINED_CSV = (
    f"SELECT line_id AS record_id, * EXCLUDE (line_id, file_name) FROM {JOINED_LINES}"
)

DUMP_SCHEMA_LISTING = r"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY dump_name) AS object_lines
    FROM (SELECT 'comments' AS dump_name, * FROM comment_lines UNION ALL SELECT 'submissions', * FROM submission_lines)
    WHERE json_type(if(json_valid(line), line, NULL)) = 'OBJECT')
SELECT dump_name,
       replace(regexp_replace(node.fullkey[3:], '\[[0-9]+\]', '[]', 'g'), '"', '') AS field_path,
       CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                      WHEN 'DOUBLE' THEN 'float' ELSE lower(node.type) END AS json_type,
       count(DISTINCT line_id) AS line_count,
       object_lines
FROM objects, json_tree(line) AS node WHERE node.fullkey <> '$' GROUP BY ALL"""

DUMP_FIELD_CHECK = """
WITH lines AS MATERIALIZED (
    SELECT dump_name, file_name, if(json_type(if(json_valid(line), line, NULL)) = 'OBJECT', line, NULL) AS object
    FROM (SELECT 'comments' AS dump_name, * FROM comment_lines
          UNION ALL SELECT 'submissions', * FROM submission_lines)),
files AS (SELECT dump_name, file_name, count(object) AS object_lines FROM lines GROUP BY ALL),
expected AS (
    SELECT 'comments' AS dump_name, unnest(['id', 'body', 'link_id', 'author_flair_text']) AS field_name,
           true AS is_text
    UNION ALL SELECT 'comments', unnest(['created_utc', 'retrieved_on']), false
    UNION ALL SELECT 'submissions', unnest(['id', 'title', 'selftext']), true),
found AS (
    SELECT dump_name, file_name, field_name, count(*) AS present, count(*) FILTER (type = 'NULL') AS nulls,
           count(*) FILTER (type <> 'NULL' AND CASE is_text
               WHEN true THEN type <> 'VARCHAR'
               WHEN false THEN try_cast(regexp_extract(text, '^[+-]?[0-9]+$') AS BIGINT) IS NULL END) AS mistyped
    FROM (SELECT dump_name, file_name, entry.key AS field_name, entry.type, entry.value ->> '$' AS text
          FROM lines, json_each(object) AS entry)
    LEFT JOIN expected USING (dump_name, field_name) GROUP BY ALL)
SELECT dump_name, file_name, field_name, object_lines, coalesce(present, 0) AS present_lines,
       coalesce(nulls, 0) AS null_lines, coalesce(mistyped, 0) AS mistyped_lines,
       CASE WHEN is_text IS NULL THEN 'extra' WHEN present_lines = 0 THEN 'missing'
            WHEN null_lines = present_lines THEN 'all_null' WHEN mistyped_lines > 0 THEN 'mistyped'
            ELSE 'ok' END AS finding
FROM (SELECT * EXCLUDE (object_lines) FROM files JOIN expected USING (dump_name))
FULL JOIN found USING (dump_name, file_name, field_name) JOIN files USING (dump_name, file_name)"""

LOAD_REJECT_REPORT = f"""
SELECT table_name, file_name, status, count(*) AS line_count, min(line_id) AS first_id,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, file_name) AS file_share
FROM (SELECT 'comment_lines' AS table_name, file_name, status, line_id FROM {COMMENT_LINES}
      UNION ALL SELECT 'submission_lines', file_name, status, line_id FROM {SUBMISSION_LINES}
      UNION ALL SELECT 'label_lines', file_name, status, line_id FROM {RATING_LINES}
      UNION ALL SELECT 'joined_records', file_name, status, line_id FROM {JOINED_LINES})
GROUP BY table_name, file_name, status"""
