"""DuckDB SQL equivalents of the queries in ``plans.cleaning``."""

from phrasemill.plans.shared_sql import (
    ALL_LETTERS,
    COMMENT_LINES,
    SUBMISSION_LINES,
    accepted,
    cleaned,
    join_with_spaces,
)

_COMMENTS = cleaned("forum_comments")

_SUBMISSION_FIELDS = f"""(
    SELECT line_id, submission_id, unnest(['title', 'selftext']) AS field_name, unnest([title, selftext]) AS body
    FROM {accepted(SUBMISSION_LINES)})"""

SANITIZE_COMMENT_DUMP = f"""
SELECT line_id, id, body, parsed, unigrams, bigrams, trigrams FROM {cleaned(accepted(COMMENT_LINES))}"""

SANITIZE_SUBMISSION_DUMP = f"""
SELECT line_id, field_name, submission_id, parsed, unigrams, bigrams, trigrams FROM {cleaned(_SUBMISSION_FIELDS)}"""

SANITIZE_RECORDS = f"SELECT id, parsed, unigrams, bigrams, trigrams FROM {_COMMENTS}"

SANITIZE_UNICODE_DOCUMENTS = f"""
SELECT doc_id, parsed, unigrams, bigrams, {join_with_spaces("triples")} AS trigrams
FROM {cleaned("documents", "text", ALL_LETTERS)}"""

TEXT_STRIP_URLS = """
WITH RECURSIVE steps AS (
    SELECT id, translate(body, chr(10) || chr(9), '  ') AS stripped, if(body IS NULL, NULL, 0) AS removals
    FROM forum_comments
    UNION ALL
    SELECT id, regexp_replace(stripped, 'http[^ ]* ?', ''), removals + 1 FROM steps WHERE contains(stripped, 'http'))
SELECT * FROM steps WHERE stripped IS NULL OR NOT contains(stripped, 'http')"""

TEXT_NORMALIZE = f"SELECT id, normalized FROM {_COMMENTS}"

TEXT_SEPARATE_PUNCTUATION = f"""
SELECT id, replace({join_with_spaces("outer_list")}, ' ', '') AS outer_signs, separated FROM {_COMMENTS}"""

TEXT_REMOVE_PUNCTUATION = f"""
SELECT id, replace({join_with_spaces("gone")}, ' ', '') AS removed_signs, plain AS remaining
FROM (SELECT *,
             list_sort(list_distinct([c FOR c IN regexp_extract_all(separated, '.') IF NOT contains(plain, c)])) AS gone
      FROM {_COMMENTS})"""

TEXT_PARSED = f"SELECT id, parsed FROM {_COMMENTS}"

TEXT_SENTENCES = f"""
SELECT id, retrieved_on, (place - 1)::INT AS sentence_no, array_to_string(s, ' ') AS sentence, len(s)::INT AS word_count
FROM (SELECT id, retrieved_on, generate_subscripts(sentences, 1) AS place, unnest(sentences) AS s FROM {_COMMENTS})"""

CONTRACTION_RESTORE = f"""
SELECT id, {join_with_spaces("[coalesce(spellings[word], word) FOR word IN words]")} AS restored_text,
       len([word FOR word IN words IF spellings[word] IS NOT NULL])::INT AS replaced
FROM (SELECT id, words, (SELECT map(list(bare), list(restored)) FROM contractions) AS spellings FROM {_COMMENTS})"""

CLEANING_LOSS_REPORT = f"""
SELECT unicode(sign) AS code_point,
       sum(length(separated) - length(replace(separated, sign, '')))
           FILTER (NOT contains(parsed, sign))::BIGINT AS deletions,
       count(*) FILTER (NOT contains(parsed, sign)) AS documents,
       count(*) FILTER (contains(parsed, sign)) AS surviving_documents
FROM (SELECT separated, parsed, unnest(list_distinct(regexp_extract_all(separated, '[^a-z0-9 ]'))) AS sign
      FROM {_COMMENTS})
GROUP BY sign HAVING deletions > 0"""
