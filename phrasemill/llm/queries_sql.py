"""Reference implementations of the corpus queries that can be expressed in DuckDB SQL. Not designed to scale."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

# Covers rule-based verdicts only; vocabulary-based verdicts are null here.
URL_RULE_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
urls AS (
    SELECT page_id, {_ASCII_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

JACCARD_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([array_to_string(w[i : i + 3], ' ')
                                  FOR i IN range(1, greatest(len(w) - 2, 2)) IF len(w) > 0]) AS shingles
    FROM (SELECT doc_id, {_WORDS.format(_ASCII_LOWER.format("text"))} AS w FROM documents)),
postings AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH words AS MATERIALIZED (
    SELECT doc_id, generate_subscripts(w, 1) AS place, unnest(w) AS word, len(w) AS size
    FROM (SELECT doc_id, {_WORDS.format("text")} AS w FROM documents)),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS ahead
    FROM words),
judged AS (SELECT *, place + 49 <= size AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
