"""Shared SQL fragments for the ``*_sql`` modules, which provide DuckDB reference implementations of the queries.

The SQL follows the definitions literally, is not optimized for scale, and shares no code with the Spark jobs. The
tests compare the two. Subqueries are parenthesized, and each table must be registered as a view of the same name.
"""

ASCII_LETTERS = "a-z0-9"
ALL_LETTERS = r"\p{L}\p{M}\p{N}"

SUBMISSION_ID = "regexp_replace(link_id, '^t[0-9]_', '')"
UTC_DAY = "make_timestamp(created_utc * 1000000)::DATE"
UTC_MONTH = f"strftime({UTC_DAY}, '%Y-%m')"
FLAGS = "coalesce(labeldjt = 1, false) AS positive, coalesce(labeldjt = -1, false) AS negative"

LATEST_COMMENTS = "(FROM forum_comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1)"
LATEST_TITLES = """(
    SELECT id AS submission_id, title FROM forum_submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1)"""
RATED_COMMENTS = (
    f"(SELECT *, {FLAGS} FROM comment_labels JOIN forum_comments ON id = input_id)"
)


def cleaned(
    source: str, text_column: str = "body", letters: str = ASCII_LETTERS
) -> str:
    """Build a subquery that adds a column for each cleaning stage of ``text_column``, up to ``terms`` and ``tokens``."""
    special_char_pattern = f"[^{letters} .!?,;:]"
    remove_char_lambda = "lambda t, sign: replace(t, sign, '')"
    stages = {
        "one_line": f"translate({text_column}, chr(10) || chr(9), '  ')",
        "stripped": """list_reduce(
            CASE WHEN contains(one_line, 'http') THEN regexp_extract_all(one_line, 'p') ELSE [] END,
            lambda rest, _: regexp_replace(rest, 'http[^ ]* ?', ''), one_line)""",
        "evened": r"""trim(regexp_replace(stripped, '[\s\x0b\x1c-\x1f\x{85}\p{Z}()\[\]{}"“”]+', ' ', 'g'), ' ')""",
        "normalized": r"""lower(regexp_replace(
            replace(evened, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g'))""",
        "outer_list": rf"list_sort(list_distinct(regexp_extract_all(normalized, '([^{letters} *+|^$\\]) ', 1)))",
        "detached": """list_reduce(outer_list,
            lambda t, sign: replace(t, sign, ' ' || sign || if(sign IN ('.', '?'), ' ', '')), normalized)""",
        "separated": rf"regexp_replace(detached, '([^{letters} ])$', ' \1')",
        "thinned": f"list_reduce(regexp_extract_all(separated, '({special_char_pattern}) ', 1), {remove_char_lambda}, separated)",
        "plain": f"list_reduce(regexp_extract_all(thinned, ' ({special_char_pattern})', 1), {remove_char_lambda}, thinned)",
        "parsed": "trim(regexp_replace(plain, ' +', ' ', 'g'), ' ')",
        "sentences": """[string_split(trim(piece, ' '), ' ')
            FOR piece IN regexp_split_to_array(parsed, '[.!?,;:]') IF trim(piece, ' ') <> '']""",
        "words": "flatten(sentences)",
        "pairs": "flatten([[s[i] || '_' || s[i + 1] FOR i IN range(1, len(s))] FOR s IN sentences])",
        "triples": """flatten([
            [s[i] || '_' || s[i + 1] || '_' || s[i + 2] FOR i IN range(1, len(s) - 1)] FOR s IN sentences])""",
        "short_triples": """flatten([
            [s[i] || '_' || if(i = len(s) - 2, left(s[i + 1], -1), s[i + 1]) || '_' || s[i + 2]
             FOR i IN range(1, len(s) - 1)] FOR s IN sentences])""",
        "unigrams": join_with_spaces("words"),
        "bigrams": join_with_spaces("pairs"),
        "trigrams": join_with_spaces("short_triples"),
        "terms": "coalesce(words || pairs || triples, [])",
        "tokens": "coalesce(string_split(unigrams || ' ' || bigrams || ' ' || trigrams, ' '), [])",
    }
    for name, expression in stages.items():
        source = f"(SELECT *, {expression} AS {name}\nFROM {source})"
    return source


def join_with_spaces(list_expr: str) -> str:
    """Build an expression that joins a list with spaces. An empty list gives an empty string, and null stays null."""
    return f"if(len({list_expr}) = 0, '', array_to_string({list_expr}, ' '))"


def documents(source: str, columns: str, items_column: str = "terms") -> str:
    """Build a subquery with a row number ``doc``, the given columns, and each row's terms or tokens as ``items``."""
    return f"(SELECT row_number() OVER () AS doc, {columns}, {items_column} AS items FROM {cleaned(source)})"


def doc_term_counts(docs: str) -> str:
    """Build a subquery with the term frequency ``tf`` for each ``doc`` and ``term``."""
    return f"(SELECT doc, term, count(*) AS tf FROM (SELECT doc, unnest(items) AS term FROM {docs}) GROUP BY ALL)"


def term_counts(docs: str) -> str:
    return f"(SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS documents FROM {doc_term_counts(docs)} GROUP BY term)"


def vocabulary(docs: str) -> str:
    return f"""(
        SELECT term, (row_number() OVER (ORDER BY occurrences DESC, term) - 1)::INT AS term_index,
               occurrences, documents
        FROM {term_counts(docs)} WHERE documents >= 5 QUALIFY term_index < 262144)"""


def vectorized(
    docs: str, vocab: str, entry_expr: str = "term || ':' || tf", order_by: str = "term"
) -> str:
    """Build a subquery that adds ``features``, ``nonzeros`` and ``known`` (the count of in-vocabulary occurrences).

    ``docs`` must be materialized.
    """
    return f"""(
        SELECT {docs}.*, coalesce(listed, '') AS features, coalesce(n, 0)::INT AS nonzeros,
               coalesce(k, 0)::BIGINT AS known
        FROM {docs} LEFT JOIN (
            SELECT doc, string_agg({entry_expr}, ' ' ORDER BY {order_by}) AS listed, count(*) AS n, sum(tf) AS k
            FROM {doc_term_counts(docs)} JOIN {vocab} USING (term) GROUP BY doc) USING (doc))"""


def ngram_rows(source: str, columns: str) -> str:
    """Build a subquery with one row per untruncated n-gram.

    It returns ``doc``, the given columns, ``sentence_no``, ``word_no``, ``n`` and ``ngram``.
    """
    return f"""(
        SELECT * EXCLUDE (runs), (generate_subscripts(runs, 1) - 1)::INT AS word_no, unnest(runs) AS ngram FROM (
            SELECT * EXCLUDE (s),
                   [array_to_string(s[i : i + n - 1], '_') FOR i IN range(1, len(s) - n + 2)] AS runs FROM (
                SELECT *, unnest([1, 2, 3]) AS n FROM (
                    SELECT * EXCLUDE (sentences), (generate_subscripts(sentences, 1) - 1)::INT AS sentence_no,
                           unnest(sentences) AS s
                    FROM (SELECT row_number() OVER () AS doc, {columns}, sentences FROM {cleaned(source)})))))"""


def _validated_json_sql(
    table: str, text_fields: dict[str, str], timestamp_fields: tuple[str, ...] = ()
) -> str:
    fields = [f"post ->> '{key}' AS {name}" for name, key in text_fields.items()]
    fields += [
        f"try_cast(regexp_extract(post ->> '{key}', '^[+-]?[0-9]+$') AS BIGINT) AS {key}"
        for key in timestamp_fields
    ]
    return rf"""(
        SELECT line_id, file_name, status, {", ".join(fields)} FROM (
            SELECT *, CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                           WHEN json_type(value) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                           WHEN coalesce(value ->> 'id', '') = '' THEN 'no_id'
                           ELSE 'accepted' END AS status,
                   if(status = 'accepted', value, NULL) AS post
            FROM (SELECT *, if(json_valid(line), line, NULL) AS value FROM {table})))"""


def _validated_csv_sql(
    table: str, id_column: str, line_column: str, field_names: tuple[str, ...]
) -> str:
    field_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    field_exprs = {
        name: f"f[{position}]" for position, name in enumerate(field_names, 1)
    }
    labels = ", ".join(
        expr for name, expr in field_exprs.items() if name.startswith("label")
    )
    fields = ", ".join(
        f"if(status = 'accepted', {expr}, NULL)::{'INT' if name.startswith('label') else 'TEXT'} AS {name}"
        for name, expr in field_exprs.items()
    )
    return f"""(
        SELECT {id_column} AS line_id, file_name, status, {fields} FROM (
            SELECT *, CASE WHEN {line_column} = '' THEN 'blank'
                           WHEN NOT regexp_full_match({line_column}, '{field_pattern}(,{field_pattern})*')
                                OR len(f) <> {len(field_names)} THEN 'malformed'
                           WHEN f[1] = 'Input_id' THEN 'header'
                           WHEN f[1] IS NULL THEN 'no_id'
                           WHEN len([x FOR x IN [{labels}] IF x IS NOT NULL
                                     AND try_cast(regexp_extract(x, '^[+-]?[0-9]+$') AS INT) IS NULL]) > 0
                                THEN 'bad_label'
                           ELSE 'accepted' END AS status
            FROM (SELECT *, [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
                             FOR x IN regexp_extract_all({line_column} || ',', '({field_pattern}),', 1)] AS f FROM {table})))"""


_LABELS = ("labeldem", "labelgop", "labeldjt")

COMMENT_LINES = _validated_json_sql(
    "comment_lines",
    {key: key for key in ("id", "body", "link_id", "author_flair_text")},
    ("created_utc", "retrieved_on"),
)
SUBMISSION_LINES = _validated_json_sql(
    "submission_lines",
    {"submission_id": "id", "title": "title", "selftext": "selftext"},
)
RATING_LINES = _validated_csv_sql(
    "label_lines", "line_id", "line", ("input_id", *_LABELS)
)
JOINED_LINES = _validated_csv_sql(
    "joined_records",
    "record_id",
    "record_text",
    (
        "input_id",
        "body",
        *_LABELS,
        "created_utc",
        "link_id",
        "author_flair_text",
        "id",
        "title",
    ),
)


def accepted(lines: str) -> str:
    return f"(FROM {lines} WHERE status = 'accepted')"
