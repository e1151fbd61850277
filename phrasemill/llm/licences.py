"""Detect licence texts and licence notices by the digest of their canonical form.

Loosely following the SPDX matching guidelines, normalization removes copyright lines, case, punctuation and layout,
and standardizes spelling variants. Known licences and documents are normalized with the same native expressions and
hash joined on the SHA-256 of the canonical form, so only texts with exactly the same wording match.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    explode,
    get,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    transform,
    when,
)

from phrasemill.llm.known_licences import known_licences
from phrasemill.operators.partitioning import repartition_if_small

# Maximum number of known texts (up to two digests each) to broadcast. Larger tables use a shuffle join.
MAX_BROADCAST_DIGESTS = 200_000

# Spelling variants that are equivalent in a licence, mapped to their canonical spelling.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
EQUIVALENT_PHRASES = {
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "per cent": "percent",
    "sub license": "sublicense",
}

# Matches a copyright line: "copyright" followed by its symbol, a year or a placeholder; the symbol; or "(c)" and a year.
# Licence terms that merely start with "copyright notice" or with the list marker "(c)" don't match.
_COPYRIGHT_LINE_PATTERN = r"^[^\p{L}\p{N}©]{0,40}(?:copyright\W{0,4}(?:\(c\)|©|\d{4}|[\[<{](?:year|yyyy))|©|\(c\)\W*\d{4})"
_ALL_RIGHTS_RESERVED = "all rights reserved"

# The number or letter that begins a clause, such as "1." or "(b)".
_CLAUSE_NUMBER_PATTERN = r"(?m)^\h*\(?(?:\d{1,2}|[a-z])[.)](?=\h)"


def scan_licences(
    documents: DataFrame,
    licences: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, full-text ``digest``, matching ``licence`` and licence ``notices``.

    ``notices`` lists each ``line`` (1-based) that matches a known text on its own, with its ``licence``. ``licences``
    has the columns ``licence`` and ``text``, and defaults to :func:`known_licences`. A known text also matches with its
    clauses bulleted instead of numbered. If known texts share a canonical form, the name that sorts first is reported.

    A text that is null or has no words outside copyright lines has a null digest and matches nothing. Rows are
    deduplicated by id (including null) and digest. Texts are not truncated, other columns are ignored, and empty input
    returns an empty result.
    """
    licence_lookup = (
        known_licences(documents.sparkSession) if licences is None else licences
    )
    text_variants = array("text", regexp_replace("text", _CLAUSE_NUMBER_PATTERN, ""))
    licence_lookup = licence_lookup.select(
        "licence", explode(array_distinct(text_variants)).alias("text")
    )
    licence_lookup = licence_lookup.select(
        "licence", canonical_lines(col("text")).alias("lines")
    )
    licence_lookup = licence_lookup.select(
        "licence", _digest(canonical_text(col("lines"))).alias("digest")
    ).dropna()
    licence_lookup = licence_lookup.groupBy(col("digest").alias("part_digest")).agg(
        F.min("licence").alias("licence")
    )
    if licences is None or licences.count() <= MAX_BROADCAST_DIGESTS:
        licence_lookup = broadcast(licence_lookup)

    texts = repartition_if_small(
        documents.select(
            col(id_column).alias("doc_id"),
            col(text_column).cast("string").alias("text"),
        )
    )
    lines = texts.select("doc_id", canonical_lines(col("text")).alias("lines"))
    # Index 0 holds the full text, so each line's index is its 1-based line number.
    parts = concat(array(canonical_text(col("lines"))), col("lines"))
    digests = lines.select("doc_id", transform(parts, _digest).alias("digests")).select(
        "doc_id",
        col("digests")[0].alias("digest"),
        posexplode_outer("digests").alias("line", "part_digest"),
    )
    matches = digests.join(licence_lookup, "part_digest", "left").filter(
        "line = 0 OR licence IS NOT NULL"
    )
    return matches.groupBy("doc_id", "digest").agg(
        F.min(when(col("line") == 0, col("licence"))).alias("licence"),
        array_sort(collect_set(when(col("line") > 0, struct("line", "licence")))).alias(
            "notices"
        ),
    )


def canonical_lines(text: Column) -> Column:
    """Normalize each line to space-separated lowercase words in canonical spelling. Copyright lines become empty."""
    spelling_map = create_map(*map(lit, chain.from_iterable(EQUIVALENT_WORDS.items())))

    def normalize_spelling(word: Column) -> Column:
        return when(word.isin(*EQUIVALENT_WORDS), spelling_map[word]).otherwise(word)

    def normalize_line(line: Column) -> Column:
        words = transform(
            regexp_extract_all(line, lit(r"[\p{L}\p{N}]+"), 0), normalize_spelling
        )
        return when(line.rlike(_COPYRIGHT_LINE_PATTERN), "").otherwise(
            array_join(words, " ")
        )

    cleaned_text = replace(lower(coalesce(text, lit(""))), lit("&"), lit(" and "))
    return transform(split(cleaned_text, r"\R"), normalize_line)


def canonical_text(lines: Column) -> Column:
    """Join canonical lines. "All rights reserved" is dropped as a copyright line unless it is the only content."""
    non_empty_lines = array_remove(lines, "")
    return coalesce(
        nullif(
            array_join(array_remove(non_empty_lines, _ALL_RIGHTS_RESERVED), " "),
            lit(""),
        ),
        get(non_empty_lines, 0),
    )


def _digest(canonical: Column) -> Column:
    """Return the text's SHA-256, or null if it is empty. Phrases are normalized here because they can span lines."""
    normalized = canonical
    for variant, replacement in EQUIVALENT_PHRASES.items():
        normalized = replace(normalized, lit(variant), lit(replacement))
    return when(canonical != "", sha2(normalized, 256))
