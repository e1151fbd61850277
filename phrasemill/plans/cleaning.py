"""Text cleaning jobs, plus a query for each cleaning stage. See ``functions.text`` for the rules.

Unless noted otherwise, queries on the archive return one row per comment fetch, without deduplication.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    explode_outer,
    expr,
    sort_array,
)

from phrasemill.functions import ngrams, text
from phrasemill.operators.contractions import restore_contractions
from phrasemill.operators.counting import count_items
from phrasemill.operators.partitioning import repartition_if_small
from phrasemill.operators.tokenize import explode_sentences, with_record
from phrasemill.sources.archive import Archive
from phrasemill.sources.delivery import COMMENTS, SUBMISSIONS, LoadResult
from phrasemill.sources.line_tables import ArchivedDelivery
from phrasemill.storage.scratch import output_folder


def run_sanitize_comments(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean comment bodies from the JSON Lines files under ``source`` and write the table ``output``."""
    return sanitize_comment_lines(
        repartition_if_small(COMMENTS.read(spark, source)), output
    )


def run_sanitize_submissions(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Clean submission titles and self texts from JSON Lines files under ``source`` and write the table ``output``."""
    return sanitize_submission_lines(
        repartition_if_small(SUBMISSIONS.read(spark, source)), output
    )


def sanitize_comment_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write each accepted line's body, parsed text and n-grams, and quarantine rejected lines, in one pass."""
    validated = COMMENTS.check(lines).select(*lines.columns, "status", "id", "body")
    return LoadResult.write(with_record(validated), output).accepted()


def sanitize_submission_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write one cleaned row per accepted title and self text, and quarantine rejected lines, in one pass."""
    fields = expr(
        "if(status = 'accepted', map('title', title, 'selftext', selftext), NULL)"
    )
    validated = SUBMISSIONS.check(lines).select(
        *lines.columns,
        "status",
        explode_outer(fields).alias("field_name", "body"),
        "submission_id"
    )
    return LoadResult.write(with_record(validated).drop("body"), output).accepted()


def sanitize_comment_dump(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the cleaning job on the delivered comment files."""
    lines = ArchivedDelivery(Archive(spark, tables), compressed=False).lines(COMMENTS)
    return sanitize_comment_lines(lines, output_folder(spark, output, "cleaned")).drop(
        "file_name"
    )


def sanitize_submission_dump(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the cleaning job on the delivered submission files, cleaning title and self text separately."""
    lines = ArchivedDelivery(Archive(spark, tables), compressed=False).lines(
        SUBMISSIONS
    )
    return sanitize_submission_lines(
        lines, output_folder(spark, output, "cleaned")
    ).drop("file_name")


def sanitize_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return each comment's parsed text, unigrams, bigrams and trigrams, with legacy truncation of final trigrams."""
    return with_record(Archive(spark, tables).bodies("id")).drop("body")


def sanitize_unicode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return parsed text and n-grams for long texts in any language, keeping all letters and untruncated trigrams."""
    documents = repartition_if_small(
        Archive(spark, tables).table("documents").select("doc_id", "text")
    )
    return with_record(documents, "text", text.Alphabet.UNICODE, legacy=False).drop(
        "text"
    )


def text_strip_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Return each comment as a single line with URLs stripped, and the number of URLs removed."""
    stripped = text.remove_links("body").alias("stripped")
    url_count = text.link_count("body").alias("removals")
    return Archive(spark, tables).bodies("id").select("id", stripped, url_count)


def text_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase each comment, collapse whitespace, and remove URLs, brackets and double quotes."""
    return (
        Archive(spark, tables)
        .bodies("id")
        .select("id", text.normalized_text("body").alias("normalized"))
    )


def text_separate_punctuation(spark: SparkSession, tables: str) -> DataFrame:
    """Return each comment's word-final punctuation, and its normalized text with that punctuation detached."""
    return text_normalize(spark, tables).select(
        "id",
        array_join(sort_array(text.outer_signs("normalized")), "").alias("outer_signs"),
        text.separate_punctuation("normalized").alias("separated"),
    )


def text_remove_punctuation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the detached punctuation removed from each comment and the remaining text, before collapsing spaces."""
    punctuation_diff = _with_punctuation_diff(text_normalize(spark, tables))
    removed = array_join(sort_array(array_except("before", "after")), "")
    return punctuation_diff.select("id", removed.alias("removed_signs"), "remaining")


def text_parsed(spark: SparkSession, tables: str) -> DataFrame:
    """Return each comment's fully cleaned text, keeping the punctuation that ends sentences and phrases."""
    return (
        Archive(spark, tables)
        .bodies("id")
        .select("id", text.parsed_text("body").alias("parsed"))
    )


def text_sentences(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per sentence or phrase in each comment, with its position and word count."""
    sentences = explode_sentences(Archive(spark, tables).bodies("id", "retrieved_on"))
    return sentences.withColumn("word_count", ngrams.item_count("sentence"))


def contraction_restore(spark: SparkSession, tables: str) -> DataFrame:
    """Restore apostrophes in each comment's words using the ``contractions`` table, and count the matches."""
    words = text_parsed(spark, tables).select(
        "id", ngrams.words("parsed").alias("words")
    )
    restored = restore_contractions(words, Archive(spark, tables).table("contractions"))
    return restored.select(
        "id", array_join("words", " ").alias("restored_text"), "replaced"
    )


def cleaning_loss_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each character removed as detached punctuation, count deletions and the comments that lose or retain it."""
    counts = count_items(
        _with_punctuation_diff(text_normalize(spark, tables)),
        "sign",
        before=col("before"),
        after=col("after"),
        documents=array_except("before", "after"),
        surviving_documents=array_distinct("after"),
    )
    return counts.filter(col("documents") > 0).select(
        F.ascii("sign").alias("code_point"),
        (col("before") - col("after")).alias("deletions"),
        "documents",
        "surviving_documents",
    )


def _with_punctuation_diff(comments: DataFrame) -> DataFrame:
    """Add ``remaining`` (``normalized`` without detached punctuation) and the punctuation before and after removal."""
    return (
        comments.withColumn("separated", text.separate_punctuation("normalized"))
        .withColumn("remaining", text.remove_detached_punctuation("separated"))
        .withColumns(
            {
                "before": text.extract_removable_punctuation("separated"),
                "after": text.extract_removable_punctuation("remaining"),
            }
        )
    )
