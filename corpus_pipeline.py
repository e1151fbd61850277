"""Build packed training sequences from raw documents: language filtering, fuzzy and substring deduplication, packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. A stage processes
the full output of the previous stage, and every stage except the last preserves its input columns, regardless of their
names. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from phrasemill.llm.jaccard import deduplicate_by_jaccard
from phrasemill.llm.language import LanguageModel
from phrasemill.llm.queries import packing_manifest, read_table
from phrasemill.llm.steps import stored_steps
from phrasemill.llm.substrings import remove_duplicate_substrings
from phrasemill.session import build_session
from phrasemill.storage.scratch import materialize
from phrasemill.storage.tables import Table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop documents that have no letters or are mostly in unknown languages.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but filtered as usual.
    Documents tied between languages are kept, and duplicate rows get the same result. If no row has a language label,
    the output is empty.
    """
    return LanguageModel.fit(docs).keep_known(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity on five-word shingles and keep the smallest id in each cluster.

    The threshold is 0.8, inclusive. Rows with a null id or no words are kept, and duplicate rows are kept once.
    """
    return deduplicate_by_jaccard(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 words that also occur in a document with a smaller id.

    Documents emptied by the removal are dropped, and ``n_chars`` is updated for shortened ones. Rows with a null id or
    no words pass through unchanged. Rows that share an id are not deduplicated against each other.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    row = col("others").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(col("n_removed") > 0, F.length("text")).otherwise(
            col("others.n_chars")
        )
        row = row.withField("n_chars", length)
    return retained_df.select(row.alias("row")).select(
        *(col("row")[name].alias(name) for name in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence.

    A null or empty text counts as a single end-of-document token. Each row is packed separately, even if its id is
    null or duplicated.
    """
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with stored_steps(spark, "pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "pipeline-result")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the table of packed pieces")
    options = parser.parse_args()
    session = build_session()
    Table(session, options.output).write(run(session, options.tables))
