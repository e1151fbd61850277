"""Corpus operators with their production settings, run against a directory of ``NAME.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from phrasemill.llm.jaccard import near_duplicate_groups
from phrasemill.llm.language import LanguageModel
from phrasemill.llm.licences import scan_licences
from phrasemill.llm.neighbours import near_duplicate_vectors
from phrasemill.llm.packing import pack_pieces
from phrasemill.llm.pieces import tokenize_into_pieces
from phrasemill.llm.segmentation import PieceModel
from phrasemill.llm.substrings import remove_duplicate_substrings
from phrasemill.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified = classify_urls(
        read_table(spark, tables, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "weight",
        "terms",
    )


def best_segmentations(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the four best segmentations of each document and whether each decodes back to the original text."""
    model = PieceModel.load(_tokenizer_file(tokenizers, PIECE_MODEL))
    encoded = model.encode(
        read_table(spark, tables, "documents").select("doc_id", "text"), verify=True
    )
    return encoded.selectExpr(
        "doc_id", "rank", "score", "array_size(ids) AS n_pieces", "ids", "round_trip"
    )


def licence_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's canonical digest, full-text licence match and line-level licence notices."""
    return scan_licences(read_table(spark, tables, "documents")).select(
        "doc_id",
        "digest",
        "licence",
        size("notices").alias("n_notices"),
        get("notices.line", 0).alias("first_notice_line"),
        array_join(array_sort(array_distinct("notices.licence")), " ").alias(
            "noticed_licences"
        ),
    )


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine threshold of 0.98."""
    return near_duplicate_vectors(
        read_table(spark, tables, "embeddings"), threshold=0.98, label_column="label"
    )


def jaccard_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard threshold of 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, tables, "documents"), shingle_words=4, threshold=0.85
    )


def packed_pieces(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of every document piece after packing into 2048-token sequences."""
    return packing_manifest(read_table(spark, tables, "documents"), tokenizers)


def packing_manifest(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return each piece's ``sequence_id`` and ``offset``, with its token ids replaced by a checksum."""
    tokenizer_path = _tokenizer_file(tokenizers, WORD_TOKENIZER)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, END_OF_DOCUMENT, word_by_word=True
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_mixtures(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's main language and its share, using a model trained without the ``held_out`` third."""
    documents = read_table(spark, tables, "documents")
    model = LanguageModel.fit(documents.filter(~is_held_out()))
    return model.identify(documents.select("doc_id", "text")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "unknown_share",
        array_join("languages.language", " ").alias("languages"),
    )


def is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, tables, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _tokenizer_file(directory: str | None, name: str) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
