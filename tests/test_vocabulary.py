"""Tests for term counting, vocabulary fitting and vectorization."""

import random
import re
from collections import Counter

import pytest
from pyspark.ml.feature import CountVectorizer

from phrasemill.operators import partitioning
from phrasemill.operators import vocabulary as vocabulary_module
from phrasemill.operators.counting import count_terms
from phrasemill.operators.term_count_store import TermCountStore
from phrasemill.operators.vocabulary import LARGEST_MAX_SIZE, Vocabulary
from phrasemill.plans.vocabularies import (
    binary_training_set,
    count_vectors,
    document_term_counts,
    sweep_min_doc_frequencies,
)
from phrasemill.sources.archive import Archive
from phrasemill.storage.scratch import materialize
from phrasemill.storage.tables import Table
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted,
    stopped_before_completing,
    create_df,
)

# The ligature comes before the emoji in code point order, but after it in UTF-16.
TERMS = ["", "a", "a b", "a:1", "a_b", "ﬁ", "😂", *(f"w{i}" for i in range(60))]


def generate_random_documents():
    rng = random.Random(4)
    weights = [1 / (rank + 3) for rank in range(len(TERMS))]
    return [rng.choices(TERMS, weights, k=rng.randrange(12)) for _ in range(80)]


DOCUMENTS = generate_random_documents()
TERM_FREQUENCIES = Counter(term for terms in DOCUMENTS for term in terms)
DOCUMENT_FREQUENCIES = Counter(term for terms in DOCUMENTS for term in set(terms))


def rank_terms_by_frequency(min_documents):
    eligible_terms = (
        term for term in TERM_FREQUENCIES if DOCUMENT_FREQUENCIES[term] >= min_documents
    )
    return sorted(eligible_terms, key=lambda term: (-TERM_FREQUENCIES[term], term))


@pytest.fixture(scope="module")
def documents(spark):
    return create_df(spark, enumerate(DOCUMENTS), "id int, terms array<string>")


@pytest.mark.parametrize("direct_bytes", [0, 2**30], ids=["by histogram", "directly"])
@pytest.mark.parametrize("max_size", [1, 30, 1_000])
def test_fit_applies_min_doc_frequency_max_size_and_tie_breaking(
    spark, tmp_path, monkeypatch, documents, direct_bytes, max_size
):
    monkeypatch.setattr(vocabulary_module, "MAX_DIRECT_RANKING_BYTES", direct_bytes)
    Vocabulary.fit(count_terms(documents), str(tmp_path), 3, max_size)
    loaded = Vocabulary.load(spark, str(tmp_path))
    expected_terms = rank_terms_by_frequency(3)[:max_size]
    assert (loaded.terms, loaded.min_documents, loaded.max_size) == (
        expected_terms,
        3,
        max_size,
    )
    assert_same_rows(
        loaded.entries,
        [
            (term, index, TERM_FREQUENCIES[term], DOCUMENT_FREQUENCIES[term])
            for index, term in enumerate(expected_terms)
        ],
    )


def test_fit_rejects_max_size_above_limit(tmp_path, documents):
    with pytest.raises(ValueError, match="max_size"):
        Vocabulary.fit(
            count_terms(documents), str(tmp_path), max_size=LARGEST_MAX_SIZE + 1
        )


@pytest.mark.parametrize("binary", [False, True])
def test_terms_and_vectors_match_count_vectorizer(tmp_path, documents, binary):
    def collect_term_values(vectorized_df, terms):
        return {
            row.id: {
                terms[index]: value
                for index, value in zip(row.vector.indices, row.vector.values)
            }
            for row in vectorized_df.collect()
        }

    vocabulary = Vocabulary.fit(count_terms(documents), str(tmp_path))
    reference_model = CountVectorizer(
        inputCol="terms", outputCol="vector", minDF=5, binary=binary
    ).fit(documents)
    assert sorted(vocabulary.terms) == sorted(reference_model.vocabulary)
    expected = collect_term_values(
        reference_model.transform(documents), reference_model.vocabulary
    )
    assert (
        collect_term_values(
            vocabulary.vectorize(documents, binary=binary), vocabulary.terms
        )
        == expected
    )


def test_vectorize_returns_zero_vector_for_null_terms(spark, tmp_path, documents):
    vocabulary = Vocabulary.fit(count_terms(documents), str(tmp_path))
    vector = (
        vocabulary.vectorize(create_df(spark, [(None,)], "terms array<string>"))
        .first()
        .vector
    )
    assert (vector.size, vector.numNonzeros()) == (len(vocabulary.terms), 0)


def test_decoded_vectors_list_terms_in_code_point_order(tmp_path, documents):
    vocabulary = Vocabulary.fit(count_terms(documents), str(tmp_path))
    decoded_df = vocabulary.spell_out(
        materialize(vocabulary.vectorize(documents), "vectors")
    )
    assert dict(collect_sorted(decoded_df.select("id", "features"))) == {
        doc_id: " ".join(
            f"{term}:{count}"
            for term, count in sorted(Counter(terms).items())
            if term in vocabulary.terms
        )
        for doc_id, terms in enumerate(DOCUMENTS)
    }


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (count_vectors, ["id", "vector"]),
        (binary_training_set, ["id", "positive", "negative", "vector"]),
    ],
)
def test_vectors_are_stored_with_vocabulary_and_without_text(
    spark, odd_tables, query, columns
):
    output_dir = query(spark, odd_tables).inputFiles()[0].rpartition("/vectors/")[0]
    stored_df = Table(spark, f"{output_dir}/vectors").read()
    assert stored_df.columns == columns
    assert stored_df.first().vector.size == len(
        Vocabulary.load(spark, f"{output_dir}/vocabulary").terms
    )


def test_document_term_matrix_write_scans_once_and_preserves_duplicates(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], Table.write

    def write_spy(table, df, **properties):
        plans.append(physical_plan(df))
        return original_write(table, df, **properties)

    comment_rows = [("x", 1, "b. a. b")] * 5 + [
        (None, 2, "a rare"),
        ("y", 3, None),
        ("y", 4, ""),
        ("z", 5, "rare"),
    ]
    create_df(
        spark, comment_rows, "id string, retrieved_on bigint, body string"
    ).write.parquet(f"{tmp_path}/forum_comments.parquet")
    monkeypatch.setattr(Table, "write", write_spy)
    matrix_df = document_term_counts(spark, str(tmp_path))
    assert_same_rows(
        matrix_df, [("x", 1, "a", 1), ("x", 1, "b", 2)] * 5 + [(None, 2, "a", 1)]
    )
    assert plans[-1].count(") Scan parquet") == 1


def test_min_doc_frequency_sweep_matches_reference_at_each_threshold(documents):
    def build_expected_row(threshold):
        eligible_terms = rank_terms_by_frequency(threshold)
        covered_count = sum(TERM_FREQUENCIES[term] for term in eligible_terms[:30])
        return (
            threshold,
            len(eligible_terms),
            len(eligible_terms[:30]),
            covered_count,
            covered_count / TERM_FREQUENCIES.total(),
        )

    thresholds = (1, 4, 9, 500)
    assert_same_rows(
        sweep_min_doc_frequencies(count_terms(documents), thresholds, max_size=30),
        map(build_expected_row, thresholds),
    )


def test_merge_counts_each_file_exactly_once(spark, tmp_path):
    def create_comments(*rows):
        return create_df(spark, rows, "file_name string, body string")

    store = TermCountStore(spark, str(tmp_path))
    store.merge(create_comments(("april", "a. a"), ("april", None)))
    with stopped_before_completing(tmp_path):
        store.merge(create_comments(("may", "a, b")))
    assert collect_sorted(store.counts()) == [("a", 2, 1)]

    store.merge(create_comments(("april", "a. a"), ("may", "a, b")))
    store.merge(create_comments(("may", "a, b")))
    assert collect_sorted(store.counts()) == [("a", 3, 2), ("b", 1, 1)]

    store.merge(create_comments(("may", "a, b"), ("june", "b")))
    assert collect_sorted(store.counts()) == [("a", 3, 2), ("b", 2, 2)]


@pytest.mark.parametrize("tasks_per_core", [2, 5])
def test_merge_scales_partition_count_with_input_size(
    spark, small_tables, tmp_path, monkeypatch, tasks_per_core
):
    archive = Archive(spark, small_tables)
    num_tasks = tasks_per_core * partitioning.cores(spark)
    plans = []
    monkeypatch.setattr(
        partitioning,
        "TEXT_BYTES_PER_TASK",
        partitioning.estimated_bytes(archive.comments()) // num_tasks,
    )
    monkeypatch.setattr(
        TermCountStore, "add", lambda _, df: plans.append(physical_plan(df))
    )
    TermCountStore(spark, str(tmp_path)).merge(
        archive.bodies().selectExpr("body", "'archive' AS file_name")
    )
    partition_counts = re.findall(
        r"Exchange\nInput .*body.*\nArguments: RoundRobinPartitioning\((\d+)\)",
        plans[0],
    )
    assert partition_counts == [str(num_tasks)]


def test_large_layers_skip_map_side_aggregation_and_handle_nulls_and_duplicates(
    spark, tmp_path, monkeypatch
):
    def create_comments(*rows):
        return materialize(
            create_df(spark, rows, "file_name string, body string").coalesce(1),
            "comments",
        )

    monkeypatch.setattr(partitioning, "cores", lambda _: 1)
    monkeypatch.setattr(partitioning, "TEXT_BYTES_PER_TASK", 300)
    store = TermCountStore(spark, str(tmp_path))
    store.merge(
        create_comments(
            ("april", "a. a"),
            ("april", "a. a"),
            ("april", None),
            ("may", ""),
            (None, "b"),
        )
    )
    store.merge(
        create_comments(("april", "a"), ("may", "c"), ("june", "a b"), (None, "b"))
    )
    store.merge(create_comments())
    assert collect_sorted(store.counts()) == [("a", 5, 3), ("a_b", 1, 1), ("b", 3, 3)]
    assert collect_sorted(store.merged_files()) == [("april",), ("june",), ("may",)]
    before_shuffle, _, after_shuffle = physical_plan(store.counts()).partition(
        ") Exchange\n"
    )
    assert "partial_sum" not in before_shuffle
    assert ") Exchange\n" not in after_shuffle


def test_merge_accepts_input_without_size_estimate(spark, tmp_path):
    store = TermCountStore(spark, str(tmp_path))
    store.merge(
        spark.sparkContext.parallelize([("april", "a. a")], 1).toDF(
            "file_name string, body string"
        )
    )
    assert collect_sorted(store.counts()) == [("a", 2, 1)]
