"""Test tokenized pieces against direct tokenizer output, and sequence packing against its lower bound."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from phrasemill.llm import pieces as module
from phrasemill.llm.packing import assemble_sequences, pack_pieces
from phrasemill.llm.patterns import (
    best_fit_decreasing,
    exact_patterns,
    fit_repeat_counts,
    plan_patterns,
)
from phrasemill.llm.pieces import tokenize_into_pieces
from phrasemill.llm.queries import WORD_TOKENIZER
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, collect_sorted, create_df

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's ΟΔΟΣ e\u0301 \u0301x\u2003y\x1cz 'll",
    "a<|endoftext|>b",
    "a " * 63,
    "a " * 64,
]


def assert_gapless(packed, max_tokens):
    pieces = (
        packed.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (pieces.offset == end_offsets - pieces.length).all()
    assert end_offsets.max() <= max_tokens


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, tokenizers, name, word_by_word):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "?!")]
    tokenizer = Tokenizer.from_file(str(tokenizers / name))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9], "<u4"
        )
        for piece_index, piece in enumerate(np.split(ids, range(64, len(ids), 64))):
            expected.append(
                (doc_id, piece_index, 64 * piece_index, len(piece), piece.tobytes())
            )
    documents = create_df(
        spark, [(*row, "x") for row in rows], f"{DOCUMENTS_SCHEMA}, length string"
    )
    assert_same_rows(
        tokenize_into_pieces(documents, str(tokenizers / name), 9, 64, word_by_word),
        expected,
    )


def test_word_cache_hits_and_evictions_do_not_change_token_ids(tokenizers, monkeypatch):
    monkeypatch.setattr(module, "MAX_REMEMBERED_IDS", 1_000)
    rng = random.Random(9)
    encoder = module._Encoder((tokenizers / WORD_TOKENIZER).read_text(encoding="utf-8"))
    for _ in range(12):
        texts = pa.array(
            [" ".join(generate_text(rng, 30, vocabulary=300)) for _ in range(2)]
        )
        assert all(map(np.array_equal, encoder.by_word(texts), encoder.whole(texts)))


def test_least_squares_finds_a_packing_that_best_fit_misses():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23, 22]] = [600, 600, 0, 0, 600]
    histogram[[40, 30]] = [900, 1_800]
    assert fit_repeat_counts(exact_patterns(histogram), histogram) == pytest.approx(
        [900, 600], abs=0.1
    )
    assert sum(repeats for repeats, _ in plan_patterns(histogram)) == 1_500
    assert (
        sum(repeats for repeats, _ in best_fit_decreasing(histogram.tolist())) > 1_500
    )


@pytest.mark.parametrize(
    ("pieces", "mean"), [(0, 9), (40, 60), (5_000, 8), (5_000, 90), (10**6, 70)]
)
def test_planned_slots_match_length_histogram(pieces, mean):
    lengths = np.random.default_rng(1).geometric(1 / mean, pieces).clip(max=256)
    plan = plan_patterns(np.bincount(lengths, minlength=257))
    slots = sum(
        (
            Counter({size: repeats * count for size, count in pattern.items()})
            for repeats, pattern in plan
        ),
        Counter(),
    )
    assert slots == Counter(lengths.tolist())
    assert all(sum(pattern.elements()) <= 256 for _, pattern in plan)
    assert sum(repeats for repeats, _ in plan) <= 1.01 * lengths.sum() / 256 + 1


def test_packed_sequences_preserve_every_piece(spark, tokenizers):
    rng = random.Random(10)
    texts = (
        [" ".join(generate_text(rng, rng.randrange(14), 90)) for _ in range(400)]
        + ["the same"] * 200
        + TEXTS
    )
    documents = create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)
    pieces = tokenize_into_pieces(
        documents, str(tokenizers / WORD_TOKENIZER), 0, 64, word_by_word=True
    )
    packed = pack_pieces(pieces, 64)
    assert_gapless(packed, 64)
    assert collect_sorted(packed.drop("sequence_id", "offset")) == collect_sorted(
        pieces
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )
    histogram = np.bincount(pieces.toPandas().length, minlength=65)
    assert len(sequences) <= 1.01 * sum(
        repeats for repeats, _ in best_fit_decreasing(histogram.tolist())
    )


def test_handles_long_sequences_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (length, None, "x", 1)
        for length in (5_001, 5_000, 2_500, 2_500, 2_500, 1_700, 1, 1)
    ]
    packed = pack_pieces(
        create_df(spark, rows, "length int, size string, offset string, piece int"),
        5_001,
    )
    assert packed.columns == ["length", "size", "offset", "piece", "sequence_id"]
    assert packed.count() == len(rows)
    assert_gapless(packed, 5_001)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert collect_sorted(pack_pieces(create_df(spark, [], "length int"))) == []
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_pieces(create_df(spark, [(None,), (0,), (11,), (10,)], "length int"), 10)
