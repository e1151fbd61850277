"""Test n-best segmentation against a full-text dynamic programming reference, and check encode/decode round trips."""

import heapq
import random
import struct
from collections import defaultdict
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from phrasemill.llm.queries import PIECE_MODEL
from phrasemill.llm.segmentation import PieceModel
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import collect_sorted, create_df

TEXTS = [
    "The unbelievable tokenizers.",
    "  indented\n\tcode  ",
    "Größe naïve 東京 ᚠᚢ",
    "the the the",
    "a",
]
TEXTS += EDGE_CASE_TEXTS[1:]


@pytest.fixture(scope="module")
def model(tokenizers):
    return PieceModel.load(str(tokenizers / PIECE_MODEL))


@pytest.fixture(scope="module")
def processor(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def best_scores(processor, scores, text, n_best):
    """Return the top `n_best` path scores, using a Viterbi search that keeps that many at each character position."""
    text, path_scores = processor.normalize(text), [[0.0]]
    for end in range(1, len(text) + 1):
        piece_ids = {
            start: processor.piece_to_id(text[start:end])
            for start in range(max(end - 16, 0), end)
        }
        edge_scores = {
            start: scores[piece_id]
            for start, piece_id in piece_ids.items()
            if not processor.is_unknown(piece_id)
        }
        edge_scores.setdefault(end - 1, scores.min() * len(text[end - 1].encode()))
        path_scores.append(
            heapq.nlargest(
                n_best,
                (
                    acc + score
                    for start, score in edge_scores.items()
                    for acc in path_scores[start]
                ),
            )
        )
    return path_scores[-1]


def unigram_model(scores, byte_fallback):
    """Build a synthetic unigram model, serialized in the protobuf wire format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal, unknown, control, byte = 1, 2, 3, 6
    pieces = [
        encode_piece("<unk>", 0, unknown),
        encode_piece("<s>", 0, control),
        encode_piece("</s>", 0, control),
    ]
    pieces += [
        encode_piece(f"<0x{value:02X}>", 0, byte)
        for value in range(256 * byte_fallback)
    ]
    pieces += [encode_piece(text, score, normal) for text, score in scores.items()]
    trainer_spec = b"\x18\x01\x98\x02" + bytes([byte_fallback])
    return (
        b"".join(pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, encode_field(1, b"identity"))
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_n_best_paths_match_sentencepiece(spark, tmp_path, byte_fallback):
    rng = random.Random(5)
    subwords = [
        "".join(letters)
        for size in range(4)
        for letters in product("abcdé", repeat=size)
    ]
    scores = {
        text: -rng.uniform(2, 12)
        for text in (*subwords[1:], *(f"▁{text}" for text in subwords))
    }
    (tmp_path / "unigram.model").write_bytes(unigram_model(scores, byte_fallback))
    model = PieceModel.load(str(tmp_path / "unigram.model"))
    processor = SentencePieceProcessor(model_proto=model.serialized)

    texts = ["", "a", "abcdé", "  dab   céd ", "ab東京cd x é", "東"]
    expected = [
        (doc_id, rank, ids)
        for doc_id, text in enumerate(texts)
        for rank, ids in enumerate(processor.nbest_encode(text, nbest_size=8), 1)
    ]
    rows = model.decode(
        model.encode(create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA), 8)
    ).collect()
    assert sorted((row.doc_id, row.rank, row.ids) for row in rows) == expected
    assert {row.decoded for row in rows if row.doc_id == 4} == {
        texts[4] if byte_fallback else "ab�cd � é"
    }


def test_unigram_model_preserves_integer_scores():
    assert PieceModel(unigram_model({"▁": -1, "a": -7, "b": -2}, False)).piece_scores()[
        3:
    ].tolist() == [-1, -7, -2]


@pytest.mark.parametrize("n_best", [1, 12])
def test_n_best_paths_are_ranked_by_score_and_round_trip(
    spark, model, processor, n_best
):
    rng = random.Random(4)
    texts = TEXTS + [
        "".join(rng.choices("aeinrst  é", k=rng.randrange(60))) for _ in range(60)
    ]
    rows_by_doc = defaultdict(list)
    for row in (
        model.decode(
            model.encode(create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA), n_best)
        )
        .sort("rank")
        .collect()
    ):
        rows_by_doc[row.doc_id].append(row)
    scores = model.piece_scores()
    for doc_id, text in enumerate(texts):
        rows = rows_by_doc[doc_id]
        assert [row.score for row in rows] == pytest.approx(
            best_scores(processor, scores, text, n_best), rel=1e-9
        )
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.ids].sum() for row in rows]
        )
        assert [row.rank for row in rows] == list(
            range(1, len({tuple(row.ids) for row in rows}) + 1)
        )
        assert (
            {row.decoded for row in rows}
            == {processor.decode(row.ids) for row in rows}
            == {text}
        )


def test_long_text_and_long_word_round_trip(spark, model):
    documents = create_df(
        spark,
        [(1, "many short words " * 250_000), (2, "ab" * 40_000)],
        DOCUMENTS_SCHEMA,
    )
    assert (
        collect_sorted(
            model.decode(model.encode(documents, 2)).selectExpr("decoded = text")
        )
        == [(True,)] * 4
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark, model):
    documents = create_df(
        spark,
        [(None, None, "x"), (1, "ties", "y"), (1, "ties", "y")],
        f"{DOCUMENTS_SCHEMA}, ids string",
    )
    encoded = model.encode(documents, 2)
    assert encoded.columns == ["doc_id", "text", "ids", "rank", "score"]
    assert (None, None, None, 1, None) in collect_sorted(encoded)
    assert (encoded.count(), encoded.distinct().count()) == (5, 3)
    assert collect_sorted(model.decode(model.encode(documents.limit(0)))) == []


def test_verify_flags_literal_whitespace_marker_as_failed_round_trip(spark, model):
    documents = create_df(
        spark,
        enumerate([None, "", " plain é\n", "looks▁like a space"]),
        DOCUMENTS_SCHEMA,
    )
    verified = model.encode(documents, 1, verify=True).select("doc_id", "round_trip")
    assert collect_sorted(verified) == [(0, True), (1, True), (2, True), (3, False)]


def test_decode_emits_replacement_character_for_undecodable_ids(
    spark, model, processor
):
    word_id = processor.piece_to_id("▁word")
    lead_byte_id = processor.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [processor.bos_id(), word_id, processor.eos_id()],
        [word_id, None, -1, 10**6, 0],
        [lead_byte_id],
    ]
    decoded = model.decode(
        create_df(spark, enumerate(id_lists), "no int, ids array<int>")
    ).select("no", "decoded")
    assert [text for _, text in collect_sorted(decoded)] == [
        None,
        "",
        "word",
        "word����",
        "�",
    ]
