"""Language identification for potentially multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each word is assumed to come from one language, with a likelihood given by its byte n-grams. Expectation-maximization
estimates each language's share of a document. Selection starts with the most likely single language and greedily adds
others, in descending order of share, if they improve the log-likelihood by more than a penalty. An additional
"unknown" language with a uniform n-gram distribution accounts for words that fit none of the trained languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, struct

from phrasemill.llm.arrays import (
    binary_parts,
    list_column,
    factorize,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from phrasemill.llm.frames import unique_column_name, with_struct_fields
from phrasemill.llm.tasks import make_arrow_udf, map_batches, rebatch_by_text_size
from phrasemill.llm.words import Words
from phrasemill.operators.partitioning import repartition_if_small

UNDETERMINED = "und"

# Byte 4-grams are hashed into 2**FEATURE_HASH_BITS buckets. With the language limit, this caps the model at 256 MB.
FEATURE_HASH_BITS = 18
MAX_LANGUAGES = 255

# Fraction of each language's probability mass that is spread uniformly over all buckets.
SMOOTHING = 0.01

# Cap on a single word's log-odds against a language, in nats, because names and loanwords occur in any text.
MAX_WORD_LOG_ODDS = 15.0

# Log-likelihood gain required to add a language, on top of the Bayesian information criterion's log(words) / 2.
PENALTY = 10.0
PENALTY_PER_WORD = 0.05

SHARE_TOLERANCE = 1e-3

_CHUNK_BYTES = 4 * 2**20
_MAX_LANGUAGES_PER_TASK = 16
_MIXTURE_TYPE = "array<struct<language string, share double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed byte n-gram model for language identification.

    ``log_odds[language, bucket]`` is relative to a uniform distribution. ``log_priors`` reflect each language's share
    of the training n-grams.
    """

    languages: tuple[str, ...]
    log_odds: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> Self:
        """Fit the model on the n-gram counts of ``examples``, ignoring rows with a null language or no letters."""
        text = make_valid_utf8(col(text_column).cast("string"))
        labelled = examples.select(
            col(language_column).cast("string").alias("language"), text.alias("text")
        )
        labelled = labelled.filter(col("language").isNotNull())
        if labelled.select("language").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"at most {MAX_LANGUAGES} languages are supported")
        partial_counts = map_batches(
            repartition_if_small(labelled),
            _count_ngrams,
            "language string, cell bigint, count double",
        )
        table = (
            partial_counts.groupBy("language", "cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )

        languages = table["language"].unique().sort()
        counts = np.zeros((len(languages), 2**FEATURE_HASH_BITS), np.float32)
        counts[
            pc.index_in(table["language"], languages).to_numpy(),
            table["cell"].to_numpy(),
        ] = table["count"]
        totals = counts.sum(axis=1, keepdims=True)
        log_odds = np.log(
            (1 - SMOOTHING) * 2**FEATURE_HASH_BITS * counts / totals + SMOOTHING
        )
        return cls(
            tuple(languages.to_pylist()), log_odds, np.log(totals[:, 0] / totals.sum())
        )

    def identify(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` (its share of the words), ``unknown_share`` and ``languages`` to every row.

        ``lang_pred`` is the trained language with the largest share, with ties broken by name. ``languages`` lists each
        selected ``language`` with its ``share``, and ``unknown_share`` is the share of words in no trained language.

        The result is ``und`` with score 0 and an unknown share of 1 if the text is null or has no letters, or if the
        model is empty. Each text is scored in full and independently, so duplicate rows get identical results and empty
        input gives empty output. Other columns pass through unchanged unless an output column has the same name, in
        which case they are overwritten.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        identify_udf = make_arrow_udf(
            documents.sparkSession,
            lambda: broadcast_model.value._identify,
            f"lang_pred string, score double, unknown_share double, languages {_MIXTURE_TYPE}",
            # Intermediate arrays hold one value per word and language, so more languages need smaller chunks.
            size=_CHUNK_BYTES * 8 // max(8, len(self.languages)),
        )
        return with_struct_fields(
            repartition_if_small(documents),
            identify_udf(make_valid_utf8(col(text_column).cast("string"))),
        )

    def keep_known(
        self,
        documents: DataFrame,
        max_unknown_share: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Keep the rows whose words are mostly in one or more trained languages, leaving their columns unchanged."""
        row_column = unique_column_name(documents, "row")
        predictions = self.identify(
            documents.select(
                struct("*").alias(row_column), col(text_column).alias("text")
            )
        )
        is_known = (col("lang_pred") != UNDETERMINED) & (
            col("unknown_share") <= max_unknown_share
        )
        return predictions.filter(is_known).select(f"{row_column}.*")

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        word_ids, row_indices, buckets, ngrams_per_word = _extract_ngram_features(texts)
        valid_word_ids = np.flatnonzero(ngrams_per_word)
        log_likelihoods = np.zeros(
            (len(self.languages) + 1, len(ngrams_per_word)), np.float32
        )
        for word_scores, log_odds in zip(log_likelihoods, self.log_odds):
            word_scores[valid_word_ids] = np.add.reduceat(
                log_odds[buckets], lengths_to_offsets(ngrams_per_word)[valid_word_ids]
            )
        log_likelihoods = np.maximum(
            log_likelihoods - log_likelihoods.max(axis=0), -MAX_WORD_LOG_ODDS
        )

        lengths = np.bincount(row_indices, minlength=len(texts))
        valid_rows = np.flatnonzero(lengths * len(self.languages))
        shares = np.zeros((len(log_likelihoods), len(texts)))
        predictions = np.full(len(texts), len(self.languages))
        shares[-1] = 1
        if len(valid_rows):
            shares[:, valid_rows], predictions[valid_rows] = _fit_mixtures(
                log_likelihoods.take(word_ids, 1), lengths[valid_rows], self.log_priors
            )

        labels = pa.array([*self.languages, UNDETERMINED])
        known_shares = shares[:-1].T
        selected = pa.StructArray.from_arrays(
            [labels.take(known_shares.nonzero()[1]), known_shares[known_shares > 0]],
            ["language", "share"],
        )
        return pa.StructArray.from_arrays(
            [
                labels.take(predictions),
                known_shares.max(axis=1, initial=0),
                shares[-1],
                list_column(selected, (known_shares > 0).sum(axis=1)),
            ],
            ["lang_pred", "score", "unknown_share", "languages"],
        )


def _fit_mixtures(
    log_likelihoods: np.ndarray, lengths: np.ndarray, log_priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's languages and return their shares ``[language, document]`` and the top trained language.

    ``log_likelihoods`` is indexed by ``[language, word]``, with the unknown language last.
    """
    doc_indices = np.arange(len(lengths))
    starts = lengths_to_offsets(lengths)[:-1]
    likelihoods = np.exp(log_likelihoods)
    monolingual_scores = np.add.reduceat(
        log_likelihoods, starts, axis=1, dtype=np.float64
    )
    log_posteriors = (
        monolingual_scores + np.append(log_priors, log_priors.min())[:, None]
    )
    initial_languages = log_posteriors.argmax(axis=0)
    shares = np.zeros(monolingual_scores.shape)
    scores = monolingual_scores[initial_languages, doc_indices]
    shares[initial_languages, doc_indices] = 1

    penalty = PENALTY + np.log(lengths) / 2 + PENALTY_PER_WORD * lengths
    full_shares, max_scores = estimate_shares(
        likelihoods, lengths, np.ones(monolingual_scores.shape, bool)
    )
    for candidate_languages in np.argsort(-full_shares, axis=0, kind="stable"):
        # The full mixture is an upper bound on the log-likelihood, which prunes most documents immediately.
        active_docs = np.flatnonzero(
            (max_scores - scores > penalty)
            & (shares[candidate_languages, doc_indices] == 0)
        )
        language_mask = shares[:, active_docs] > 0
        language_mask[candidate_languages[active_docs], np.arange(len(active_docs))] = (
            True
        )
        word_indices = concat_ranges(starts[active_docs], lengths[active_docs])
        new_shares, new_scores = estimate_shares(
            likelihoods.take(word_indices, 1), lengths[active_docs], language_mask
        )
        improved = new_scores - scores[active_docs] > penalty[active_docs]
        shares[:, active_docs[improved]], scores[active_docs[improved]] = (
            new_shares[:, improved],
            new_scores[improved],
        )

    shares /= shares.sum(axis=0)
    return shares, np.where(
        shares[:-1].any(axis=0),
        shares[:-1].argmax(axis=0),
        log_posteriors[:-1].argmax(axis=0),
    )


def estimate_shares(
    likelihoods: np.ndarray, lengths: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each document's language shares and log-likelihood using batched expectation-maximization.

    Only the languages in ``language_mask`` are considered. Convergence is checked per document, so a document's result
    doesn't depend on the rest of the batch.
    """
    shares = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
    log_likelihoods = np.zeros(len(lengths))
    active_docs = np.arange(len(lengths))
    while len(active_docs):
        starts = lengths_to_offsets(lengths)[:-1]
        responsibilities = (
            np.repeat(shares[:, active_docs], lengths, axis=1) * likelihoods
        )
        marginals = responsibilities.sum(axis=0)
        responsibilities /= marginals
        new_shares = np.add.reduceat(responsibilities, starts, axis=1) / lengths
        unconverged = (
            np.abs(new_shares - shares[:, active_docs]).max(axis=0) > SHARE_TOLERANCE
        )
        shares[:, active_docs] = new_shares
        if not unconverged.all():
            log_likelihoods[active_docs] = np.add.reduceat(
                np.log(marginals), starts, dtype=np.float64
            )
            likelihoods = likelihoods.compress(np.repeat(unconverged, lengths), axis=1)
            active_docs = active_docs[unconverged]
            lengths = lengths[unconverged]
    return shares, log_likelihoods


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts:
            language, bucket_counts = counts.popitem()
            buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(buckets)),
                    "cell": buckets,
                    "count": bucket_counts[buckets],
                }
            )

    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for chunk in rebatch_by_text_size(
                [batch.filter(pc.equal(batch["language"], language))], _CHUNK_BYTES
            ):
                word_ids, _, buckets, ngrams_per_word = _extract_ngram_features(
                    chunk["text"]
                )
                weights = np.repeat(
                    np.bincount(word_ids, minlength=len(ngrams_per_word)),
                    ngrams_per_word,
                )
                bucket_counts = counts.setdefault(
                    language, np.zeros(2**FEATURE_HASH_BITS)
                )
                bucket_counts += np.bincount(buckets, weights, len(bucket_counts))
            if len(counts) > _MAX_LANGUAGES_PER_TASK:
                yield from flush()
    yield from flush()


def _extract_ngram_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the id and row index of each word with letters, and the n-gram buckets and count of each distinct word.

    Words are lowercased and stripped of non-letters. One n-gram ends at each byte of a word and one at its trailing
    space. N-grams that start before the word are left-padded with spaces.
    """
    words = Words.of(texts)
    word_ids, first_indices = factorize(words.hashes())
    vocabulary = words.take(first_indices)
    non_alpha = pc.invert(pc.utf8_is_alpha(vocabulary))
    letters = pc.replace_with_mask(
        vocabulary,
        non_alpha,
        pc.replace_substring_regex(vocabulary.filter(non_alpha), r"\PL+", ""),
    )
    data, offsets = binary_parts(
        pc.binary_join_element_wise("   ", pc.utf8_lower(letters), " ", "")
    )
    byte_lengths = np.diff(offsets) - 4
    ngrams_per_word = byte_lengths + (byte_lengths > 0)
    ngram_view = np.ndarray(max(len(data) - 3, 0), "<u4", data, strides=(1,))
    buckets = (
        ngram_view[concat_ranges(offsets[:-1], ngrams_per_word)] * np.uint32(0x9E3779B1)
    ) >> (32 - FEATURE_HASH_BITS)
    has_letters = ngrams_per_word[word_ids] > 0
    return (
        word_ids[has_letters],
        list_parent_indices(words.counts())[has_letters],
        buckets.astype(np.intp),
        ngrams_per_word,
    )
