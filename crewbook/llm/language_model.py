"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the maximum-likelihood estimates of every order with a uniform
distribution. The weights are bucketed by the longest context seen in training and that context's
count, in powers of two. They are fitted by expectation-maximization (EM) on leave-one-out counts:
each training document is removed from the counts in turn and predicted from all the others.

Every n-gram in the corpus is counted with no frequency cutoff, and the counts stay distributed (see
`TotalsExchange`). Held-out events are aggregated into cells, keyed by bucket and by estimates
quantized to half a bit, which bounds the size of the table used to fit the weights. Scoring uses
the exact estimates.

Words are identified by 64-bit hashes and longer n-grams by 56-bit hashes. Of the 10**13 n-grams in
100 TB of text, about one in 7,000 would share a count because of a hash collision.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.llm.arrays import RaggedArray, run_start_mask
from crewbook.llm.hashing import HashGroups, extend_hashes, word_hashes
from crewbook.llm.shards import Shards
from crewbook.llm.totals import REQUEST_SCHEMA, TotalsExchange

_EVENTS_SCHEMA = "cell long, events double"
_FIT_SCHEMA = "vocabulary long, weights array<array<double>>"
_SCORES_SCHEMA = (
    "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
_END_OF_TEXT = 1
_ANY_TOKEN_KEY = 0
_NGRAM_BITS = 56
_FREQUENCY_CLASSES = 64
_IMPOSSIBLE_CODE = 255
_VOCABULARY_CELL = -1
_MAX_EM_ITERATIONS = 200
_EM_TOLERANCE = 1e-5


class InterpolatedModel:
    """An n-gram model of `order` 1 to 6, trained on the rows of `docs` where `is_training` is true.

    Each text is tokenized into words, with ASCII letters lowercased, followed by an end-of-text
    token. A null or empty text has only that token. Duplicate rows are counted each time they
    occur. With no training data, every token maps to the unknown token and every score is 0. Empty
    input returns no scores. Texts are never truncated, and other columns are used only to evaluate
    `is_training`.
    """

    def __init__(
        self,
        docs: DataFrame,
        is_training: Column,
        order: int = 3,
        shard_bytes: int = 6 << 20,
    ):
        if not 1 <= order <= 6:
            raise ValueError("the order must be from 1 to 6")
        training_flag = F.coalesce(is_training, F.lit(False)).alias("is_training")
        self._shards = shards = Shards(docs, shard_bytes, [training_flag])
        totals = TotalsExchange(shards.count)
        self._work = processor = _ShardProcessor(order, totals)
        self._counts = totals.answer(shards.visit(processor.count, REQUEST_SCHEMA))
        events = shards.visit(processor.hold_out, _EVENTS_SCHEMA, self._counts)
        cell_counts = events.groupBy("cell").agg(F.sum("events").alias("events"))
        self._fit = cell_counts.groupBy().applyInArrow(
            lambda table: _fit(table, order), _FIT_SCHEMA
        )

    def weights(self) -> DataFrame:
        """Return each bucket's `weights` for the uniform, unigram and higher-order estimates.

        A bucket is identified by `orders`, the number of orders whose context was seen in training,
        and `least_count`, the lower bound on the count of the longest such context.
        """
        return self._fit.select(
            F.posexplode("weights").alias("bucket", "weights")
        ).selectExpr(
            f"bucket div {_FREQUENCY_CLASSES} AS orders",
            f"pow(2, bucket % {_FREQUENCY_CLASSES}) AS least_count",
            "weights",
        )

    def scores(self) -> DataFrame:
        """Return each text's log10 probability under the model and under a baseline.

        `score` uses the interpolated model, and `base_score` uses unigrams with add-one smoothing.
        The other columns are `doc_id`, `is_training`, `n_tokens`, `n_known` (tokens seen in
        training) and `train_tokens` (total tokens in the training set).
        """
        model_params = self._fit.select(F.struct("*")).scalar()
        return self._shards.visit(
            self._work.score, _SCORES_SCHEMA, self._counts, constant=model_params
        )


class _Ngrams(NamedTuple):
    """A shard's tokens and the n-grams ending at each one: all unigrams, then bigrams, etc."""

    tokens: RaggedArray
    is_training: np.ndarray
    grams: HashGroups

    @classmethod
    def of(cls, docs: pa.Table, order: int) -> _Ngrams:
        words = word_hashes(docs["text"])
        token_hashes = np.insert(words.values, words.offsets[1:], _END_OF_TEXT)
        tokens = RaggedArray.of_sizes(token_hashes, words.sizes + 1)
        ngrams = np.tile(token_hashes, (order, 1))
        for i in range(order - 1):
            contexts = np.roll(ngrams[i], 1)
            contexts[tokens.offsets[:-1]] = _END_OF_TEXT + i
            ngrams[i + 1] = extend_hashes(contexts, token_hashes)
        ngrams[1:] &= 2**64 - 2 ** (64 - _NGRAM_BITS)
        is_training = np.repeat(docs["is_training"].to_numpy(), tokens.sizes)
        return cls(tokens, is_training, HashGroups.of(ngrams.ravel()))


@dataclass(frozen=True)
class _ShardProcessor:
    """Per-shard passes. Each shard's first key is a wildcard that counts all training tokens."""

    order: int
    totals: TotalsExchange

    def count(self, shard: int, docs: pa.Table) -> pa.Table:
        _, is_training, ngrams = _Ngrams.of(docs, self.order)
        counts = np.insert(
            ngrams.sums(np.tile(is_training, self.order)), 0, is_training.sum()
        )
        return self.totals.ask(shard, np.insert(ngrams.keys, 0, _ANY_TOKEN_KEY), counts)

    def _counts(
        self, ngrams: HashGroups, responses: pa.Table
    ) -> tuple[int, np.ndarray]:
        """Return the training token total and the n-gram counts, indexed by order and end token."""
        totals = self.totals.read(responses)
        return totals[0], ngrams.spread(totals[1:]).reshape(self.order, -1)

    def hold_out(self, _: int, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Count the training tokens in each cell, holding out each token's own document."""
        tokens, is_training, ngrams = _Ngrams.of(docs, self.order)
        train_tokens, counts = self._counts(ngrams, responses)
        # Each occurrence contributes 1 / count, so every distinct word sums to 1 across all shards.
        partial_vocab_size = (1 / counts[0, is_training]).sum()
        doc_indices = tokens.owners()
        counts -= _count_within_documents(
            ngrams, np.tile(doc_indices, self.order)
        ).reshape(counts.shape)

        cells, estimates = _estimate_probabilities(
            tokens, counts, train_tokens - tokens.sizes[doc_indices]
        )
        for estimate in estimates:
            half_bits = np.rint(
                -2 * np.log2(np.maximum(estimate, 2.0 ** (-_IMPOSSIBLE_CODE / 2)))
            )
            cells = cells << 8 | half_bits.astype(np.int64)
        cells, event_counts = np.unique(cells[is_training], return_counts=True)
        cells = np.append(cells, _VOCABULARY_CELL)
        event_counts = np.append(event_counts, partial_vocab_size)
        return pa.table({"cell": cells, "events": event_counts})

    def score(
        self, _: int, docs: pa.Table, responses: pa.Table, model_params: dict
    ) -> pa.Table:
        tokens, _, ngrams = _Ngrams.of(docs, self.order)
        train_tokens, counts = self._counts(ngrams, responses)
        n_outcomes = model_params["vocabulary"] + 1
        buckets, estimates = _estimate_probabilities(tokens, counts, train_tokens)
        uniform_weights, *ngram_weights = np.array(model_params["weights"]).T
        probabilities = uniform_weights[buckets] / n_outcomes
        for weight, estimate in zip(ngram_weights, estimates):
            probabilities += weight[buckets] * estimate
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "is_training": docs["is_training"],
                "n_tokens": tokens.sizes,
                "n_known": tokens.sums(counts[0] > 0).astype(np.int64),
                "train_tokens": np.full(len(docs), train_tokens),
                "base_score": tokens.sums(
                    np.log10((counts[0] + 1) / (train_tokens + n_outcomes))
                ),
                "score": tokens.sums(np.log10(probabilities)),
            }
        )


def _count_within_documents(ngrams: HashGroups, doc_indices: np.ndarray) -> np.ndarray:
    """Return the within-document frequency of the n-gram at each position."""
    positions, bounds = ngrams.members
    is_run_start = run_start_mask(doc_indices[positions])
    is_run_start[bounds[:-1]] = True
    run_lengths = np.diff(
        np.flatnonzero(np.append(is_run_start, True)).astype(np.int32)
    )
    counts = np.empty(len(positions), np.int32)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts


def _estimate_probabilities(
    tokens: RaggedArray, counts: np.ndarray, train_tokens: np.ndarray | int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability estimate per order (0 for unseen contexts).

    Every occurrence of a context is followed by a token, so the context count equals the count of
    the n-gram ending one token earlier. The start-of-text count equals the end-of-text count.
    """
    n_train_docs = counts[0, tokens.offsets[1:] - 1]
    context_counts = np.broadcast_to(train_tokens, len(tokens.values))
    buckets = np.zeros(len(context_counts), np.int64)
    estimates = []
    for order, ngram_counts in enumerate(counts, 1):
        denominator = np.maximum(context_counts, 1)
        estimates.append(ngram_counts / denominator)
        frequency_class = np.frexp(denominator)[1] - 1
        np.copyto(
            buckets,
            order * _FREQUENCY_CLASSES + frequency_class,
            where=context_counts > 0,
        )
        context_counts = np.roll(ngram_counts, 1)
        context_counts[tokens.offsets[:-1]] = n_train_docs
    return buckets, estimates


def _fit(cell_counts: pa.Table, order: int) -> pa.Table:
    """Fit each bucket's interpolation weights by EM and return them with the vocabulary size."""
    cells, event_counts = (
        column.to_numpy() for column in cell_counts.sort_by("cell").columns
    )
    vocab_size = round(event_counts[0])
    cells = cells[1:]
    event_counts = event_counts[1:]
    half_bits = cells[:, None] >> 8 * np.arange(order)[::-1] & 255
    ngram_estimates = np.where(half_bits < _IMPOSSIBLE_CODE, 2.0 ** (-half_bits / 2), 0)
    estimates = np.insert(ngram_estimates, 0, 1 / (vocab_size + 1), axis=1)
    bounds = np.searchsorted(
        cells >> 8 * order, np.arange((order + 1) * _FREQUENCY_CLASSES + 1)
    )
    weights = np.zeros((len(bounds) - 1, order + 1))
    for bucket, bucket_weights in enumerate(weights):
        rows = slice(*bounds[bucket : bucket + 2])
        n_components = bucket // _FREQUENCY_CLASSES + 1
        bucket_weights[:n_components] = fit_mixture_weights(
            estimates[rows, :n_components], event_counts[rows]
        )
    return pa.table({"vocabulary": [vocab_size], "weights": [weights.tolist()]})


def fit_mixture_weights(estimates: np.ndarray, event_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of `estimates` by EM, weighting rows by `event_counts`.

    Each component gets a pseudocount of one so that sparse data can't drive its weight to zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_MAX_EM_ITERATIONS):
        expected_counts = 1 + weights * (
            (event_counts / (estimates @ weights)) @ estimates
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights
