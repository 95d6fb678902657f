"""Tests for deleted interpolation, against a reference model and on held-out text."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewbook.llm.language_model import InterpolatedModel, fit_mixture_weights
from crewbook.llm.queries import language_model_scores
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_rows, split_words

END_TOKEN = None


def token_ngrams(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = ["", "", *split_words(text), END_TOKEN]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(3)] for i in range(2, len(tokens))
    ]


def count_ngrams(texts):
    ngrams = [
        ngram for text in texts for event in token_ngrams(text) for ngram in event
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def estimate_probabilities(event, ngram_count, context_count):
    supported = [ngram for ngram in event if context_count(ngram[:-1])]
    bucket = len(supported), 2 ** int(math.log2(context_count(supported[-1][:-1])))
    return bucket, [
        ngram_count(ngram) / context_count(ngram[:-1]) for ngram in supported
    ]


def markov_text(seed, length=60):
    """Generate text in which most words are determined by the previous two."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(length):
        words.append(
            (3 * words[-1] + words[-2]) % 11
            if rng.random() < 0.8
            else rng.randrange(11)
        )
    return " ".join(f"w{word}" for word in words)


def test_weights_and_scores_match_reference_model(spark):
    rows = (
        [(n, markov_text(n)) for n in range(80)]
        + edge_case_rows()
        + [(None, "w1 w2 unseen")]
    )
    model = InterpolatedModel(
        documents(spark, rows), F.col("doc_id") % 5 != 0, shard_bytes=30_000
    )
    weights = {
        (row.orders, row.least_count): row.weights for row in model.weights().collect()
    }
    training_texts = [text for doc_id, text in rows if doc_id and doc_id % 5]
    ngrams, contexts = count_ngrams(training_texts)
    vocab_size = sum(len(ngram) == 1 for ngram in ngrams) + 1

    held_out = defaultdict(list)
    for text in training_texts:
        doc_ngrams, doc_contexts = count_ngrams([text])
        for event in token_ngrams(text):
            bucket, estimates = estimate_probabilities(
                event,
                lambda g: ngrams[g] - doc_ngrams[g],
                lambda c: contexts[c] - doc_contexts[c],
            )
            held_out[bucket].append([1 / vocab_size, *estimates])
    for bucket, estimates in held_out.items():
        exact = fit_mixture_weights(np.array(estimates), np.ones(len(estimates)))
        log_likelihoods = [
            np.log2(np.array(estimates) @ w[: len(exact)]).mean()
            for w in (exact, weights[bucket])
        ]
        assert log_likelihoods[1] == pytest.approx(log_likelihoods[0], abs=0.02)
    assert all(
        sum(bucket_weights) == pytest.approx(1) for bucket_weights in weights.values()
    )

    expected = []
    for doc_id, text in rows:
        score, unigrams = 0.0, [ngrams[event[0]] for event in token_ngrams(text)]
        for event in token_ngrams(text):
            bucket, estimates = estimate_probabilities(
                event, ngrams.__getitem__, contexts.__getitem__
            )
            score += math.log10(
                sum(
                    w * p for w, p in zip(weights[bucket], [1 / vocab_size, *estimates])
                )
            )
        base_score = sum(
            math.log10((count + 1) / (contexts[()] + vocab_size)) for count in unigrams
        )
        n_known = sum(count > 0 for count in unigrams)
        expected.append(
            (
                doc_id,
                bool(doc_id and doc_id % 5),
                len(unigrams),
                n_known,
                contexts[()],
                base_score,
                score,
            )
        )
    assert_rows_equal(model.scores(), expected)


def test_longer_contexts_predict_held_out_text_better(spark):
    docs = documents(spark, [(n, markov_text(n)) for n in range(200)])
    totals = []
    for order in (1, 3):
        scores = InterpolatedModel(docs, F.col("doc_id") >= 40, order).scores()
        totals.append(scores.where("NOT is_training").agg(F.sum("score")).first()[0])
    assert totals[1] > 0.6 * totals[0]


def test_expectation_maximisation_recovers_a_known_mixture():
    estimates = np.array([[0.9, 0.1], [0.1, 0.9]])
    event_counts = 1e6 * (estimates @ [0.3, 0.7])
    assert fit_mixture_weights(estimates, event_counts) == pytest.approx(
        [0.3, 0.7], abs=1e-3
    )


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_empty_training_set_gives_zero_scores(spark, rows):
    scores = InterpolatedModel(documents(spark, rows), F.lit(False)).scores()
    assert_rows_equal(scores, [(1, False, 3, 0, 0, 0.0, 0.0)] * len(rows))


def test_sample_report_matches_reference(spark, sample_dir, sample_rows):
    held_out = {
        doc_id for doc_id, _ in sample_rows if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    tokens = {doc_id: [*split_words(text), END_TOKEN] for doc_id, text in sample_rows}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, doc_tokens in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        expected.append(
            (doc_id, doc_id in held_out, len(doc_tokens), n_known, total, base_score)
        )
    report = language_model_scores(spark, sample_dir).collect()
    assert_rows_equal([row[:6] for row in report], expected)
    assert sum(row.score - row.base_score for row in report if row.held_out) > 0
