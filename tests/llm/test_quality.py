"""Tests for the quality classifier's FTRL update rule and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crewbook.llm.quality import (
    TrainingConfig,
    extract_features,
    ftrl_update,
    train_quality_model,
)
from crewbook.llm.queries import quality_scores
from crewbook.sources.inputs import read_table
from tests.llm.corpus import documents, edge_case_rows, random_text

FAST_TRAINING = TrainingConfig(epochs=2, learners=2, bits=14)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_first_update_equals_gradient_at_zero_weights():
    text = pa.array(["a b a"])
    state = np.zeros((2, 1 << FAST_TRAINING.bits))
    ftrl_update(state, text, np.array([1.0]), FAST_TRAINING)
    indices, values = extract_features(text, FAST_TRAINING)
    assert state[0, indices.values] == pytest.approx(-values / 2)
    assert state[1, indices.values] == pytest.approx(values**2 / 4)
    assert np.count_nonzero(state) == 2 * len(values)


def test_training_matches_reference_ftrl(spark):
    config = TrainingConfig(epochs=2, learners=1, bits=10)
    # Low-quality text is simulated by corrupting prose.
    texts = [
        random_text(n, 12, 30).replace(" ", " " if n % 3 else "## ") for n in range(40)
    ] + [None, ""]
    docs = documents(spark, enumerate(texts))
    labels = [(n, int(n % 3 > 0)) for n in range(41)]
    indices, values = extract_features(pa.array(texts), config)
    features = [
        dict(zip(*row))
        for row in zip(indices.rows(), indices._replace(values=values).rows())
    ]
    z, squared_grads = Counter(), Counter()

    def compute_weight(i):
        denominator = (
            config.beta + math.sqrt(squared_grads[i])
        ) / config.alpha + config.l2
        return -math.copysign(max(abs(z[i]) - config.l1, 0), z[i]) / denominator

    def predict(n):
        return 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in features[n].items()))
        )

    for epoch in range(config.epochs):
        for n, label in (
            make_labels_df(spark, labels)
            .orderBy(F.xxhash64(F.lit(epoch), "doc_id"))
            .collect()
        ):
            error = predict(n) - label
            for i, x in features[n].items():
                step = math.sqrt(squared_grads[i] + (error * x) ** 2) - math.sqrt(
                    squared_grads[i]
                )
                z[i] += error * x - step / config.alpha * compute_weight(i)
                squared_grads[i] += (error * x) ** 2
    scores = docs.select(
        "doc_id",
        train_quality_model(docs, make_labels_df(spark, labels), config).score(),
    )
    assert dict(scores.collect()) == pytest.approx(
        {n: predict(n) for n in range(42)}, abs=1e-5
    )


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = [text for _, text in edge_case_rows()]
    indices, values = extract_features(pa.array(texts), FAST_TRAINING)
    for i, text in enumerate(texts):
        single_indices, single_values = extract_features(
            pa.array([text], pa.string()), FAST_TRAINING
        )
        assert indices.row(i).tolist() == single_indices.values.tolist()
        assert indices._replace(values=values).row(i).tolist() == single_values.tolist()


def test_filters_low_quality_text_regardless_of_row_order(spark):
    # Low-quality text is simulated by corrupting prose.
    rows = [
        (n, random_text(n, 40).replace(" ", " " if n % 2 else "$$ "))
        for n in range(200)
    ] + edge_case_rows()
    labels = [(n, n % 2) for n in range(120)] + [
        (1, 1),
        (3, 0),
        (None, 1),
        (9000, None),
        (9001, 0),
        (-5, 1),
    ]
    docs = documents(spark, rows)
    model = train_quality_model(docs, make_labels_df(spark, labels), FAST_TRAINING)
    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.where("doc_id < 200").collect()} == set(
        range(1, 200, 2)
    )
    assert all(0 <= score <= 1 for (score,) in docs.select(model.score()).collect())
    retrained = train_quality_model(
        documents(spark, rows[::-1], 5),
        make_labels_df(spark, labels[::-1]),
        FAST_TRAINING,
    )
    assert np.array_equal(model.weights, retrained.weights)


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_scores_are_neutral_without_labels(spark, rows):
    docs = documents(spark, rows)
    model = train_quality_model(docs, make_labels_df(spark, []), FAST_TRAINING)
    assert [score for (score,) in docs.select(model.score()).collect()] == [0.5] * len(
        rows
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir).where("held_out")
    rows = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    for label, min_recall in [(1, 0.99), (0, 0.9)]:
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= min_recall
        )
