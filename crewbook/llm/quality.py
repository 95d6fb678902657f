"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are n-grams of the raw words and of their word shapes: the character classes in a word,
the class of its last character, and whether it repeats. Shapes let the model detect low-quality
text in an unseen language or vocabulary. An additional feature encodes the text length.

The update follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). In each
epoch, several tasks train on their own shard of the sample, and their states are averaged.
Scoring is a sparse dot product with a fixed-size weight vector and requires no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.llm.arrays import ArrowColumn, RaggedArray, run_start_mask, text_slices
from crewbook.llm.hashing import HashGroups, extend_hashes, split_words, string_hashes
from crewbook.llm.shards import select_texts
from crewbook.scratch import save_step

# ASCII character classes used for word shapes. Other characters are treated as lowercase.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHARACTER_CLASS_BITS = np.ones(256, np.uint64)
for _bit, _characters in enumerate(_CHARACTER_CLASSES):
    _CHARACTER_CLASS_BITS[list(_characters.encode())] = 1 << _bit


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting 2**`bits` weights on at most `sample_rows` labelled documents."""

    sample_rows: int = 20_000
    bits: int = 18
    longest_ngram: int = 2
    epochs: int = 4
    learners: int = 6
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, with weights indexed by n-gram hash."""

    weights: np.ndarray
    training: TrainingConfig

    def probabilities(self, texts: ArrowColumn) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        indices, values = extract_features(texts, self.training)
        return _sigmoid(indices.sums(self.weights[indices.values] * values))

    def score(self, text: Column | str = "text") -> Column:
        """Return `probabilities` as a column, computed on the full text without truncation.

        Null and empty texts are scored as having no words, and identical texts get equal scores.
        """

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [self.probabilities(texts[rows]) for rows in text_slices(texts)]
            return pa.array(np.concatenate(scores))

        return quality_score(text)

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows whose text scores at least `min_score`, preserving all columns."""
        return docs.where(self.score() >= min_score)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the model to `labels` (`doc_id`, `quality` 0 or 1), using only the untruncated texts.

    Sampling uses a hash of `doc_id`, so training is deterministic. Labels that are null, have no
    matching document or tie in a majority vote are excluded. If several rows share an id, the text
    that sorts last is used. With no labels or no documents, every text scores 0.5. Other columns
    are ignored.
    """
    sample = save_step(_sample_labelled_docs(docs, labels, config))
    state = np.zeros((2, 1 << config.bits), np.float32)
    for epoch in range(config.epochs):
        state = state + _compute_epoch_delta(sample, state, config, epoch)
    return QualityModel(_compute_weights(state, config), config)


def extract_features(
    texts: ArrowColumn, config: TrainingConfig
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct feature indices and their values, sqrt(count / word count)."""
    vocabulary, words = split_words(texts)
    word_docs = words.owners().astype(np.uint64)
    word_hashes = string_hashes(vocabulary)[words.values]
    word_shapes = _forms(vocabulary)[words.values] * 4 + _repetition_flags(
        word_hashes, word_docs
    )

    def pack_keys(doc_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return doc_indices << config.bits | hashes >> 64 - config.bits

    ngram_keys = []
    for tokens in (word_hashes, extend_hashes(word_shapes, 1)):
        ngrams = tokens
        for offset in range(config.longest_ngram):
            ngrams = extend_hashes(ngrams[:-1], tokens[offset:]) if offset else ngrams
            in_same_doc = word_docs[offset:] == word_docs[: len(ngrams)]
            ngram_keys.append(pack_keys(word_docs[offset:], ngrams)[in_same_doc])
    all_docs = np.arange(len(texts), dtype=np.uint64)
    length_keys = pack_keys(
        all_docs, extend_hashes(np.ceil(np.log2(words.sizes + 1)).astype(np.uint64), 2)
    )
    indicator_keys = np.concatenate([all_docs << config.bits, length_keys])

    unique_keys, counts = np.unique(
        np.concatenate([*ngram_keys, indicator_keys]), return_counts=True
    )
    doc_indices, feature_indices = np.divmod(
        unique_keys.view(np.int64), 1 << config.bits
    )
    values = np.sqrt(counts / np.maximum(words.sizes, 1)[doc_indices])
    values[np.searchsorted(unique_keys, indicator_keys)] = 1.0
    return (
        RaggedArray.of_sizes(
            feature_indices, np.bincount(doc_indices, minlength=len(texts))
        ),
        values,
    )


def _forms(vocabulary: pa.Array) -> np.ndarray:
    word_bytes = RaggedArray.of_bytes(vocabulary)
    class_bits = _CHARACTER_CLASS_BITS[np.append(word_bytes.values, 0)]
    class_masks = np.bitwise_or.reduceat(class_bits, word_bytes.offsets)[:-1]
    return (
        class_masks << len(_CHARACTER_CLASSES) | class_bits[word_bytes.offsets[1:] - 1]
    )


def _repetition_flags(words: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return two flag bits per word: it equals the previous word; their bigram recurs in the text."""
    prev_words = np.where(run_start_mask(doc_indices), 0, np.roll(words, 1))
    bigrams = HashGroups.of(
        extend_hashes(extend_hashes(prev_words, words), doc_indices)
    )
    return (
        2 * (prev_words == words) + bigrams.spread(bigrams.members.sizes > 1)
    ).astype(np.uint64)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    labels_by_doc = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    majority_votes = labels_by_doc.agg(F.avg("quality").alias("vote")).where(
        "vote != 0.5"
    )
    sampled_labels = majority_votes.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.sample_rows
    )
    labelled = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "vote").agg(F.max("text").alias("text"))
    learner_id = F.pmod(F.hash("doc_id"), F.lit(config.learners)).alias("learner")
    return deduplicated.select(
        learner_id, "doc_id", "text", F.round("vote").alias("label")
    )


def _compute_epoch_delta(
    sample: DataFrame, state: np.ndarray, config: TrainingConfig, epoch: int
) -> np.ndarray:
    broadcast_state = sample.sparkSession.sparkContext.broadcast(state)

    def train_shard(examples: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.astype(float)
        examples = examples.sort_by("turn")
        texts = examples["text"]
        labels = examples["label"].to_numpy()
        for rows in text_slices(texts):
            ftrl_update(local_state, texts[rows], labels[rows], config)
        delta = (local_state - broadcast_state.value).astype(np.float32)
        return pa.table(
            {"learner": examples["learner"][:1], "change": [delta.tobytes()]}
        )

    def average_deltas(updates: pa.Table) -> pa.Table:
        deltas = RaggedArray.of_bytes(updates.sort_by("learner")["change"]).values.view(
            np.float32
        )
        return pa.table(
            {"change": [deltas.reshape(len(updates), -1).mean(axis=0).tobytes()]}
        )

    # One fixed-size row per learner is averaged into a single row, or none if the sample is empty.
    averaged = (
        sample.withColumn("turn", F.xxhash64(F.lit(epoch), "doc_id"))
        .groupBy("learner")
        .applyInArrow(train_shard, "learner int, change binary")
        .groupBy()
        .applyInArrow(average_deltas, "change binary")
        .collect()
    )
    broadcast_state.unpersist()
    return sum(
        np.frombuffer(delta, np.float32).reshape(state.shape) for (delta,) in averaged
    )


def ftrl_update(
    state: np.ndarray, texts: ArrowColumn, labels: np.ndarray, config: TrainingConfig
) -> None:
    """Apply one FTRL-Proximal update per text, modifying `state` in place.

    `state` holds each feature's adjusted gradient sum (z) and squared gradient sum (n).
    """
    indices, values = extract_features(texts, config)
    for active_indices, inputs, label in zip(
        indices.rows(), indices._replace(values=values).rows(), labels
    ):
        z, n = active_state = state[:, active_indices]
        weights = _compute_weights(active_state, config)
        gradient = (_sigmoid((weights * inputs).sum()) - label) * inputs
        updated_n = n + gradient**2
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / config.alpha
        state[:, active_indices] = z + gradient - sigma * weights, updated_n


def _compute_weights(state: np.ndarray, config: TrainingConfig) -> np.ndarray:
    z, n = state
    thresholded_z = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
    return -thresholded_z / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
