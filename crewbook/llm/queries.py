"""Run each corpus operator with production settings on a directory of `<table>.parquet` inputs."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.llm.alignment import TokenizerPair, align_tokens
from crewbook.llm.arrays import RaggedArray
from crewbook.llm.centroids import KMeansModel
from crewbook.llm.decontamination import find_contamination
from crewbook.llm.jaccard import jaccard_join
from crewbook.llm.language_model import InterpolatedModel
from crewbook.llm.mixing import Mix, cyclic_weights
from crewbook.llm.near_copies import drop_near_copies, group_near_copies
from crewbook.llm.pair_counts import PairCounts
from crewbook.llm.personal_data import PII_TYPES
from crewbook.llm.quality import QualityModel, train_quality_model
from crewbook.llm.repeats import MaximalRepeats
from crewbook.llm.sanitisation import GENERALISED, REMOVED, sanitise
from crewbook.llm.token_files import read_token_files, write_token_files
from crewbook.scratch import new_scratch_path
from crewbook.sources.inputs import read_table

# The production tokenizer, its end-of-document token id, and the round-robin source weights.
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)

# The byte-level tokenizer and the SentencePiece model used for token alignment.
ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _fold_id(n_folds: int) -> Column:
    """Assign each document a deterministic fold for train/holdout splits."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def tokenise(
    docs: DataFrame,
    path: str | None = None,
    tokenizer_dir: str | None = None,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Write the token files to `path`, or to the shared scratch directory, and read them back."""
    spark = docs.sparkSession
    path = path or new_scratch_path(spark)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(
        docs, path, tokenizer_path, EOS_TOKEN_ID, word_by_word=True, order=order
    )
    return read_token_files(spark, path)


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and CRC-32."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.astype("<u4"))
                for ids in RaggedArray.of_lists(batch["ids"]).rows()
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    tokenised = tokenise(read_table(spark, data_dir, "documents"))
    return tokenised.mapInArrow(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, with source weights 3, 1, 2 and at most two epochs."""
    return Mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).report()


def shard_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of blocks per shard and source in the training mix."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).quotas()


def reading_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document word ranges assigned to each slot of each shard in the training mix."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).pieces()


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier, holding out a third of the labels for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.where(_fold_id(3) != 1))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents")
    score = build_quality_model(docs, data_dir).score().alias("score")
    scored = docs.select("doc_id", _fold_id(3).eqNullSafe(1).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum containment."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in an earlier document."""
    deduplicated = MaximalRepeats(read_table(spark, data_dir, "documents")).report()
    removed_bytes = F.expr(
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start)"
    )
    return deduplicated.select(
        "doc_id",
        (F.octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeats",
        "longest_repeat",
    )


def repeat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occurrences of each maximal repeat of at least 50 bytes."""
    return MaximalRepeats(read_table(spark, data_dir, "documents")).groups()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count at a 75% Jaccard threshold."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    scores = InterpolatedModel(
        read_table(spark, data_dir, "documents"), _fold_id(7) != 2
    ).scores()
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), *metric_cols
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sanitised text and its spans of PII or terms that reveal PII."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    pii_kinds = [pii_type.name for pii_type in PII_TYPES]
    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        F.sha2(format_spans(pii_kinds), 256).alias("base_sha256"),
        format_spans([*pii_kinds, GENERALISED, REMOVED]).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and `kept` flag at an 85% Jaccard threshold."""
    return group_near_copies(read_table(spark, data_dir, "documents"))


def without_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one document per cluster at an 85% Jaccard threshold, preserving all columns."""
    return drop_near_copies(read_table(spark, data_dir, "documents"))


def _align_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    tokenizer_paths = (
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ALIGNMENT_TOKENIZER_FILES
    )
    docs = read_table(spark, data_dir, "documents")
    return align_tokens(docs, TokenizerPair(*tokenizer_paths, word_by_word=True))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document alignment statistics and pair frequency scores for two tokenizers."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    token_counts = (
        F.size(f"{side}_ids").cast("long").alias(f"n_{side}") for side in "ab"
    )
    summaries = _align_corpus(spark, data_dir).select(
        "doc_id",
        *token_counts,
        "n_groups",
        "n_links",
        digest.alias("groups_sha256"),
        "pairs",
    )
    metric_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return (
        PairCounts(summaries).scores().select("doc_id", *metric_cols, "groups_sha256")
    )


def token_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of overlapping tokens from the two tokenizers with its document frequency."""
    return PairCounts(_align_corpus(spark, data_dir).select("doc_id", "pairs")).table()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster (k=16), its centroid distance, and the inertias."""
    model = KMeansModel(read_table(spark, data_dir, "embeddings"))
    centroid_strings = (",".join(map(str, centroid)) for centroid in model.centroids)
    digests = F.lit(
        [hashlib.sha256(text.encode()).hexdigest() for text in centroid_strings]
    )
    digest = digests.cast("array<string>")[F.col("cluster")]
    return model.assignments().withColumn("centroid_sha256", digest)
