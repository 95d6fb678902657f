"""Topic classification of leave remarks, trained on remarks manually labelled by clerks.

Each remark is represented as a set of character trigrams, so a typo affects only a few features.
Feature hashing fixes the number of weights per topic, which bounds the size of the model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.functions.text import fold_text, is_blank
from crewbook.operators.aggregates import sums
from crewbook.plans.leave.remarks import count_remarks
from crewbook.scratch import save_step

# Maximum number of topics in the model; the most frequent are kept.
MAX_TOPICS = 50

_TRIGRAM_PATTERN = "(?s)(?=(.{3}))"
_NUM_HASH_FEATURES = 1 << 14
# Hold out one in five distinct normalised remarks as a test set.
_HOLDOUT_MODULUS = 5


def leave_remark_tags(leaves: DataFrame, remark_labels: DataFrame) -> DataFrame:
    """Return each distinct remark with its `uses`, predicted `topic` and `confidence`.

    Blank remarks and blank topics are ignored. If there are no labelled remarks, `topic` is null.
    """
    return _predict_topics(
        count_remarks(leaves), _build_training_examples(remark_labels)
    )


def remark_tag_backtest(remark_labels: DataFrame) -> DataFrame:
    """Compute precision and recall per `topic` against the manual labels in a holdout set."""
    examples = _build_training_examples(remark_labels)
    is_test = F.xxhash64(fold_text(F.col("remarks"))) % _HOLDOUT_MODULUS == 0
    return (
        _predict_topics(examples.where(is_test), examples.where(~is_test))
        .selectExpr(
            "stack(2, given, uses, 0L, if(topic = given, uses, 0L), topic, 0L, uses, 0L)"
            " AS (topic, by_clerk, by_model, by_both)"
        )
        .where("topic IS NOT NULL")
        .groupBy("topic")
        .agg(*sums("by_clerk", "by_model", "by_both"))
        .withColumn("precision", F.try_divide("by_both", "by_model"))
        .withColumn("recall", F.try_divide("by_both", "by_clerk"))
    )


def _build_training_examples(remark_labels: DataFrame) -> DataFrame:
    valid_labels = remark_labels.where(
        ~is_blank(F.col("remarks")) & ~is_blank(F.col("topic"))
    )
    grouped = valid_labels.groupBy("remarks", F.col("topic").alias("given"))
    return save_step(grouped.agg(F.count("*").alias("uses")))


def _predict_topics(remarks: DataFrame, examples: DataFrame) -> DataFrame:
    topic_counts = (
        examples.groupBy("given").agg(*sums("uses")).orderBy(F.desc("uses"), "given")
    )
    topics = [row.given for row in topic_counts.take(MAX_TOPICS)]
    topic_array = F.lit(topics).cast("array<string>")
    features_df = _with_features(remarks)
    probabilities = F.array_repeat(F.lit(1.0), len(topics))
    if len(topics) > 1:
        labelled = examples.withColumn(
            "label", F.array_position(topic_array, F.col("given")) - 1
        )
        classifier = LogisticRegression(
            weightCol="uses", regParam=0.005, standardization=False, maxIter=25
        )
        features_df = classifier.fit(_with_features(labelled)).transform(features_df)
        probabilities = vector_to_array("probability")
    return features_df.select(
        *remarks.columns,
        F.get(
            topic_array, F.array_position(probabilities, F.array_max(probabilities)) - 1
        ).alias("topic"),
        F.array_max(probabilities).alias("confidence"),
    )


def _with_features(remarks: DataFrame) -> DataFrame:
    # Remarks with no letters all produce the same trigram: three spaces.
    normalised = F.regexp_replace(F.lower("remarks"), r"\P{L}+", " ")
    padded = F.concat(F.lit(" "), normalised, F.lit(" "))
    hashing_tf = HashingTF(numFeatures=_NUM_HASH_FEATURES, binary=True)
    trigrams = remarks.withColumn(
        "pieces", F.regexp_extract_all(padded, F.lit(_TRIGRAM_PATTERN), 1)
    )
    return hashing_tf.setInputCol("pieces").setOutputCol("features").transform(trigrams)
