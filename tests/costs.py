"""Collect Spark input, shuffle and spill metrics for a block of code."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def task_costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's task metrics on exit.

    `read` and `shuffled` are row counts; `spilled` is the number of bytes spilled to disk.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(spilled=stage.diskBytesSpilled())
