"""Format preference pairs as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `after_role`, text and `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Combine two tables of turns (`conv_id`, `turn`, `role`, `text`) into one row per `conv_id`.

    The common prefix of `n_prompt_turns` turns with equal role and text is rendered once as
    `prompt`. Each side's remaining turns form its completion, `chosen` or `rejected`. Its loss
    mask, `chosen_mask` or `rejected_mask`, lists the spans to train on (`start`, `end` exclusive,
    in code points of the completion): the text and closing of each turn of the trained role. A pair
    is `usable` if both masks are non-empty.

    Turns are compared by position when ordered by `turn`, with nulls last and ties broken by role
    and text. Duplicate rows are removed. A null text is treated as empty, a null role becomes the
    template's `unknown_role`, and rows with a null `conv_id` are dropped. A conversation missing
    from one side gets an empty prompt and an empty completion on that side. Identical conversations
    are rendered entirely as the prompt.

    Turns and conversations are never truncated; a task holds only the pair it is rendering. Other
    columns are ignored, and empty input returns no pairs.
    """
    turns = _normalise_turns(chosen, "chosen", template).union(
        _normalise_turns(rejected, "rejected", template)
    )
    side_window = Window.partitionBy("conv_id", "side")
    position = F.row_number().over(
        side_window.orderBy(F.asc_nulls_last("turn"), "role", "text")
    )
    # Deduplicate first so that duplicate rows cannot skew one task. All later steps reuse the same
    # partitioning.
    numbered_turns = (
        turns.distinct().repartition("conv_id").withColumn("place", position)
    )

    match_window = Window.partitionBy("conv_id", "place", "role", "text")
    mismatch_position = F.when(F.count("*").over(match_window) < 2, F.col("place"))
    first_mismatch = F.min("differs_at").over(Window.partitionBy("conv_id"))
    labelled_turns = (
        numbered_turns.withColumn("differs_at", mismatch_position)
        .withColumn(
            "part",
            F.when(F.col("place") >= first_mismatch, F.col("side")).otherwise("prompt"),
        )
        .where("part != 'prompt' OR side = 'chosen'")
    )

    header = F.concat(F.lit(template.opening), "role", F.lit(template.after_role))
    body = F.concat("text", F.lit(template.closing))
    offset_window = Window.partitionBy("conv_id", "part").orderBy("place")
    end_offset = F.sum(F.length(header) + F.length(body)).over(offset_window)
    span = F.struct((F.col("end") - F.length(body)).alias("start"), "end")
    rendered_turn = F.struct(
        "place",
        "part",
        F.concat(header, body).alias("text"),
        F.when(F.col("role") == template.trained_role, span).alias("span"),
    )
    sorted_turns = F.sort_array(F.collect_list(rendered_turn)).alias("turns")
    pairs = (
        labelled_turns.withColumn("end", end_offset)
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    return pairs.select(
        "conv_id",
        F.size(_filter_turns("prompt")).alias("n_prompt_turns"),
        *(
            F.array_join(_filter_turns(part)["text"], "").alias(part)
            for part in ("prompt", *_SIDES)
        ),
        *(
            F.array_compact(_filter_turns(side)["span"]).alias(f"{side}_mask")
            for side in _SIDES
        ),
    ).withColumn("usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0))


def _normalise_turns(turns: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    return turns.where(F.isnotnull("conv_id")).select(
        "conv_id",
        F.lit(side).alias("side"),
        "turn",
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _filter_turns(part: str) -> Column:
    return F.filter("turns", lambda turn: turn["part"] == part)
