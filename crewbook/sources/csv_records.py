"""A splittable CSV reader for files of any size, with support for multiline quoted fields.

In multiline mode, Spark's built-in reader uses one task per file, infers one line ending per file,
and lets an unclosed quote consume the rest of the file. This module reads files as lines instead.
The quote state at the start of a line is derived from the preceding lines in its split and a
summary of each earlier split. The first pass builds those summaries and finds the headers, and the
second reads the records. Exports in which no line ends inside quotes need no shuffle.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from crewbook.folders import Folder
from crewbook.functions.csv_text import (
    count_fields,
    ends_inside_quotes,
    is_well_quoted,
    split_fields,
)
from crewbook.operators.columns import SchemaError, with_parsed
from crewbook.scratch import save_step

_SPLIT_KEYS = ["file", "block"]


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be parsed into records."""


@dataclass(frozen=True)
class CsvRecords:
    """Parsed records of the export at `path`.

    `rows` holds each record's source `file`, raw `value` and parsed `fields`. If `known_to_fit` is
    set, field counts are already validated and the scan for mismatches is skipped.
    """

    path: str
    names: list[str]
    rows: DataFrame
    known_to_fit: bool = False

    def fits(self) -> Column:
        """Return a predicate that is true for records with the expected field count."""
        return F.size("fields") == len(self.names)

    def fitting(self) -> DataFrame:
        """Return records with the expected field count, expanded into columns."""
        return self._as_columns(self.fits())

    def padded(self) -> DataFrame:
        """Expand all records into columns, null-padding short ones. Extra fields fail the read."""
        error_message = F.concat(
            "file", F.lit(" has a record with more fields than the header")
        )
        has_no_extra_fields = F.size("fields") <= len(self.names)
        return self._as_columns(
            F.isnull(F.assert_true(has_no_extra_fields, error_message))
        )

    def misfits(self) -> DataFrame:
        """Return `file`, `record` and `field_count` for records with the wrong field count."""
        rows = self.rows.limit(0) if self.known_to_fit else self.rows
        field_counts = rows.selectExpr(
            "file", "value AS record", "size(fields) AS field_count"
        )
        return field_counts.where(F.col("field_count") != len(self.names))

    def refuse_misfits(self) -> None:
        """Raise `MalformedCsvError`, naming the file, if any record has the wrong field count."""
        if not self.known_to_fit:
            _raise_if_malformed(
                self.misfits(), f"a record that doesn't have {len(self.names)} fields"
            )

    def _as_columns(self, condition: Column) -> DataFrame:
        first_index_by_name = {name: self.names.index(name) for name in self.names}
        columns = (
            F.get("fields", i).alias(name) for name, i in first_index_by_name.items()
        )
        return self.rows.where(condition).select(*columns)


@dataclass(frozen=True)
class _CsvProfile:
    """Header, quote and field count metadata collected in the first pass.

    `first_lines` maps each header to a file containing it. `spans_lines` is true if any line ends
    inside quotes. `open_splits` lists the splits that start inside quotes, and `widths` holds the
    lines' minimum and maximum field counts.
    """

    first_lines: dict[str, str]
    spans_lines: bool
    open_splits: list[str]
    widths: set[int | None]


def read_fields(
    spark: SparkSession, path: str, names: list[str] | None = None
) -> DataFrame:
    """Read raw string columns with `read_records`, padding short records with nulls."""
    return read_records(spark, path, names).padded()


def read_records(
    spark: SparkSession,
    path: str,
    names: list[str] | None = None,
    check_widths: bool = False,
) -> CsvRecords:
    """Read a CSV file or directory of part files, expecting a header unless `names` is given.

    LF and CRLF line endings may be mixed; line breaks inside quotes are preserved. Blank lines and
    repeated headers are skipped. An unclosed quote or a mismatched header raises an error that
    names the file.

    With `check_widths`, the quote validation pass also counts each record's fields. If all counts
    are as expected, checking `misfits` later needs no extra pass.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"input file is missing: {path}")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    field_count = (
        count_fields(F.col("value")) if check_widths else F.lit(None).cast("int")
    )
    profile = _profile_lines(lines, field_count, has_header=names is None)
    records, field_counts = lines, profile.widths
    if profile.spans_lines:
        records, field_counts = _assemble_records(
            lines, field_count, profile.open_splits
        )
    records = records.withColumn("value", _strip_line_ending()).where(
        F.trim("value") != ""
    )
    if names is None:
        names = _parse_header(profile.first_lines)
        records = records.where(~F.col("value").isin(list(profile.first_lines)))
    rows = with_parsed(records, fields=split_fields(F.col("value")))
    return CsvRecords(
        path, names, rows, known_to_fit=field_counts - {None} == {len(names)}
    )


def _strip_line_ending() -> Column:
    # Slicing bytes avoids two character-by-character scans.
    without_last_byte = "string(substr(binary(value), 1, octet_length(value) - 1))"
    return F.expr(rf"if(endswith(value, '\r'), {without_last_byte}, value)")


def _is_non_blank() -> Column:
    return F.trim(_strip_line_ending()) != ""


def _field_count_range(min_col: Column | str, max_col: Column | str) -> list[Column]:
    return [F.min(min_col).alias("fewest"), F.max(max_col).alias("most")]


def _split_id() -> Column:
    return F.concat_ws(" ", *_SPLIT_KEYS)


def _profile_lines(
    lines: DataFrame, field_count: Column, has_header: bool
) -> _CsvProfile:
    """Profile headers, quote state and field counts in a single pass over `lines`."""
    file_window = Window.partitionBy("file").orderBy("block")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = _compose_quote_transitions(
        _summarise_splits(lines, field_count, has_header), file_window
    ).withColumn("is_open", F.coalesce("resets", "flips") == 1)
    window_cols = {
        "header": F.first(_strip_line_ending(), ignorenulls=True).over(
            full_file_window
        ),
        "starts_open": F.lag("is_open").over(file_window),
        "is_last": F.isnull(F.lead("block").over(file_window)),
    }
    header_stats = (
        splits.withColumns(window_cols)
        .where("header IS NOT NULL")
        .groupBy("header")
        .agg(
            F.min("file").alias("file"),
            F.bool_or("opens").alias("opens"),
            F.collect_list(F.when(F.col("starts_open"), _split_id())).alias(
                "open_splits"
            ),
            F.expr("min(file) FILTER (WHERE is_last AND is_open) AS unclosed_file"),
            *_field_count_range("fewest", "most"),
        )
        .collect()
    )
    # Fail fast on an unclosed quote, before the rest of its file is aggregated into one row.
    _raise_if_unclosed_quote(row.unclosed_file for row in header_stats)
    return _CsvProfile(
        first_lines={row.header: row.file for row in header_stats},
        spans_lines=any(row.opens for row in header_stats),
        open_splits=[split_id for row in header_stats for split_id in row.open_splits],
        widths={bound for row in header_stats for bound in (row.fewest, row.most)},
    )


def _summarise_splits(
    lines: DataFrame, field_count: Column, has_header: bool
) -> DataFrame:
    """Compute each split's first `value`, field count range and net quote state transition."""
    line = F.col("line")
    annotated_lines = _with_quote_transitions(lines).withColumns(
        {
            "text_line": F.when(_is_non_blank(), line),
            "reset_line": F.when(F.isnotnull("resets"), line),
            "flip_line": F.when(F.col("flips") == 1, line),
            "width": F.when(_is_non_blank(), field_count),
        }
    )
    splits = annotated_lines.groupBy(*_SPLIT_KEYS).agg(
        (F.min_by("value", "text_line") if has_header else F.lit("")).alias("value"),
        (F.max("outside") == 1).alias("opens"),
        F.max_by("resets", "reset_line").alias("resets"),
        F.max("reset_line").alias("last_reset"),
        F.collect_list("flip_line").alias("flip_lines"),
        *_field_count_range("width", "width"),
    )
    # Only flips after the last reset affect the final quote state.
    flips = F.expr(
        "size(filter(flip_lines, at -> last_reset IS NULL OR at > last_reset)) % 2"
    )
    return splits.withColumns(
        {"flips": flips, "resets": F.col("resets").bitwiseXOR(flips)}
    )


def _parse_header(first_lines: dict[str, str]) -> list[str]:
    file_by_header = {
        tuple(next(csv.reader([line]))): file for line, file in first_lines.items()
    }
    if len(file_by_header) > 1:
        files = " and ".join(sorted(file_by_header.values())[:2])
        raise SchemaError(f"CSV header does not conform between {files}")
    return list(next(iter(file_by_header), ()))


def _assemble_records(
    lines: DataFrame, field_count: Column, open_splits: list[str]
) -> tuple[DataFrame, set[int | None]]:
    """Merge lines into (`file`, `value`) records and return them with min and max field counts."""
    is_complete = F.expr("has_start AND NOT is_open")
    observation = Observation()
    observed = _build_record_fragments(lines, open_splits).observe(
        observation, *_validation_aggregates(field_count, is_complete)
    )
    fragments = save_step(observed)
    records = fragments.where(is_complete).select("file", "value")
    metrics = [observation.get]
    if open_splits:
        file_window = Window.partitionBy("file").orderBy("block", "record")
        merged = (
            fragments.where(~is_complete)
            .withColumn("number", F.count_if("has_start").over(file_window))
            .groupBy("file", "number")
            .agg(*_concat_aggregates("block"))
        )
        metrics.append(
            merged.agg(*_validation_aggregates(field_count, F.lit(True)))
            .first()
            .asDict()
        )
        records = records.union(merged.select("file", "value"))
    _raise_if_unclosed_quote(row["broken_file"] for row in metrics)
    return records, {row[key] for row in metrics for key in ("fewest", "most")}


def _validation_aggregates(field_count: Column, is_complete: Column) -> list[Column]:
    """Build aggregates for the field count range and a `broken_file` with invalid quoting."""
    is_malformed = (
        is_complete
        & F.col("value").contains("\n")
        & ~is_well_quoted(_strip_line_ending())
    )
    field_count = F.when(is_complete & _is_non_blank(), field_count)
    broken_file = F.min(F.when(is_malformed, F.col("file"))).alias("broken_file")
    return [broken_file, *_field_count_range(field_count, field_count)]


def _build_record_fragments(lines: DataFrame, open_splits: list[str]) -> DataFrame:
    """Group lines into one fragment per `record` and split.

    `has_start` marks fragments that begin a record; `is_open` marks those that end inside quotes.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line")
    starts_record = ~F.coalesce(
        F.lag("is_open").over(split_window), F.col("entry") == 1
    )
    return (
        _compose_quote_transitions(_with_quote_transitions(lines), split_window)
        .withColumn("entry", _split_id().isin(open_splits).cast("int"))
        .withColumn("is_open", F.expr("coalesce(resets, flips ^ entry) = 1"))
        .withColumn("is_start", starts_record)
        .withColumn("record", F.count_if("is_start").over(split_window))
        .groupBy(*_SPLIT_KEYS, "record")
        .agg(F.bool_or("is_start").alias("has_start"), *_concat_aggregates("line"))
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add the per-line `resets` and `flips` columns used by `_compose_quote_transitions`."""
    value = F.col("value")
    from_outside = ends_inside_quotes(value).cast("int")
    from_inside = ~value.contains('"') | ends_inside_quotes(F.concat(F.lit('"'), value))
    return with_parsed(
        lines, outside=from_outside, inside=from_inside.cast("int")
    ).selectExpr(
        "*",
        "if(outside = inside, outside, NULL) AS resets",
        "int(outside > inside) AS flips",
    )


def _compose_quote_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state transition up to and including each row in `window`.

    The state is 1 inside quotes. A transition `resets` it to a value, `flips` it, or is a no-op.
    """
    cumulative = transitions.withColumn("flips", F.bit_xor("flips").over(window))
    last_reset = F.last(F.expr("resets ^ flips"), ignorenulls=True).over(window)
    return cumulative.withColumn("resets", last_reset.bitwiseXOR(F.col("flips")))


def _concat_aggregates(order_col: str) -> list[Column]:
    values = F.sort_array(F.collect_list(F.struct(order_col, "value")))["value"]
    return [
        F.array_join(values, "\n").alias("value"),
        F.max_by("is_open", order_col).alias("is_open"),
    ]


def _raise_if_malformed(malformed: DataFrame, reason: str) -> None:
    if file := malformed.agg(F.min("file")).first()[0]:
        raise MalformedCsvError(f"{file} has {reason}")


def _raise_if_unclosed_quote(files: Iterable[str | None]) -> None:
    if file := min(filter(None, files), default=None):
        raise MalformedCsvError(f"{file} has a quote that is not closed")
