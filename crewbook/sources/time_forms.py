"""Standardise the time and date formats of source exports for downstream jobs.

The summaries cannot parse a punch such as `8:30 AM`, so its lateness is silently lost. This step
converts the values it can parse, and reports counts per format along with the unparseable count.

Ambiguous dates such as `3/4/2022` are riskier, since they can parse successfully to the wrong date.
`DateTimeFormats.ranked` infers the day/month order from the other values in the column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewbook.functions.dates import ISO_DATE, US_DATE
from crewbook.functions.text import first_token
from crewbook.functions.time_forms import (
    DATETIME_FORMAT,
    TIME_FORMAT_12H,
    TIME_FORMAT_24H,
    clock_text,
    date_text,
    recognise_clock,
    recognise_date,
)
from crewbook.operators.columns import (
    isolate_codegen,
    require_columns,
    union_by_name,
    with_parsed,
)
from crewbook.sources.inputs import publish_tables

CLOCK_COLS = ("in_time", "out_time", "shift_start", "shift_end")
LEAVE_DATE_COLS = ("leave_date", "applied_date")
WORK_DATE_COLS = ("work_date", "out_date")
EMPLOYMENT_DATE_COLS = ("date_joined", "date_resigned", "inactive_date")
UNREADABLE = "unreadable"


@dataclass(frozen=True)
class DateTimeFormats:
    """Spark datetime patterns, such as `h:mm a`, for an export's times (`clocks`) and `dates`.

    The whole string must match a format, case-sensitively unless `any_case` is set. The first
    matching format is used. Only `applied_date` allows surrounding whitespace and a time of day.
    `by_column` overrides the formats for individual columns.
    """

    clocks: Sequence[str] = ()
    dates: Sequence[str] = ()
    any_case: bool = False
    by_column: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def standardise(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Format `columns` as `HH:mm:ss` or `yyyy-MM-dd`, setting unparseable values to null."""
        return df.withColumns(
            {col_name: self._standard(col_name) for col_name in columns}
        )

    def respell(self, df: DataFrame) -> DataFrame:
        """Standardise the times and dates in `df`, leaving unparseable values unchanged."""
        cols = (CLOCK_COLS if self.clocks else ()) + (
            LEAVE_DATE_COLS + WORK_DATE_COLS if self.dates else ()
        )
        present_cols = [col_name for col_name in cols if col_name in df.columns]
        return df.withColumns(
            {c: F.coalesce(self._standard(c), c) for c in present_cols}
        )

    def census(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Profile the count, range and `control_total` per `column_name` and `source_form`.

        The total is in seconds since midnight or days since 1970. Null counts as `unreadable`.
        """
        name_col = F.col("name")
        value_col = F.col("read.value")

        def format_value(value: Column) -> Column:
            return F.when(name_col.isin(*CLOCK_COLS), clock_text(value)).otherwise(
                date_text(value)
            )

        return (
            union_by_name(self._readings(df, col_name) for col_name in columns)
            .groupBy(
                name_col,
                F.coalesce("read.form", F.lit(UNREADABLE)).alias("source_form"),
            )
            .agg(
                F.sum("count").alias("cell_count"),
                format_value(F.min(value_col)).alias("smallest_value"),
                format_value(F.max(value_col)).alias("largest_value"),
                F.sum(value_col * F.col("count")).alias("control_total"),
            )
            .withColumnRenamed("name", "column_name")
        )

    def evidence(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return match statistics for each `column_name` and `source_form` with at least one match.

        Of the `fitting_cells`, `sole_cells` match no other format, and `contested_cells` parse
        differently in another. `preference` ranks by `sole_cells`, with ties in configured order.
        """
        require_columns(df, columns)
        rank_window = Window.partitionBy("column_name").orderBy(
            F.desc("sole_cells"), "place"
        )
        stats_df = union_by_name(self._weigh(df, col_name) for col_name in columns)
        return stats_df.withColumn("preference", F.row_number().over(rank_window)).drop(
            "place"
        )

    def ranked(self, df: DataFrame, columns: Sequence[str]) -> DateTimeFormats:
        """Return a copy with the formats for each of `columns` ordered by their `evidence` rank."""
        stats_rows = self.evidence(df, columns).collect()
        exclusive_counts = {
            (row.column_name, row.source_form): row.sole_cells for row in stats_rows
        }

        def rank_formats(col_name: str) -> list[str]:
            return sorted(
                self._forms(col_name),
                key=lambda fmt: -exclusive_counts.get((col_name, fmt), 0),
            )

        return replace(
            self, by_column={**self.by_column, **{c: rank_formats(c) for c in columns}}
        )

    def _readings(self, df: DataFrame, col_name: str) -> DataFrame:
        # Aggregate first so that each distinct string is parsed only once.
        counts_df = df.groupBy(F.col(col_name).alias("text")).count()
        distinct_df = with_parsed(counts_df, **{col_name: F.col("text")})
        return distinct_df.select(
            F.lit(col_name).alias("name"), self._read(col_name).alias("read"), "count"
        )

    def _weigh(self, df: DataFrame, col_name: str) -> DataFrame:
        # Aggregate first so that each distinct string is parsed only once per format.
        formats = list(dict.fromkeys(self._forms(col_name)))
        parsed_values = (
            replace(self, by_column={col_name: [fmt]})._read(col_name)["value"]
            for fmt in formats
        )
        parsed_df = with_parsed(
            df.groupBy(col_name).count(), readings=F.array(*parsed_values)
        )
        matches = F.array_compact("readings").alias("fits")
        fmt = F.lit(formats).cast("array<string>")[F.col("place")]
        return (
            parsed_df.select(
                "count", matches, F.posexplode("readings").alias("place", "value")
            )
            .where("value IS NOT NULL")
            .groupBy(
                F.lit(col_name).alias("column_name"), fmt.alias("source_form"), "place"
            )
            .agg(
                F.sum("count").alias("fitting_cells"),
                F.expr("sum(if(size(fits) = 1, count, 0)) AS sole_cells"),
                F.expr(
                    "sum(if(array_min(fits) < array_max(fits), count, 0)) AS contested_cells"
                ),
            )
        )

    def _forms(self, col_name: str) -> Sequence[str]:
        return self.by_column.get(
            col_name, self.clocks if col_name in CLOCK_COLS else self.dates
        )

    def _read(self, col_name: str) -> Column:
        text = F.col(col_name)
        if col_name in CLOCK_COLS:
            return recognise_clock(text, self._forms(col_name), self.any_case)
        recognise = partial(
            recognise_date, forms=self._forms(col_name), any_case=self.any_case
        )
        if col_name == "applied_date":
            return recognise(first_token(text), otherwise=text)
        return recognise(text)

    def _standard(self, col_name: str) -> Column:
        value = self._read(col_name)["value"]
        return (
            clock_text(value)
            if col_name in CLOCK_COLS
            else date_text(isolate_codegen(value))
        )


# Formats commonly exported by time clocks and leave portals.
COMMON_FORMATS = DateTimeFormats(
    clocks=(TIME_FORMAT_24H, TIME_FORMAT_12H, DATETIME_FORMAT),
    dates=(ISO_DATE, "d-MMM-yyyy", "yyyy/MM/dd", US_DATE),
)

# The common formats plus day-first dates. Call `ranked` before use to resolve the day/month order.
DAY_OR_MONTH_FIRST_FORMATS = replace(
    COMMON_FORMATS, dates=(*COMMON_FORMATS.dates, "d/M/yyyy")
)


def standardise_exports(
    attendance_df: DataFrame,
    leaves_df: DataFrame,
    data_dir: str,
    forms: DateTimeFormats = COMMON_FORMATS,
) -> DataFrame:
    """Publish both tables to `data_dir` with standardised times and leave dates.

    Rows and other columns are preserved, and both tables are replaced together. Return their format profile.
    """
    exports = {
        "attendance": (attendance_df, CLOCK_COLS),
        "leaves": (leaves_df, LEAVE_DATE_COLS),
    }
    for table, (df, columns) in exports.items():
        require_columns(df, columns, table)
    publish_tables(
        data_dir,
        {table: forms.standardise(*export) for table, export in exports.items()},
    )
    return union_by_name(forms.census(*export) for export in exports.values())
