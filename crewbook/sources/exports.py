"""Import the HR system's five CSV exports into the raw tables that all jobs read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crewbook.folders import Folder
from crewbook.functions.numbers import to_number
from crewbook.operators.columns import (
    columns_of_type,
    quoted,
    select_columns,
    union_by_name,
)
from crewbook.operators.copies import with_content_id
from crewbook.operators.differences import WHOLE_ROW, diff_tables
from crewbook.operators.profiling import control_totals, profile_numeric_columns
from crewbook.scratch import save_step
from crewbook.session import run_concurrently
from crewbook.sources.csv_files import cast_columns, typed_with_faults
from crewbook.sources.csv_records import CsvRecords, read_records
from crewbook.sources.inputs import publish_tables, read_tables, table_paths
from crewbook.sources.schemas import EXPORT_HEADERS, SCHEMAS
from crewbook.sources.time_forms import DateTimeFormats

EXPORT_TABLES = (*EXPORT_HEADERS, "holidays")
QUARANTINE = "import_quarantine"

# The import generates these columns if they are missing from the export.
_GENERATED_COLS = ("received_at", "pay_id")


class LossyImportError(ValueError):
    """Raised when an export is missing too many of the stored rows it would replace."""


def import_exports(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    forms: DateTimeFormats = DateTimeFormats(),
    quarantine: bool = False,
    most_lost: float | None = None,
) -> DataFrame:
    """Atomically replace the five tables in `data_dir` with the `<table>.csv` files in `input_dir`.

    Columns are matched by header and cast to their declared types. Missing-value tokens become
    null; all other text is preserved. Extra columns are kept. Payroll string columns that contain
    only numbers are cast to double. Unless the export provides them, `received_at` defaults to the
    current time and `pay_id` is derived from the row's content, so it is stable across imports.

    A missing file or column, an unclosed quote, or a record with the wrong field count fails the
    import before any table is written, with an error that names the file. With `quarantine`,
    records with the wrong field count are written to a sixth table instead.

    A file that was truncated at a record boundary, or whose number format has changed, is still
    valid CSV. With `most_lost`, the import also fails if it would remove or modify more than that
    fraction of any stored table's rows. Use `audit_exports` to find the columns responsible.

    Returns the `control_totals` of each `source_table`, read back from the published tables.
    """
    if most_lost is not None and not 0 <= most_lost <= 1:
        raise ValueError(f"most_lost must be a share from 0 to 1, not {most_lost}")
    exports = _read_all_export_records(spark, input_dir, check_widths=True)
    typed_dfs = {name: cast_columns(records, name) for name, records in exports.items()}
    if not quarantine:
        run_concurrently(
            spark, *(records.refuse_misfits for records in exports.values())
        )
    if most_lost is not None:
        _check_row_loss(
            _diff_exports(spark, typed_dfs, data_dir, forms, by_column=False), most_lost
        )

    typed_dfs["salary"] = _prepare_payroll(typed_dfs["salary"])
    tables = {
        name: forms.respell(_align_to_schema(df, name))
        for name, df in typed_dfs.items()
    }
    malformed = union_by_name(
        exports[n].misfits().withColumn("source_table", F.lit(n)) for n in EXPORT_TABLES
    )
    publish_tables(
        data_dir,
        {**tables, QUARANTINE: malformed if quarantine else malformed.limit(0)},
    )
    return union_by_name(
        control_totals(stored).select(F.lit(name).alias("source_table"), "*")
        for name, stored in zip(
            EXPORT_TABLES, read_tables(spark, data_dir, *EXPORT_TABLES)
        )
    )


def audit_exports(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    forms: DateTimeFormats = DateTimeFormats(),
) -> DataFrame:
    """Dry-run the import and report how it would change the tables in `data_dir`.

    Returns, per `source_table` and `column_name`, the number of values that would be `kept`,
    `removed` and `added`, the number of fields that fail to parse as the column's type
    (`unreadable`), and the smallest such field as an `example`. The column `*` represents whole
    rows, where `unreadable` counts records with the wrong field count. A table that doesn't exist
    yet is treated as empty.
    """
    exports = _read_all_export_records(spark, input_dir)
    reads = (
        partial(typed_with_faults, exports[name], name, WHOLE_ROW)
        for name in EXPORT_TABLES
    )
    typed_dfs, error_dfs = zip(*run_concurrently(spark, *reads))
    tagged_errors = (
        df.withColumn("source_table", F.lit(name))
        for name, df in zip(EXPORT_TABLES, error_dfs)
    )

    join_keys = ["source_table", "column_name"]
    agg_exprs = F.count("*").alias("unreadable"), F.min("text").alias("example")
    error_stats = union_by_name(tagged_errors).groupBy(join_keys).agg(*agg_exprs)
    changes = _diff_exports(
        spark, dict(zip(EXPORT_TABLES, typed_dfs)), data_dir, forms, by_column=True
    )
    return changes.join(error_stats, join_keys, "left").fillna(0, "unreadable")


def _diff_exports(
    spark: SparkSession,
    exports: Mapping[str, DataFrame],
    data_dir: str,
    forms: DateTimeFormats,
    by_column: bool,
) -> DataFrame:
    """Compare each stored `source_table` with its typed export using `diff_tables`."""

    def diff_export(table: str, path: str) -> DataFrame:
        exported = forms.respell(exports[table])
        stored = (
            spark.read.parquet(path)
            if Folder(spark, path).exists()
            else exported.limit(0)
        )
        baseline = stored.drop(
            *(name for name in _GENERATED_COLS if name not in exported.columns)
        )
        changes = diff_tables(baseline, exported, by_column)
        return changes.select(F.lit(table).alias("source_table"), "*")

    locations = zip(EXPORT_TABLES, table_paths(spark, data_dir, *EXPORT_TABLES))
    return union_by_name(
        run_concurrently(spark, *(partial(diff_export, *args) for args in locations))
    )


def _check_row_loss(row_changes: DataFrame, most_lost: float) -> None:
    violations = [
        f"{row.source_table}.csv lacks {row.removed} of the {row.kept + row.removed} stored rows"
        for row in sorted(row_changes.collect())
        if row.removed and row.removed / (row.kept + row.removed) > most_lost
    ]
    if violations:
        raise LossyImportError("; ".join(violations))


def _read_all_export_records(
    spark: SparkSession, input_dir: str, check_widths: bool = False
) -> dict[str, CsvRecords]:
    reads = (
        partial(_read_export_records, spark, input_dir, name, check_widths)
        for name in EXPORT_TABLES
    )
    return dict(zip(EXPORT_TABLES, run_concurrently(spark, *reads)))


def _read_export_records(
    spark: SparkSession, input_dir: str, table: str, check_widths: bool
) -> CsvRecords:
    column_names = None if table in EXPORT_HEADERS else SCHEMAS[table].names
    return read_records(spark, f"{input_dir}/{table}.csv", column_names, check_widths)


def _prepare_payroll(payslips: DataFrame) -> DataFrame:
    """Add `pay_id` if it is missing and cast numeric string columns to double."""
    # Compute the id before casting, since a column's inferred type may differ between exports.
    df = (
        payslips
        if "pay_id" in payslips.columns
        else with_content_id(payslips, "pay_id")
    )
    if not (string_cols := columns_of_type(df, StringType)):
        return df
    df = save_step(df)
    profile = profile_numeric_columns(select_columns(df, string_cols)).where(
        "is_numeric"
    )
    numeric_cols = [row.column_name for row in profile.collect()]
    return df.withColumns(
        {name: to_number(F.col(quoted(name))) for name in numeric_cols}
    )


def _align_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Add missing schema columns and select them all in schema order, with extra columns last."""
    schema = SCHEMAS[table]
    missing_cols = {
        field.name: (F.now() if field.name == "received_at" else F.lit(None)).cast(
            field.dataType
        )
        for field in schema
        if field.name not in df.columns
    }
    extra_cols = [name for name in df.columns if name not in schema.names]
    return select_columns(df.withColumns(missing_cols), [*schema.names, *extra_cols])
