"""Read CSV exports into typed columns by header name, and publish DataFrames as CSV."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from crewbook.folders import Folder
from crewbook.functions.numbers import to_number
from crewbook.functions.text import missing_to_null, format_set
from crewbook.operators.columns import (
    columns_of_type,
    isolate_codegen,
    quoted,
    require_columns,
)
from crewbook.scratch import save_step
from crewbook.sources.csv_records import CsvRecords, read_fields
from crewbook.sources.schemas import EXPORT_HEADERS, HOLIDAYS, SCHEMAS

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The subdirectory that `csv_sink` publishes to.
CURRENT_DIR = "current"

# Tools without nullable integers write 17 as 17.0 in columns that contain nulls.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]++(?:\.0*)? *\z"


def cast_field(raw: Column, data_type: DataType) -> Column:
    """Cast a raw field to `data_type`.

    Missing-value markers and unparseable values become null. Timestamps default to UTC.
    """
    if isinstance(data_type, DoubleType):
        return to_number(raw)
    if isinstance(data_type, IntegralType):
        return F.when(
            raw.rlike(_INTEGER_PATTERN),
            F.substring_index(raw, ".", 1).try_cast(data_type),
        )
    if isinstance(data_type, TimestampType):
        candidates = (
            F.concat(F.trim(raw), F.lit(suffix))
            for suffix in ("Z", " 00:00:00Z", ":00Z", "")
        )
        return F.coalesce(*(candidate.try_cast(data_type) for candidate in candidates))
    return missing_to_null(raw).try_cast(data_type)


def resolve_columns(df: DataFrame, headers: Mapping[str, str], path: str) -> DataFrame:
    """Rename required columns to their schema names, matching by export header or schema name."""
    existing_cols = set(df.columns)
    column_mapping = {
        name if header not in existing_cols and name in existing_cols else header: name
        for name, header in headers.items()
    }
    require_columns(df, column_mapping, path)
    return df.toDF(*(column_mapping.get(header, header) for header in df.columns))


def cast_columns(records: CsvRecords, table: str) -> DataFrame:
    """Cast records with the expected field count to the schema of `table`.

    Columns not declared in the schema are kept as strings.
    """
    raw_df = resolve_columns(
        records.fitting(), EXPORT_HEADERS.get(table, {}), records.path
    )
    data_types = {field.name: field.dataType for field in SCHEMAS[table]}
    return raw_df.select(
        *(
            cast_field(F.col(quoted(n)), data_types.get(n, StringType())).alias(n)
            for n in raw_df.columns
        )
    )


def typed_with_faults(
    records: CsvRecords, table: str, whole_row: str
) -> tuple[DataFrame, DataFrame]:
    """Return the `cast_columns` result and its parse errors, both materialised in a single pass.

    Each error holds the `column_name` and raw `text` of a non-missing field that fails to cast.
    Records with the wrong field count are also reported, with `whole_row` as the column name.
    """
    schema = cast_columns(records, table).schema
    raw_cols = [
        F.get("fields", records.names.index(name)) for name in records.fitting().columns
    ]
    typed_cols = [
        isolate_codegen(cast_field(raw, field.dataType))
        for raw, field in zip(raw_cols, schema)
    ]
    errors = {whole_row: F.when(~records.fits(), F.col("value"))} | {
        field.name: F.when(records.fits() & F.isnull(typed), missing_to_null(raw))
        for field, raw, typed in zip(schema, raw_cols, typed_cols)
        if field.dataType != StringType()
    }
    value_exprs = {f"cell{i}": typed for i, typed in enumerate(typed_cols)}
    error_exprs = {f"fault{i}": error for i, error in enumerate(errors.values())}
    parsed_df = records.rows.select(
        *(c.alias(name) for name, c in (value_exprs | error_exprs).items())
    )
    saved_df = save_step(parsed_df, compression="zstd")

    errors_df = saved_df.where(F.isnotnull(F.coalesce(*error_exprs)))
    errors_df = errors_df.select(
        F.posexplode(F.array(*error_exprs)).alias("place", "text")
    ).dropna()
    return (
        saved_df.where("fault0 IS NULL").select(*value_exprs).toDF(*schema.names),
        errors_df.select(
            F.lit(list(errors))[F.col("place")].alias("column_name"), "text"
        ),
    )


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns of `schema` from a CSV file or a directory of files with the same header.

    Columns are matched in any order by their entry in `headers`, falling back to their schema name.
    Other columns are ignored. Missing-value markers and unparseable numbers become null. See
    `read_fields` for how records are parsed and which files are rejected.
    """
    required_headers = {name: (headers or {}).get(name, name) for name in schema.names}
    raw_df = resolve_columns(read_fields(spark, path), required_headers, path)
    return raw_df.select(
        *(cast_field(F.col(quoted(f.name)), f.dataType).alias(f.name) for f in schema)
    )


def read_export(
    spark: SparkSession, path: str, table: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Read the required columns of the HR export of `table`, plus `extra` columns as strings."""
    headers = EXPORT_HEADERS[table]
    fields = [SCHEMAS[table][name] for name in headers]
    fields += [StructField(name, StringType()) for name in extra]
    return csv_scan(spark, path, StructType(fields), headers)


def holiday_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the holiday list. It has no header, so the first line is treated as data."""
    (name,) = HOLIDAYS.names
    return read_fields(spark, path, [name]).select(
        F.nullif(name, F.lit("")).alias(name)
    )


def csv_sink(df: DataFrame, path: str, null_value: str = "NA") -> str:
    """Publish `df` as CSV part files with headers in `<path>/current`, and return that directory.

    Arrays are formatted as sets. Part files are written to a staging directory and then moved into
    place together, so `current` never holds partial output or files from different runs. The
    previous output is archived under `<path>/earlier`.
    """
    formatted_arrays = {
        name: format_set(F.col(quoted(name))) for name in columns_of_type(df, ArrayType)
    }
    folder = Folder(df.sparkSession, path)
    run_id = uuid.uuid4().hex
    output_df = df.withColumns(formatted_arrays)
    output_df.write.csv(
        f"{folder.path}/drafts/{run_id}",
        header=True,
        nullValue=null_value,
        **CSV_DIALECT,
    )
    if folder.exists(CURRENT_DIR):
        folder.move(CURRENT_DIR, f"earlier/{run_id}")
    folder.move(f"drafts/{run_id}", CURRENT_DIR)
    return f"{folder.path}/{CURRENT_DIR}"


def read_published_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the current output of `csv_sink`, with every field as a raw string."""
    return read_fields(spark, f"{path}/{CURRENT_DIR}")
