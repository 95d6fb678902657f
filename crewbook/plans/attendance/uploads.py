"""Validate and ingest attendance CSVs uploaded by sites. Column order varies by file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.functions.csv_text import split_fields, split_lines
from crewbook.functions.dates import parse_date
from crewbook.functions.labels import first_match
from crewbook.functions.numbers import to_integer, to_number
from crewbook.functions.text import missing_to_null
from crewbook.operators.columns import require_columns
from crewbook.operators.joins import exclude_flagged, left_enrich
from crewbook.sources.schemas import EMPLOYEE_KEY, EXPORT_HEADERS
from crewbook.sources.store import Table

_HEADERS = EXPORT_HEADERS["attendance"]
_COLUMN_PARSERS = {
    "attendance_id": to_integer,
    EMPLOYEE_KEY: to_integer,
    "work_date": parse_date,
    "out_date": parse_date,
    "hourly_time": to_number,
}
_SECTIONS = ("accepted", "header", "quarantine")

# Lines are repartitioned in chunks so that a single large file is parsed in parallel.
_LINES_PER_CHUNK = 500


def _validate_files(files: DataFrame) -> DataFrame:
    """Add each file's `lines`, `header`, header line number and validation `outcome`."""
    require_columns(files, ["file_id", "csv_text"], "attendance_files")
    required = F.lit(list(_HEADERS.values()))
    header = F.col("header")
    matched_count = F.size(
        F.filter(header, lambda name: F.array_contains(required, name))
    )
    rejection_rules = {
        "empty": F.isnull(header),
        "bad_header": (F.size("missing") > 0) | (matched_count != len(_HEADERS)),
    }
    return (
        files.select(
            "file_id", "csv_text", split_lines(F.col("csv_text")).alias("lines")
        )
        .withColumn("filled", F.array_remove("lines", ""))
        .withColumn("header", split_fields(F.get("filled", 0)))
        .withColumn("missing", F.sort_array(F.array_except(required, header)))
        .withColumns(
            {
                "header_no": F.array_position("lines", F.get("filled", 0)),
                "width": F.size(header),
                "positions": F.transform(
                    required, lambda name: F.array_position(header, name)
                ),
                "outcome": first_match(rejection_rules, "accepted"),
            }
        )
    )


def _get_field(index: int) -> Column:
    return F.expr(f"get(fields, int(positions[{index}]) - 1)")


def _validate_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty line of an accepted file, and one per rejected file.

    Each row has its `raw_text`, parsed fields, validation result (`verdict`) and file metadata.
    """
    lines = _validate_files(files).selectExpr(
        "file_id",
        "outcome",
        "nullif(array_join(missing, ','), '') AS missing_columns",
        "greatest(array_size(filled) - 1, 0L) AS data_lines",
        "header_no",
        "width",
        "positions",
        "posexplode(if(outcome = 'accepted', lines, array(csv_text))) AS (place, raw_text)",
    )
    is_file_accepted = F.expr("outcome = 'accepted'")
    parsed_columns = {
        name: _COLUMN_PARSERS.get(name, missing_to_null)(_get_field(index))
        for index, name in enumerate(_HEADERS)
    }
    line_status = first_match(
        {
            "header": F.expr("line_no = header_no"),
            "ragged": F.expr("size(fields) != width"),
            "bad_key": F.isnull("attendance_id") | F.isnull(EMPLOYEE_KEY),
        },
        "accepted",
    )
    return (
        lines.where("outcome != 'accepted' OR raw_text != ''")
        .repartition("file_id", F.expr(f"place div {_LINES_PER_CHUNK}"))
        .withColumn("line_no", F.when(is_file_accepted, F.expr("place + 1L")))
        .withColumn("fields", F.when(is_file_accepted, split_fields(F.col("raw_text"))))
        .withColumns(parsed_columns)
        .withColumn(
            "verdict", F.when(is_file_accepted, line_status).otherwise(F.col("outcome"))
        )
    )


def audit_uploads(files: DataFrame) -> DataFrame:
    """Report each file's outcome, missing columns, line counts and any file that it duplicates."""
    counts = (
        _validate_lines(files)
        .groupBy("file_id", "outcome", "missing_columns", "data_lines")
        .agg(
            F.expr("count_if(verdict = 'ragged') AS ragged_lines"),
            F.expr("count_if(verdict = 'bad_key') AS bad_key_lines"),
            F.expr("count_if(verdict = 'accepted') AS accepted_lines"),
        )
    )
    digests = files.select("file_id", F.sha2("csv_text", 256).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("file_id").alias("copy_of"))
    duplicates = (
        left_enrich(digests, originals, "digest")
        .where("copy_of < file_id")
        .drop("digest")
    )
    audit = counts.join(duplicates, "file_id", "left")
    return audit.withColumn("copy_of", F.expr("if(outcome = 'empty', NULL, copy_of)"))


class UploadStore:
    """Storage for ingested uploads: accepted records, a quarantine and accepted files' headers.

    All three are partitions of one table, written in a single pass and published in a single
    commit, so each file is loaded atomically.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._table = Table(
            spark, f"{out_dir}/attendance_uploads", partition_by="section"
        )

    def ingest(self, files: DataFrame) -> None:
        """Load `files`, skipping any whose `file_id` has already been ingested."""
        if self._table.exists():
            files = exclude_flagged(
                files, self._table.read(["header", "quarantine"]), "file_id"
            )
        rows = _validate_lines(files).selectExpr(
            "if(verdict IN ('accepted', 'header'), verdict, 'quarantine') AS section",
            "file_id",
            "line_no",
            *_HEADERS,
            "if(verdict = 'accepted', NULL, raw_text) AS raw_text",
            "verdict AS reason",
        )
        self._table.append(rows, _SECTIONS)

    def accepted(self) -> DataFrame:
        """Return the parsed records with their source file and line number."""
        return self._table.read(["accepted"]).select("file_id", "line_no", *_HEADERS)

    def quarantined(self) -> DataFrame:
        """Return rejected lines and files with raw text and reason. Files have a null `line_no`."""
        return self._table.read(["quarantine"]).select(
            "file_id", "line_no", "raw_text", "reason"
        )
