"""Incremental merge of overlapping payroll exports that have no row ids.

A payslip is keyed by all its columns plus its occurrence number among identical rows. The table
therefore stores each record as many times as its highest count in any single export, regardless
of import order or file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.functions.numbers import strict_sum
from crewbook.operators.aggregates import sums
from crewbook.operators.columns import require_columns
from crewbook.operators.copies import number_duplicates
from crewbook.operators.joins import flag_known_keys
from crewbook.plans.pay.payslips import TOTALS, validate_payslips
from crewbook.plans.pay.publish import month_partition
from crewbook.plans.pay.summary import average_salary, pay_cents
from crewbook.scratch import staged
from crewbook.sources.csv_files import cast_columns
from crewbook.sources.csv_records import read_records
from crewbook.sources.schemas import EMPLOYEE_KEY
from crewbook.sources.store import Table

COPY, IMPORT = "copy_no", "import_no"


class PayrollImportStore:
    """A `payslips` table partitioned by month, with running totals per employee.

    An import reads only the partitions for the months in its export and appends only new rows.
    Totals are updated after the payslips, so if a run is interrupted, the next one backfills them.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.payslips = Table(spark, f"{out_dir}/payslips", month_partition())
        self._totals = Table(spark, f"{out_dir}/payslip_totals")

    def merge(self, csv_path: str) -> None:
        """Append the payslips from an export that are not already stored.

        Nothing is written if the export is malformed or lacks a required column. Its columns must
        also match those of earlier exports, or existing payslips would be treated as new.
        """
        records = read_records(self.payslips.spark, csv_path)
        export = cast_columns(records, "salary")
        require_columns(export, ["pay_month"], csv_path)
        if self.payslips.exists():
            schema_df = self.payslips.read([]).drop(COPY, IMPORT)
            require_columns(export, schema_df.columns, csv_path)
            require_columns(schema_df, export.columns, self.payslips.path)
        records.refuse_misfits()

        with staged(export) as staged_export:
            partitions = self.payslips.partitions_of(staged_export)
            existing = (
                self.payslips.read(partitions) if self.payslips.exists() else None
            )
            batch_id = (self.payslips.last_batch() or 0) + 1
            new_rows = number_duplicates(staged_export, COPY, existing).withColumn(
                IMPORT, F.lit(batch_id)
            )
            self.payslips.append(new_rows, partitions, batch=batch_id)
        self._totals.append(self._untotalled(), batch=batch_id)
        self._totals.compact(_aggregate_totals)
        self.payslips.compact()

    def averages(self, employees: DataFrame) -> DataFrame:
        """Count payslips per employee key, including null, with average pay for known employees."""
        totals = flag_known_keys(
            _aggregate_totals(self._totals.read()), employees, EMPLOYEE_KEY, "is_known"
        )
        average = average_salary(
            F.when(F.col("is_known"), F.col("cents")), F.col("pay_rows")
        )
        return totals.select(EMPLOYEE_KEY, "stored_rows", "distinct_rows", average)

    def _untotalled(self) -> DataFrame:
        new_rows = self.payslips.read().where(
            F.col(IMPORT) > (self._totals.last_batch() or 0)
        )
        is_valid = F.isnull("problem")
        increments = validate_payslips(
            new_rows.select(EMPLOYEE_KEY, COPY, *TOTALS)
        ).select(
            EMPLOYEE_KEY,
            F.lit(1).alias("stored_rows"),
            (F.col(COPY) == 1).cast("int").alias("distinct_rows"),
            is_valid.cast("int").alias("pay_rows"),
            F.when(is_valid, pay_cents()).otherwise(0).alias("cents"),
        )
        return _aggregate_totals(increments)


def _aggregate_totals(terms: DataFrame) -> DataFrame:
    total_cents = strict_sum(F.col("cents").cast("decimal(38, 0)")).alias("cents")
    return terms.groupBy(EMPLOYEE_KEY).agg(
        *sums("stored_rows", "distinct_rows", "pay_rows"), total_cents
    )
