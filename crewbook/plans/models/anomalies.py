"""Anomaly detection for reconciled payslips, using employee and peer pay baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.aggregates import expand_grains
from crewbook.operators.joins import join_lookup, left_enrich
from crewbook.operators.quantiles import QUARTILES, exact_quantiles
from crewbook.plans.employees.organisation import employee_groups
from crewbook.plans.pay.payslips import GAP_TOLERANCE, filter_reconciled_payslips
from crewbook.scratch import save_step
from crewbook.sources.schemas import EMPLOYEE_KEY

# Minimum number of payslips required for a baseline.
MIN_PAYSLIPS = 4
# Scores at or above this threshold are flagged for audit.
AUDIT_SCORE_THRESHOLD = 3.5

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the spread, so that a small change to constant pay does not get an extreme score.
_MIN_RELATIVE_SPREAD = 0.05

_BASELINE_GROUP_KEYS = {"own": [EMPLOYEE_KEY], "peer": ["designation_id"]}


def payslip_anomaly_scores(salary: DataFrame, employees: DataFrame) -> DataFrame:
    """Score each reconciled payslip against the baselines for its employee and their designation.

    `own_score` and `peer_score` are signed robust z-scores based on the median and interquartile
    range. `anomaly_score` is the harmonic mean of their absolute values, so it is high only if both
    are: consistently high pay scores low, as does a rise to the peer level. With only one baseline
    it is the absolute value of that score, and with none it is 0.

    Payslips with a missing total or a net pay left at 0 cannot be verified, so they are excluded
    from both scoring and the baselines.
    """
    reconciled = filter_reconciled_payslips(salary).where(
        f"gap < {GAP_TOLERANCE} AND NOT repaired"
    )
    payslips = join_lookup(reconciled, employee_groups(employees), EMPLOYEE_KEY).select(
        "pay_id", EMPLOYEE_KEY, "designation_id", "pay_month", "pay"
    )
    keys = ["grain", EMPLOYEE_KEY, "designation_id"]
    baselines = exact_quantiles(
        expand_grains(payslips, _BASELINE_GROUP_KEYS), "pay", QUARTILES, keys
    )
    baselines = save_step(baselines.where(f"value_count >= {MIN_PAYSLIPS}"))
    spread_sql = (
        f"greatest((q3 - q1) / {_NORMAL_IQR}, abs(median) * {_MIN_RELATIVE_SPREAD}, 1)"
    )
    for grain, join_keys in _BASELINE_GROUP_KEYS.items():
        baseline = baselines.where(f"grain = '{grain}'").selectExpr(
            *join_keys, f"median AS {grain}_median", f"{spread_sql} AS spread"
        )
        z_score = F.expr(f"(pay - {grain}_median) / spread")
        enriched = left_enrich(payslips, baseline, join_keys)
        payslips = enriched.withColumn(f"{grain}_score", z_score).drop("spread")
    own_abs = F.abs("own_score")
    peer_abs = F.abs("peer_score")
    score = F.coalesce(
        F.try_divide(own_abs * peer_abs * 2, own_abs + peer_abs),
        own_abs,
        peer_abs,
        F.lit(0.0),
    )
    return payslips.withColumns(
        {"anomaly_score": score, "needs_audit": score >= AUDIT_SCORE_THRESHOLD}
    )
