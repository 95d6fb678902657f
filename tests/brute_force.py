"""Pure Python reference implementations of logic that is hard to express in SQL."""

from __future__ import annotations

import csv
import math
import re
from datetime import date
from fractions import Fraction

from crewbook.functions.text import MISSING_TOKENS
from crewbook.sources.schemas import EXPORT_HEADERS


def nearest_donors(
    receiver: tuple, donors: list[tuple[int, tuple]], target_idx: int, k: int
) -> list:
    """Return (squared distance, key, value) for the k nearest donors, given as (key, features)."""
    candidates = []
    for key, donor in donors:
        squared_diffs = [
            (a - b) ** 2
            for a, b in zip(receiver, donor)
            if a is not None and b is not None
        ]
        if squared_diffs and donor[target_idx] is not None:
            candidates.append(
                (
                    Fraction(len(receiver) * sum(squared_diffs)) / len(squared_diffs),
                    key,
                    donor[target_idx],
                )
            )
    return sorted(candidates)[:k]


def impute_value(
    receiver: tuple, donors: list[tuple[int, tuple]], target_idx: int, k: int
):
    """Return the receiver's value, or if null the KNN mean, falling back to the global mean."""
    if receiver[target_idx] is not None:
        return float(receiver[target_idx])
    values = [value for _, _, value in nearest_donors(receiver, donors, target_idx, k)]
    values = values or [
        donor[target_idx] for _, donor in donors if donor[target_idx] is not None
    ]
    return sum(values) / len(values) if values else None


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def number(text: str | None) -> float | None:
    """Parse a finite decimal number, allowing surrounding spaces. Return None if invalid."""
    if re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def iso_date(text: str | None) -> date | None:
    """Parse a yyyy-MM-dd date. Return None if invalid."""
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def _parse_integer(text: str) -> int | None:
    is_int64 = re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def read_sheet(text: str | None) -> tuple[str, list[str], list[tuple]]:
    """Parse and validate an uploaded attendance CSV.

    Return the file status, missing columns and (line number, text, status, record) per data line.
    """
    expected_headers = EXPORT_HEADERS["attendance"]
    numbered_lines = enumerate(
        re.split("\r?\n", (text or "").removeprefix("\ufeff")), start=1
    )
    lines = [
        (line_no, line, next(csv.reader([line])))
        for line_no, line in numbered_lines
        if line
    ]
    if not lines:
        return "empty", [], []
    header = lines[0][2]
    missing_cols = sorted(set(expected_headers.values()) - set(header))
    if any(header.count(column) != 1 for column in expected_headers.values()):
        return (
            "bad_header",
            missing_cols,
            [(n, line, None, None) for n, line, _ in lines[1:]],
        )

    parsers = {
        "id": _parse_integer,
        "Employee_No": _parse_integer,
        "date": iso_date,
        "out_date": iso_date,
    }
    parsers["Hourly_Time"] = number
    results = []
    for line_no, line, fields in lines[1:]:
        if len(fields) != len(header):
            results.append((line_no, line, "ragged", None))
            continue
        cells = dict(zip(header, fields))
        record = tuple(
            (
                None
                if cells[column] in MISSING_TOKENS
                else parsers.get(column, str)(cells[column])
            )
            for column in expected_headers.values()
        )
        results.append(
            (line_no, line, "bad_key" if None in record[:2] else "accepted", record)
        )
    return "accepted", missing_cols, results
