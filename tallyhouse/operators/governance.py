"""Flag and resolve anomalies without dropping rows.

Flagging records which rules a row violates. Resolving applies their corrections and updates the
audit columns, preserving the flag, the reason codes and the original values. Both steps are
idempotent single projections that take all of a table's rules at once.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, find_in_set, lit, nullif, when

from tallyhouse.functions.columns import first_match, is_true

REASON_COLUMN = "anomaly_reason_code"
# The subset of a row's reason codes that remain unresolved and need manual review.
OPEN_REASON_COLUMN = "open_reason_code"
CERTAINTY_COLUMN = "metric_certainty_level"
CLASSIFICATION_COLUMN = "b_classification"

CONFIRMED = "CONFIRMED"
INFERRED = "INFERRED"
ESTIMATED = "ESTIMATED"
UNRELIABLE = "UNRELIABLE"


@dataclass(frozen=True)
class Rule:
    """A rule for detecting and resolving one type of anomaly in a table.

    Attributes:
        reason: The reason code assigned to matching rows.
        matches: The condition that identifies rows violating the rule.
        method: The resolution method recorded in the audit trail.
        corrects: Corrected values by column. Originals are preserved in ``<column>_original``.
        marks: New values for metadata columns, such as the certainty level.
        settles: The condition under which the anomaly is closed without manual review.

    All expressions are evaluated against the row before any correction is applied.
    """

    reason: str
    matches: Column
    method: str | Column
    corrects: Mapping[str, Any] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)
    settles: Column | None = None


def certainty_literal(level: str) -> Column:
    """Return a certainty column with the same level for every row."""
    return lit(level).alias(CERTAINTY_COLUMN)


def original_column_name(column: str) -> str:
    """Return the name of the column that stores a corrected column's original value."""
    return f"{column}_original"


def has_reason(reason: str | Column, reason_column: str = REASON_COLUMN) -> Column:
    """Check whether a row's reason codes include an exact match for ``reason``."""
    return is_true(find_in_set(lit(reason), col(reason_column)) > 0)


def flag_anomalies(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the governance columns, with the reason code of every rule that a row violates."""
    if REASON_COLUMN in df.columns:
        return _merge_anomaly_flags(df, rules)
    reason_codes = _concat_with_commas(
        when(rule.matches, rule.reason) for rule in rules
    )
    defaults = {
        OPEN_REASON_COLUMN: col(REASON_COLUMN),
        "resolution_method": lit(None).cast("string"),
        CLASSIFICATION_COLUMN: lit(None).cast("string"),
        CERTAINTY_COLUMN: lit(CONFIRMED),
    }
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return _with_quality_status(
        df.withColumn(REASON_COLUMN, reason_codes).withColumns(missing)
    )


def resolve_anomalies(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply each rule to the rows with its reason code. The first rule to set a column wins."""
    column_cases: dict[str, list[tuple[Column, Any]]] = {}
    method_cases: dict[str, list[tuple[Column, Any]]] = {}
    open_reasons = []
    for rule in rules:
        is_flagged = has_reason(rule.reason)
        for column, value in {**rule.corrects, **rule.marks}.items():
            column_cases.setdefault(column, []).append((is_flagged, value))
        # A method shared by several rules is recorded only once.
        method_key = rule.method if isinstance(rule.method, str) else rule.reason
        method_cases.setdefault(method_key, []).append((is_flagged, rule.method))
        if rule.settles is not None:
            open_reasons.append(when(is_flagged & ~rule.settles, rule.reason))

    resolved = _preserve_or_restore_originals(flagged, rules).withColumns(
        {
            **{
                column: first_match(cases, col(column))
                for column, cases in column_cases.items()
            },
            "resolution_method": _concat_with_commas(
                map(first_match, method_cases.values())
            ),
            OPEN_REASON_COLUMN: _concat_with_commas(open_reasons),
        }
    )
    return _with_quality_status(resolved)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Flag and resolve anomalies in one step."""
    return resolve_anomalies(flag_anomalies(df, rules), rules)


def _preserve_or_restore_originals(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Back up the original values on the first run and restore them on later runs."""
    copies = {}
    for column in dict.fromkeys(column for rule in rules for column in rule.corrects):
        if original_column_name(column) in df.columns:
            copies[column] = col(original_column_name(column))
        else:
            copies[original_column_name(column)] = col(column)
    return df.withColumns(copies) if copies else df


def _merge_anomaly_flags(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add new reason codes as open. Keep existing ones, since corrected rows no longer match."""
    reasons, open_reasons = [], []
    for rule in rules:
        was_flagged = has_reason(rule.reason)
        was_open = has_reason(rule.reason, OPEN_REASON_COLUMN)
        reasons.append(when(was_flagged | rule.matches, rule.reason))
        open_reasons.append(when(was_open | (rule.matches & ~was_flagged), rule.reason))
    codes = {
        REASON_COLUMN: _concat_with_commas(reasons),
        OPEN_REASON_COLUMN: _concat_with_commas(open_reasons),
    }
    return _with_quality_status(flagged.withColumns(codes))


def _concat_with_commas(parts: Iterable[Column]) -> Column:
    return nullif(concat_ws(",", *parts), lit(""))


def _with_quality_status(df: DataFrame) -> DataFrame:
    reasons = col(REASON_COLUMN)
    open_reasons = col(OPEN_REASON_COLUMN)
    status_cases = [
        (open_reasons.isNotNull(), "FLAGGED"),
        (reasons.isNotNull(), "RESOLVED"),
    ]
    return df.withColumns(
        {
            "anomaly_flag": reasons.isNotNull(),
            "resolution_applied": ~open_reasons.eqNullSafe(reasons),
            "data_quality_status": first_match(status_cases, "CLEAN"),
        }
    )
