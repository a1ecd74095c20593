"""Standardise timestamps, codes and contact details across source systems."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

from tallyhouse.functions.columns import first_match, alias_columns
from tallyhouse.functions.contacts import standard_email, normalise_phone
from tallyhouse.functions.text import is_blank, normalise_code
from tallyhouse.functions.times import parse_time_text, phase_name
from tallyhouse.policy import SOURCE_TIME_FORMATS, Phase, TimeFormat


def standardise_timestamps(
    df: DataFrame,
    input_column: str,
    output_column: str,
    formats: Sequence[TimeFormat] = SOURCE_TIME_FORMATS,
    status_column: str = "parse_status",
) -> DataFrame:
    """Parse a string column into timestamps, with a parse status of OK, MISSING or UNREADABLE."""
    status_cases = [
        (col(output_column).isNotNull(), "OK"),
        (is_blank(input_column), "MISSING"),
    ]
    parsed = df.withColumn(output_column, parse_time_text(input_column, formats))
    return parsed.withColumn(status_column, first_match(status_cases, "UNREADABLE"))


def with_code_attributes(
    df: DataFrame,
    column: str,
    codes: DataFrame,
    code_set: str | Column,
    **attributes: str,
) -> DataFrame:
    """Look up ``column`` in the code table and add a column for each ``new_name=attribute``.

    ``codes`` has one row per ``code_set`` and ``code``. The ``code_set`` argument is a literal name
    or an expression over ``df``. Unmatched codes get nulls.
    """
    entries = codes.select(
        *alias_columns(_code_set="code_set", _code="code", **attributes)
    )
    join_condition = (lit(code_set) == col("_code_set")) & (col(column) == col("_code"))
    return df.join(entries, join_condition, "left").drop("_code_set", "_code")


def normalise_codes(
    df: DataFrame, column: str, codes: DataFrame, code_set: str | Column
) -> DataFrame:
    """Map source system codes to canonical codes, ignoring case and surrounding spaces.

    Unmapped codes are kept, trimmed and upper-cased, with ``<column>_is_mapped`` set to false.
    """
    normalised = df.withColumn(column, normalise_code(column))
    mapped = with_code_attributes(
        normalised, column, codes, code_set, _canonical="canonical_code"
    )
    return mapped.withColumns(
        {
            column: coalesce("_canonical", column),
            f"{column}_is_mapped": col("_canonical").isNotNull(),
        }
    ).drop("_canonical")


def normalise_contacts(
    df: DataFrame, email: str, phone: str, country_code: str
) -> DataFrame:
    """Normalise email and phone. Invalid values are nulled and flagged in ``<column>_rejected``."""
    normalised = {
        email: standard_email(email),
        phone: normalise_phone(phone, country_code),
    }
    rejected_flags = {
        f"{name}_rejected": ~is_blank(name) & value.isNull()
        for name, value in normalised.items()
    }
    return df.withColumns({**normalised, **rejected_flags})


def filter_to_phases(
    df: DataFrame,
    date_column: str,
    phases: Sequence[Phase],
    output_column: str = "campaign_phase",
) -> DataFrame:
    """Keep the rows whose date falls within one of ``phases``, and add the phase name.

    Explodes zero or one phase name instead of filtering directly, to prevent predicate pushdown.
    Spark would push a filter down to where the date is parsed and re-parse it for every comparison.
    """
    return df.withColumn(
        output_column, explode(array(phase_name(date_column, phases)))
    ).dropna(subset=output_column)
