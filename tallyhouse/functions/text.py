"""Column expressions for cleaning and comparing free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    sort_array,
    trim,
    try_divide,
    upper,
)

from tallyhouse.functions.columns import ColumnOrName


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def null_to_unknown(label: ColumnOrName) -> Column:
    """Replace a null label with UNKNOWN for reporting."""
    return coalesce(label, lit("UNKNOWN"))


def normalise_code(code: ColumnOrName) -> Column:
    """Trim and uppercase a code or reference for comparison."""
    return upper(trim(code))


def tokens(text: ColumnOrName) -> Column:
    """Return the sorted, distinct, lowercase alphanumeric tokens, or an empty array for null."""
    matches = regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    return sort_array(array_distinct(matches))


def edit_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Levenshtein similarity, ``1 - distance / max_length``, measured in code points."""
    max_length = greatest(length(left), length(right))
    return 1 - try_divide(levenshtein(left, right), max_length)
