"""Normalise email addresses and phone numbers for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from tallyhouse.functions.columns import ColumnOrName


def standard_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email, returning null unless it is ``text@text`` without spaces."""
    address = lower(trim(email))
    return when(address.rlike(r"\A[^@ ]+@[^@ ]+\z"), address)


def normalise_phone(
    phone: ColumnOrName, country_code: str, national_digits: int = 10
) -> Column:
    """Format a phone number as E.164, or return null if it does not match the country's format.

    Punctuation and leading zeros (trunk or international prefixes) are ignored.
    """
    digits = regexp_replace(phone, r"\A[^1-9]+|[^0-9]", "")
    national_number = regexp_extract(
        digits, rf"\A(?:{country_code})?(\d{{{national_digits}}})\z", 1
    )
    return concat(lit(f"+{country_code}"), nullif(national_number, lit("")))
