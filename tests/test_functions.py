import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, timestamp_micros

from tallyhouse.functions.contacts import standard_email, normalise_phone
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.numbers import assign_band, rounded_mean, clamped_ratio
from tallyhouse.functions.text import tokens
from tallyhouse.functions.times import (
    add_hours,
    parse_time_text,
    seconds_between,
    utc_date,
)
from tallyhouse.operators.frames import create_literal_df
from tests.support import parse_utc, collect_by_key, rows


def apply_to_values(spark, column_fn, values, data_type="string") -> dict:
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return collect_by_key(
        df.withColumn("result", column_fn("value")), "value", "result"
    )


def test_parses_all_supported_timestamp_formats(spark):
    expected = {
        "1723212307": parse_utc("2024-08-09 14:05:07"),
        "999999999": parse_utc("2001-09-09 01:46:39"),
        "2024-08-09T14:05:07Z": parse_utc("2024-08-09 14:05:07"),
        " 2024-08-09t14:05:07z ": parse_utc("2024-08-09 14:05:07"),
        "2024-08-09T14:05:07+05:30": parse_utc("2024-08-09 08:35:07"),
        "2024-08-09T23:05:07-08:00": parse_utc("2024-08-10 07:05:07"),
        "2024-08-09 14:05:07": parse_utc("2024-08-09 08:35:07"),
        "2024-03-10 02:30:00": parse_utc("2024-03-09 21:00:00"),
        "2024.01.01 05:29": parse_utc("2023-12-31 23:59:00"),
        "09/08/2024 14:05": parse_utc("2024-08-09 08:35:00"),
        "9/8/2024 14:05": parse_utc("2024-08-09 08:35:00"),
        "29-FEB-2024": parse_utc("2024-02-29 00:00:00"),
        "09-aug-2024": parse_utc("2024-08-09 00:00:00"),
    }
    assert apply_to_values(spark, parse_time_text, expected) == expected


def test_unsupported_formats_and_invalid_dates_parse_to_null(spark):
    inputs = [
        *(None, "", "n/a", "12345678", "17232123070", "1723212307\n", "\t1723212307"),
        *(
            "0000-00-00 00:00:00",
            "2024-13-05 08:00:00",
            "31/02/2024 10:00",
            "29-Feb-2023",
        ),
        *(
            "2024-08-09 24:00:00",
            "2024-08-09 14:05:60",
            "2024-08-09T14:05:07",
            "2024-08-09",
        ),
        *("9-Aug-2024", "09-Foo-2024", "09/08/24 14:05", "2024-08-09T14:05:07+25:00"),
    ]
    assert apply_to_values(spark, parse_time_text, inputs) == dict.fromkeys(inputs)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1974, 1, 1), datetime(2200, 1, 1)),
        min_size=20,
        max_size=40,
    )
)
def test_local_timestamps_round_trip(spark, timestamps):
    expected = {}
    for utc_ts in (ts.replace(second=0, microsecond=0) for ts in timestamps):
        local_ts = utc_ts + timedelta(hours=5, minutes=30)
        for pattern in ("%Y-%m-%d %H:%M:%S", "%Y.%m.%d %H:%M", "%d/%m/%Y %H:%M"):
            expected[local_ts.strftime(pattern)] = utc_ts
    assert apply_to_values(spark, parse_time_text, expected) == expected


def test_utc_date_and_add_hours_ignore_session_time_zone(spark):
    inputs = ["2024-03-10T00:00:00Z", "1969-12-31T23:59:59Z"]
    dates = apply_to_values(spark, lambda text: utc_date(parse_time_text(text)), inputs)
    assert [dates[text] for text in inputs] == [date(2024, 3, 10), date(1969, 12, 31)]
    shifted = apply_to_values(
        spark, lambda text: add_hours(parse_time_text(text), 36), inputs
    )
    assert shifted[inputs[0]] == parse_utc("2024-03-11 12:00:00")


def test_seconds_between_truncates_towards_zero(spark):
    def to_epoch_seconds(micros):
        return seconds_between(timestamp_micros(lit(0)), timestamp_micros(micros))

    expected = {1_999_999: 1, -1_999_999: -1, 0: 0}
    assert apply_to_values(spark, to_epoch_seconds, expected, "bigint") == expected


def test_emails_and_phones_are_normalised_idempotently(spark):
    # These email addresses and phone numbers are synthetic.
    emails = {
        " Zoë@Post.Example ": "zoë@post.example",
        "zoë@post.example": "zoë@post.example",
    }
    emails |= dict.fromkeys([None, "", "@", "a@", "@b", "a@b@c", "a b@c", "none"])
    assert apply_to_values(spark, standard_email, emails) == emails

    phone_variants = [
        "20314-70106",
        "(0)2031470106",
        "00999 (20314) 70106",
        "+9992031470106",
    ]
    phones = dict.fromkeys(phone_variants, "+9992031470106") | {
        "9990000001": "+9999990000001"
    }
    phones |= dict.fromkeys([None, "", "0000000000", "203147010", "+9982031470106"])
    assert (
        apply_to_values(spark, lambda phone: normalise_phone(phone, "999"), phones)
        == phones
    )


def test_tokens_ignore_case_order_duplicates_and_symbols(spark):
    expected = {
        "Red★CRÈME red_K9": ["crème", "k9", "red"],
        "木椅 🔥": ["木椅"],
        "--": [],
        None: [],
    }
    assert apply_to_values(spark, tokens, expected) == expected


def test_surrogate_key_uses_sha256_and_avoids_delimiter_collisions(spark):
    digest = hashlib.sha256(b"2024-08-09").hexdigest()
    expected = {date(2024, 8, 9): digest, None: None}
    assert apply_to_values(spark, surrogate_key, expected, "date") == expected

    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a|b", "c"),
        ("a", "b|c"),
        ("a\\", "b|c"),
        ("a", None),
    ]
    keys = rows(
        create_literal_df(spark, pairs, "a string, b string").select(
            surrogate_key("a", "b")
        )
    )
    assert len(set(keys)) == len(pairs)
    assert keys[-1] == (None,)


def test_clamped_ratio_and_assign_band_handle_boundary_values(spark):
    ratios = {4: 0.5, 1: 1.0, -1: 0.0, 0: 0.0, None: 0.0}
    assert (
        apply_to_values(
            spark, lambda denominator: clamped_ratio(lit(2), denominator), ratios, "int"
        )
        == ratios
    )
    thresholds = [("HIGH", 0.65), ("MEDIUM", 0.40)]
    bands = {0.65: "HIGH", 0.40: "MEDIUM", 0.39: "LOW", None: "LOW"}
    assert (
        apply_to_values(
            spark, lambda score: assign_band(score, thresholds, "LOW"), bands, "double"
        )
        == bands
    )


def test_rounded_mean_rounds_half_away_from_zero(spark):
    df = create_literal_df(
        spark, [(1, 1005), (2, -1005), (3, None)], "key int, value bigint"
    )
    means_df = df.groupBy("key").agg(rounded_mean("value", per=1000))
    assert rows(means_df) == [(1, Decimal("1.01")), (2, Decimal("-1.01")), (3, None)]
