"""Helpers for building small test corpora. All texts, labels and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "a b",
    "It's  two   spaces, we've\tsaid;\r\nthey'll  \n  see  ",
    "Straße ÉTÉ naïve 東京 タワー Привет 🙂🙂 e\N{COMBINING ACUTE ACCENT}",
    "wide\N{NO-BREAK SPACE} \N{EM SPACE}  spaces\N{IDEOGRAPHIC SPACE}\n\x85 \x1c x\x00 y\x0b\x0c z",
    "1234567890 3.14159 ... !!! <|endoftext|> 'S 'll'd",
    "a" * 5001,
    "ab" * 1500 + " " * 700 + "=" * 900,
]

# Names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = [
    *"id group rank score count position tokens value_0 fingerprint bytes vector a.b".split(),
    *"_row_key _ROW_KEY_ _reference__row_key _cuts _lines_removed _coded".split(),
    *"_slot _found _bucket _serial _position _slice _verdict".split(),
]


def documents(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` records."""
    with_defaults = [
        (*record, *("en", "site")[len(record) - 2 :]) for record in records
    ]
    with_lengths = [
        (*record, None if record[1] is None else len(record[1]))
        for record in with_defaults
    ]
    return create_literal_df(spark, with_lengths, DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def assert_clashing_columns_intact(df: DataFrame) -> None:
    """Assert that the columns added by :func:`with_clashing_columns` are present and unchanged."""
    table = df.toArrow()
    assert all(set(table[name].to_pylist()) == {name} for name in CLASHING_NAMES)


def generate_text(
    seed: int,
    num_words: int = 80,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "ru", "so"),
) -> str:
    """Generate text from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def sql_rows(sql: str, **tables: DataFrame) -> list[tuple]:
    """Run a DuckDB query over the given DataFrames and return tuples sorted like ``rows``."""
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        result = pa.table(conn.sql(f"SELECT * FROM ({sql}) ORDER BY ALL NULLS LAST"))
    return [tuple(row.values()) for row in result.to_pylist()]
