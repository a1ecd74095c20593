"""Remove boilerplate, defined as lines that appear on many distinct sites.

Raw line frequency is a weak signal, since one site can repeat its own text any number of times.
Instead, a HyperLogLog sketch estimates the distinct site count per line hash. Sketches merge before
the shuffle, so even a line on every page costs one small row per task. Only lines whose estimate is
too close to the threshold are counted exactly. This module uses only built-in Spark expressions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.llm.frames import row_key, unique_column_name
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise

MIN_SITES = 10
SKETCH_BITS = 12

_MARGIN_STANDARD_ERRORS = 6
_LINE_PADDING = " \t\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    count_col: str = "lines_removed",
) -> DataFrame:
    """Remove lines found on ``min_sites`` or more sites, and count the removals in ``count_col``.

    Texts are split on line feeds, and lines are compared by a 64-bit hash after trimming spaces,
    tabs and carriage returns. Blank lines are kept. Remaining lines are unchanged and in order.

    Every row is kept, including duplicates and rows with a null id. A text that is all
    boilerplate becomes empty, and a null text stays null. A null site does not count towards a
    line's site count, but its documents are still cleaned. An empty input returns no rows.
    """
    lines = materialise(_explode_lines(docs, id_col, text_col, site_col))
    boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits)

    key_col = unique_column_name(docs, "row_key")
    positions_col = unique_column_name(docs, "cuts")
    removals = (
        lookup(lines, boilerplate, "line_hash", "left_semi")
        .groupBy(col("row_key").alias(key_col))
        .agg(collect_set("position").alias(positions_col))
    )
    joined = lookup(
        docs.withColumn(key_col, row_key(id_col, text_col)), removals, key_col
    )
    text = col(text_col)
    cleaned = when(col(positions_col).isNull(), text).otherwise(
        _remove_lines(text, col(positions_col))
    )
    output_columns = {
        text_col: cleaned,
        count_col: null_to_zero(array_size(positions_col)),
    }
    return joined.withColumns(output_columns).drop(key_col, positions_col)


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line_hash`` that occurs with at least ``min_sites`` distinct ``site`` values.

    Each sketch has ``2 ** sketch_bits`` registers. Estimates within six standard errors of the
    threshold are verified with an exact count.
    """
    error_factor = math.exp(_MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    lines_with_site = lines.filter(col("site").isNotNull())
    approx_counts = lines_with_site.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = materialise(
        approx_counts.filter(col("sites") >= math.floor(min_sites / error_factor))
    )

    is_certain = col("sites") > math.ceil(min_sites * error_factor)
    exact_counts = (
        lookup(
            lines_with_site,
            candidates.filter(~is_certain).select("line_hash"),
            "line_hash",
            "left_semi",
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"))
    )
    confirmed = exact_counts.filter(col("sites") >= min_sites)
    return materialise(
        candidates.filter(is_certain).unionByName(confirmed).select("line_hash")
    )


def _explode_lines(
    docs: DataFrame, id_col: str, text_col: str, site_col: str
) -> DataFrame:
    """Return one ``(row_key, site, position, line_hash)`` row per non-blank line."""
    keyed = docs.select(
        *alias_columns(row_key=row_key(id_col, text_col), site=site_col, text=text_col)
    )
    lines = keyed.select(
        "row_key", "site", posexplode(split("text", "\n")).alias("position", "line")
    )
    content = btrim("line", lit(_LINE_PADDING))
    return lines.filter(content != "").select(
        "row_key", "site", "position", xxhash64(content).alias("line_hash")
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining_positions, lambda i: lines[i]), "\n")

    # Bind the split to a lambda variable: Spark could inline a column and re-split for every line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
