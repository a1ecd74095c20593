"""An exact Jaccard similarity self-join for short strings, such as names and addresses.

1. Identical token sets are deduplicated.
2. With tokens sorted by ascending frequency, two similar sets must share a token in their prefixes.
   The first such token is their blocking key (prefix filtering: Bayardo et al., WWW 2007).
3. Within a block, only the suffix after that token matters. Members with the same suffix and size
   form one *variant*, so many near-duplicates need only a few comparisons, regardless of set size.
4. A block with many variants factors out the tokens they all share and splits on the next shared
   token, as long as that at least halves its comparisons (based on Wang et al., SIGMOD 2012).
5. Blocks grow with the input, but nearly all their pairs are pruned by comparing 64-bit token
   bitmasks (based on Sandes et al., Information Systems 2020).
6. Every candidate pair is verified against the full token sets.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.components import link_to_min_member
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise

LARGE_BLOCK_SIZE = 128

# ``common`` counts the tokens all block members share. ``rest`` is the suffix, which may add more.
_VARIANT_COLUMNS = ("block", "common", "rest", "size")


def link_similar_sets(
    records: DataFrame,
    id_column: str,
    tokens_column: str,
    threshold: float,
    large_block_size: int = LARGE_BLOCK_SIZE,
) -> DataFrame:
    """Return ``(left_id, right_id, similarity)`` links between records with similar token sets.

    Every link has a Jaccard similarity of at least ``threshold``, which must exceed 0.5. Some pairs
    are omitted in dense clusters, but the links always include each record's best match (ties go to
    the smallest id) and produce the same connected components as the full set of similar pairs.
    ``tokens_column`` must hold sorted, distinct tokens without spaces. Empty sets never match.
    """
    min_jaccard = Fraction(str(threshold))
    if not Fraction(1, 2) < min_jaccard <= 1:
        raise ValueError(
            f"The threshold must be above 0.5 and at most 1, not {threshold}"
        )

    # Group the sets as strings, which Spark sorts and hashes much faster than arrays.
    members = records.filter(F.size(tokens_column) > 0).select(
        *alias_columns(id=id_column, text=array_join(tokens_column, " "))
    )
    duplicates = link_to_min_member(members, ["text"], "id", "right_id").select(
        col("id").alias("left_id"), "right_id", lit(1.0).alias("similarity")
    )
    distinct_sets = members.groupBy("text").agg(
        *alias_columns(id=F.min("id"), tokens=split("text", " "))
    )
    sets = materialise(_sort_tokens_by_frequency(distinct_sets, min_jaccard))

    candidates = _generate_candidate_pairs(
        _blocks(sets, large_block_size), min_jaccard, large_block_size
    )
    for side in ("left", "right"):
        candidates = lookup(
            candidates, _prefix_columns(sets, side), f"{side}_id", "inner"
        )
    overlap = F.size(array_intersect("left_shared", "right_shared"))
    similarity = overlap / (col("left_size") + col("right_size") - overlap)
    matches = candidates.filter(
        overlap >= _min_overlap("left_size", "right_size", min_jaccard)
    )
    return union_by_name(
        [
            duplicates,
            matches.select("left_id", "right_id", similarity.alias("similarity")),
        ]
    )


def _min_overlap(size: str, other_size: str, min_jaccard: Fraction) -> Column:
    """Return the number of tokens two sets of these sizes must share to reach ``min_jaccard``."""
    total_size = col(size).cast("long") + col(other_size)
    return ceil(
        total_size
        * min_jaccard.numerator
        / (min_jaccard.numerator + min_jaccard.denominator)
    )


def _sort_tokens_by_frequency(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return each set's ``size`` and its tokens ``shared`` with any other set, rarest first.

    ``spare`` is how many of those tokens a match may lack. Sets that cannot match are dropped.
    """
    exploded = sets.select(
        "id", F.size("tokens").alias("size"), explode("tokens").alias("token")
    )
    token_counts = exploded.groupBy("token").count().filter(col("count") > 1)
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    min_shared = ceil(
        col("size").cast("long") * min_jaccard.numerator / min_jaccard.denominator
    )
    return (
        lookup(exploded, token_counts, "token", "inner")
        .groupBy("id", "size")
        .agg(sorted_tokens.alias("shared"))
        .withColumn("spare", (F.size("shared") - min_shared).cast("int"))
        .filter(col("spare") >= 0)
    )


def _prefix_columns(df: DataFrame, prefix: str, *exclude: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"{prefix}_{name}" for name in df.columns)
    )


def _split_tokens(column: str) -> Column:
    return array_remove(split(column, " "), "")


def _token_mask(tokens_column: str) -> Column:
    """Hash tokens into a 64-bit mask. A bit missing from another mask implies an unshared token."""

    def add_token(mask: Column, token: Column) -> Column:
        bit_index = pmod(F.hash(token), lit(64))
        return mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )

    return aggregate(tokens_column, lit(0).cast("long"), add_token)


def _overlap_upper_bound(tokens_column: str, mask: str, other_mask: str) -> Column:
    return F.size(tokens_column) - bit_count(
        col(mask).bitwiseAND(bitwise_not(other_mask))
    )


def _blocks(sets: DataFrame, large_block_size: int) -> DataFrame:
    """Assign each set to every block that could contain a match, with its variant in that block."""
    root_block = alias_columns(block=lit(""), common=lit(0), tokens="shared")
    members = _split_blocks_by_next_token(
        sets.select("id", "size", "spare", *root_block)
    )
    finalised = []
    while True:
        is_large = col("variants") > large_block_size
        large_blocks = materialise(_variant_counts(members).filter(is_large))
        if large_blocks.isEmpty():
            return union_by_name([*finalised, members]).select("id", *_VARIANT_COLUMNS)
        to_split = lookup(members, large_blocks.select("block"), "block", "left_semi")
        sub_blocks = materialise(
            _split_blocks_by_next_token(_factor_out_common_tokens(to_split))
        )
        pair_count = F.pow("variants", 2)
        costs = (
            _variant_counts(sub_blocks)
            .groupBy("parent")
            .agg(F.sum(pair_count).alias("work"))
        )
        accepted_splits = materialise(
            large_blocks.join(costs.withColumnRenamed("parent", "block"), "block")
            .filter(2 * col("work") <= pair_count)
            .select("block")
        )
        finalised.append(lookup(members, accepted_splits, "block", "left_anti"))
        members = lookup(
            sub_blocks, accepted_splits.toDF("parent"), "parent", "left_semi"
        )


def _variant_counts(members: DataFrame) -> DataFrame:
    variant_hash = xxhash64("rest", "size")
    return members.groupBy("parent", "block").agg(
        count_distinct(variant_hash).alias("variants")
    )


def _factor_out_common_tokens(members: DataFrame) -> DataFrame:
    """Count tokens shared by a whole block towards ``common`` and list the others in ``tokens``."""
    tokenised = members.withColumn("tokens", _split_tokens("rest"))
    by_token = tokenised.select("block", explode("tokens").alias("token")).groupBy(
        "block", "token"
    )
    common_by_block = (
        by_token.count()
        .join(members.groupBy("block").count(), ["block", "count"])
        .groupBy("block")
        .agg(collect_list("token").alias("core"))
    )
    common_tokens = coalesce("core", array())
    return lookup(tokenised, common_by_block, "block").withColumns(
        {
            "tokens": array_except("tokens", common_tokens),
            "common": col("common") + F.size(common_tokens),
        }
    )


def _split_blocks_by_next_token(members: DataFrame) -> DataFrame:
    """Assign each member to one sub-block for every token that could be its next shared token.

    Skipped tokens are deducted from its ``spare`` budget. If the budget covers all remaining
    tokens, the member is also assigned to the sub-block for sets with no further overlap.
    """
    skipped = col("skipped")
    token = get("tokens", skipped)
    skip_counts = sequence(lit(0), least("spare", F.size("tokens")))
    return members.withColumn("skipped", explode(skip_counts)).select(
        "id",
        "size",
        *alias_columns(
            parent="block",
            block=concat_ws(" ", "block", coalesce(token, lit(""))),
            common=col("common") + token.isNotNull().cast("int"),
            rest=array_join(F.slice("tokens", skipped + 2, col("size")), " "),
            spare=col("spare") - skipped,
        ),
    )


def _generate_candidate_pairs(
    members: DataFrame, min_jaccard: Fraction, slice_size: int
) -> DataFrame:
    """Generate pairs that include each member's best match per block and preserve connectivity.

    Each variant is represented by its smallest id. Variants similar to their block's ``hub`` are
    connected through it, so another variant only needs a link to its best match among them.
    """

    def overlap_with(side: str) -> Column:
        return col("common") + F.size(array_intersect("tokens", f"{side}_tokens"))

    def is_similar_to(side: str) -> Column:
        return overlap_with(side) >= _min_overlap("size", f"{side}_size", min_jaccard)

    # Shuffle the tokens as strings, which are much smaller than the equivalent arrays.
    variants = materialise(
        members.groupBy(*_VARIANT_COLUMNS).agg(
            *alias_columns(id=F.min("id"), member_count=count("*"))
        )
    )
    hub = F.min(struct(*alias_columns(hub_size="size", hub_id="id", hub_rest="rest")))
    num_slices = ceil(count("*") / slice_size)
    blocks = variants.groupBy("block").agg(*alias_columns(hub=hub, slices=num_slices))
    variants = materialise(
        lookup(variants, blocks.select("block", "slices", "hub.*"), "block", "inner")
        .withColumns(
            {"tokens": _split_tokens("rest"), "hub_tokens": _split_tokens("hub_rest")}
        )
        .withColumn("hub_id", when(is_similar_to("hub"), col("hub_id")))
        .withColumn("mask", _token_mask("tokens"))
        .drop("tokens", "hub_size", "hub_rest", "hub_tokens")
    )

    def repartition_with_salt(salt: Column) -> DataFrame:
        salted = variants.withColumn("slice", salt).repartition("block", "slice")
        return salted.withColumn("tokens", _split_tokens("rest"))

    # Salt the self-join so that large blocks that could not be split are spread across tasks.
    left = repartition_with_salt(pmod(xxhash64("id"), "slices"))
    right = repartition_with_salt(explode(sequence(lit(0), col("slices") - 1)))
    max_overlap = col("common") + least(
        _overlap_upper_bound("tokens", "mask", "right_mask"),
        _overlap_upper_bound("right_tokens", "right_mask", "mask"),
    )
    passes_mask_filter = max_overlap >= _min_overlap("size", "right_size", min_jaccard)
    # Overlap divided by combined size ranks matches in the same order as Jaccard similarity.
    cost = -overlap_with("right") / (col("size") + col("right_size"))
    match_group = coalesce("right_hub_id", "right_id")
    nearest = (
        left.join(_prefix_columns(right, "right", "block", "slice"), ["block", "slice"])
        .filter(
            (col("id") != col("right_id")) & passes_mask_filter & is_similar_to("right")
        )
        .groupBy("block", col("id").alias("first_id"), match_group)
        .agg(F.min(struct(cost, "right_id")).alias("best"))
    )
    best_matches = nearest.groupBy("block", "first_id").agg(
        F.min("best")["right_id"].alias("best_id")
    )

    intra_variant_overlap = col("common") + F.size(_split_tokens("rest"))
    members_match = intra_variant_overlap >= _min_overlap("size", "size", min_jaccard)
    target_ids = array(when(members_match, col("first_id")), "hub_id", "best_id").alias(
        "wanted"
    )
    representatives = variants.filter(col("member_count") > 1).withColumnRenamed(
        "id", "first_id"
    )
    variant_matches = representatives.join(best_matches, ["block", "first_id"], "left")
    member_targets = lookup(
        members,
        variant_matches.select(*_VARIANT_COLUMNS, target_ids),
        _VARIANT_COLUMNS,
        "inner",
    )
    pairs = (
        member_targets.select("id", explode("wanted"))
        .union(variants.select("id", "hub_id"))
        .union(nearest.select("first_id", "best.right_id"))
    )
    return (
        pairs.toDF("left_id", "right_id")
        .filter(col("left_id") != col("right_id"))
        .distinct()
    )
