"""The product catalogue and code lists, and third-party listings matched to the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, lit, size, when

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.text import tokens
from tallyhouse.operators.catalogue_match import (
    best_by_edit_similarity,
    best_by_token_overlap,
)
from tallyhouse.operators.governance import CLASSIFICATION_COLUMN, Rule
from tallyhouse.operators.history import latest_per_key
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.tables import governed_table, silver_table
from tallyhouse.policy import Policy
from tallyhouse.silver import classifieds, reasons


def apply_canonical_product() -> Rule:
    """Replace a title with its SKU's catalogue name when the two share no tokens."""
    title_tokens = tokens("title")
    name_tokens = tokens("claimed_name")
    return Rule(
        reasons.WRONG_PRODUCT,
        matches=~arrays_overlap(title_tokens, name_tokens)
        & (size(title_tokens) > 0)
        & (size(name_tokens) > 0),
        method="APPLIED_CANONICAL_PRODUCT",
        corrects={"title": col("claimed_name")},
    )


def classify_title_matches(policy: Policy) -> Rule:
    """Accept title matches that meet the score threshold and mark the rest for manual review."""
    is_match = col("score") >= policy.title_match_score
    classification = when(is_match, "MATCHED").otherwise("MANUAL_REVIEW")
    return Rule(
        reasons.PRODUCT_IDENTITY,
        matches=col("sku").isNotNull(),
        method=classification,
        marks={CLASSIFICATION_COLUMN: classification},
        settles=is_match,
    )


@silver_table(reads=[bronze.ref_codes], grain=["code_set", "code"])
def code_lists(codes: DataFrame) -> DataFrame:
    """Return the reference code lists of all source systems."""
    return codes.drop("code_id")


@silver_table(reads=[bronze.pc_products], grain=["change_id"])
def product_changes(changes: DataFrame) -> DataFrame:
    """Return the catalogue's change feed, in which each row is a full snapshot of a product."""
    return changes


@silver_table(reads=[product_changes], grain=["sku"])
def current_products(changes: DataFrame) -> DataFrame:
    """Return the latest name and list price of each product."""
    order_by = ["changed_at", "change_id"]
    details = changes.select("sku", "product_name", "list_price", *order_by)
    return latest_per_key(details, ["sku"], order_by).drop(*order_by)


@governed_table(
    reads=[bronze.listings, current_products],
    grain=["listing_id"],
    rules=[apply_canonical_product],
)
def product_master(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Return marketplace offers with their claimed product and best title match by token overlap."""
    offers = listings.filter(col("site") == "MARKETPLACE").select(
        "listing_id", col("sku").alias("claimed_sku"), "title"
    )
    claimed_products = products.select(
        *alias_columns(claimed_sku="sku", claimed_name="product_name")
    )
    return (
        best_by_token_overlap(offers, "title", products, "sku", "product_name")
        .withColumnsRenamed({"best_key": "best_sku", "best_score": "best_overlap"})
        .transform(lookup, claimed_products, "claimed_sku")
    )


@governed_table(
    reads=[classifieds.ads, current_products],
    grain=["listing_id"],
    rules=[classify_title_matches],
    is_costly=True,
)
def title_matches(ads: DataFrame, products: DataFrame, policy: Policy) -> DataFrame:
    """Fuzzy-match the free-text title of each classified ad to a catalogue product."""
    titles = ads.select("listing_id", "title")
    best_matches = best_by_edit_similarity(
        titles, "title", products, "sku", "product_name", policy.title_review_score
    )
    default_classification = lit("UNMATCHED").alias(CLASSIFICATION_COLUMN)
    return best_matches.select(
        "listing_id",
        *alias_columns(sku="best_key", score="best_score"),
        default_classification
    )


def matched_products(matches: DataFrame) -> DataFrame:
    """Return ``listing_id`` and ``sku`` for the title matches that need no review."""
    return matches.filter(col(CLASSIFICATION_COLUMN) == "MATCHED").select(
        "listing_id", "sku"
    )
