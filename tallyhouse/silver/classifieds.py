"""Silver tables for the classifieds site, where sales happen offline and can only be estimated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, when

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import first_match, is_true, alias_columns
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.times import seconds_between, utc_date
from tallyhouse.operators.components import connected_components, link_to_min_member
from tallyhouse.operators.governance import (
    CERTAINTY_COLUMN,
    CLASSIFICATION_COLUMN,
    ESTIMATED,
    Rule,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sequences import with_neighbours
from tallyhouse.plans.tables import governed_table, silver_table
from tallyhouse.policy import Policy
from tallyhouse.session import materialise
from tallyhouse.silver import reasons
from tallyhouse.silver.clickstream import is_event

CLASSIFIEDS_SITE = "CLASSIFIED"
CLOSED_STATUSES = ("SOLD", "EXPIRED")
ESTIMATE_TYPE = "decimal(20,4)"


def is_active() -> Column:
    """Return a predicate that matches active ads."""
    return col("status_code") == "ACTIVE"


def link_relistings() -> Rule:
    """Mark relistings as low reliability, since a relisted item was probably never sold."""
    return Rule(
        reasons.RELISTED,
        matches=col("original_listing_id").isNotNull(),
        method="LINKED_RELISTING_EXCLUDED",
        marks={"reliability": "LOW"},
    )


def flag_listing_rings() -> Rule:
    """Flag sellers who share a photo as a fraud ring, as they are unlikely to each own the item."""
    return Rule(
        reasons.LISTING_RING, matches=col("shares_photo"), method="FLAGGED_FRAUD_RING"
    )


def relabel_seller_declared_sales() -> Rule:
    """Label seller-declared sales as estimated, since no payment confirms them as revenue."""
    return Rule(
        reasons.SELLER_DECLARED_SALE,
        matches=is_event("SELLER_SOLD"),
        method="RELABELLED_ESTIMATED_GMV",
        marks={CERTAINTY_COLUMN: ESTIMATED},
    )


def estimate_signal_value(policy: Policy) -> Rule:
    """Estimate each sale signal's value as a fixed fraction of the ad's asking price."""
    weight = first_match(
        (is_event(signal), fraction) for signal, fraction in policy.signal_weights
    )
    value = when(col("is_known_listing"), weight * null_to_zero("asking_price")).cast(
        ESTIMATE_TYPE
    )
    return Rule(
        reasons.ESTIMATED_VALUE,
        matches=weight.isNotNull(),
        method="VALUED_BY_SIGNAL_WEIGHT",
        marks={
            "estimated_value": value,
            CERTAINTY_COLUMN: ESTIMATED,
            CLASSIFICATION_COLUMN: ESTIMATED,
        },
    )


@silver_table(reads=[bronze.listings], grain=["listing_id"])
def ads(listings: DataFrame) -> DataFrame:
    """Return classified ads as posted, with their UTC creation date."""
    return listings.filter(col("site") == CLASSIFIEDS_SITE).withColumn(
        "created_date", utc_date("created_at")
    )


@silver_table(reads=[bronze.web_events], grain=["event_id"])
def ad_events(events: DataFrame) -> DataFrame:
    """Return deduplicated visitor, seller and moderator events from the classifieds site."""
    return (
        events.filter(col("site") == CLASSIFIEDS_SITE)
        .select(
            "event_id",
            "listing_id",
            "event_type_code",
            "event_ts",
            "visitor_id",
            "customer_id",
        )
        .distinct()
        .withColumn("event_date", utc_date("event_ts"))
    )


@silver_table(reads=[ads], grain=["image_hash"])
def shared_photos(ads: DataFrame, policy: Policy) -> DataFrame:
    """Return the photos posted by at least ``policy.ring_min_sellers`` distinct sellers."""
    photo_sellers = ads.select("image_hash", "seller_id").dropna().distinct()
    shared_hashes = (
        photo_sellers.groupBy("image_hash")
        .count()
        .filter(col("count") >= policy.ring_min_sellers)
    )
    return shared_hashes.select("image_hash", lit(True).alias("shares_photo"))


@governed_table(
    reads=[ads, shared_photos],
    grain=["listing_id"],
    rules=[link_relistings, flag_listing_rings],
    is_costly=True,
)
def classified_listings(ads: DataFrame, photos: DataFrame) -> DataFrame:
    """Link each relisted ad to its closed original and flag ads whose photo other sellers use."""
    is_closed = is_true(col("status_code").isin(*CLOSED_STATUSES))
    # Closed ads sort last on timestamp ties, so only strictly earlier ones precede an active ad.
    linked_ads = with_neighbours(
        ads.drop("site", "sku", "title", "description").withColumn(
            "is_closed", is_closed
        ),
        ["seller_id", "image_hash"],
        ["created_at", "is_closed", "listing_id"],
        before={"original_listing_id": when(col("is_closed"), col("listing_id"))},
    )
    return lookup(linked_ads.drop("is_closed"), photos, "image_hash").withColumns(
        {
            "original_listing_id": when(is_active(), col("original_listing_id")),
            "shares_photo": is_true("shares_photo"),
            "reliability": lit(None).cast("string"),
        }
    )


@governed_table(
    reads=[ad_events, classified_listings.flagged],
    grain=["event_id"],
    rules=[
        relabel_seller_declared_sales,
        link_relistings,
        flag_listing_rings,
        estimate_signal_value,
    ],
)
def listing_events(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Enrich events with their ad's price and anomaly indicators. Unmatched events are kept."""
    details = listings.select(
        "listing_id",
        "seller_id",
        "condition_code",
        "asking_price",
        "original_listing_id",
        "shares_photo",
        "reliability",
        lit(True).alias("is_known_listing"),
    )
    return lookup(events, details, "listing_id").withColumns(
        {
            "is_known_listing": is_true("is_known_listing"),
            "estimated_value": lit(None).cast(ESTIMATE_TYPE),
        }
    )


@governed_table(
    reads=[ads, shared_photos],
    grain=["seller_id"],
    rules=[flag_listing_rings],
    is_costly=True,
)
def ring_sellers(ads: DataFrame, photos: DataFrame) -> DataFrame:
    """Return sellers with a shared photo, their ring and the minimum gap to another seller's post.

    A seller's minimum gap always falls between two consecutive posts of the same photo, so
    comparing adjacent rows is enough.
    """
    posts = ads.select("listing_id", "seller_id", "image_hash", "created_at").dropna()
    posts = materialise(lookup(posts, photos, "image_hash", "left_semi"))

    post = struct("seller_id", "created_at")
    adjacent_posts = with_neighbours(
        posts,
        ["image_hash"],
        ["created_at", "listing_id"],
        before={"previous": post},
        after={"next": post},
    )
    gaps = [
        when(
            col(f"{neighbour}.seller_id") != col("seller_id"),
            F.abs(seconds_between("created_at", f"{neighbour}.created_at")),
        )
        for neighbour in ("previous", "next")
    ]
    seller_stats = adjacent_posts.groupBy("seller_id").agg(
        *alias_columns(shared_listings=count("*"), closest_seconds=F.min(least(*gaps)))
    )

    edges = link_to_min_member(posts, ["image_hash"], "seller_id", "partner_id")
    members = connected_components(edges, "seller_id", "partner_id").toDF(
        "seller_id", "ring_id"
    )
    ring_sizes = members.groupBy("ring_id").agg(count("*").alias("ring_sellers"))
    rings = lookup(members, ring_sizes, "ring_id")
    return rings.join(seller_stats, "seller_id").withColumn("shares_photo", lit(True))
