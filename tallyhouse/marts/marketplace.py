"""Classifieds and seller KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import assign_band
from tallyhouse.gold.dimensions import dim_seller
from tallyhouse.gold.engagement_facts import (
    fact_classified_listing_event,
    fact_classified_listing_snapshot,
)
from tallyhouse.marts.views import kpi_view, shared_aggregate
from tallyhouse.operators.frames import combine_metrics
from tallyhouse.operators.governance import INFERRED, has_reason
from tallyhouse.policy import Policy
from tallyhouse.silver import classifieds, reasons
from tallyhouse.silver.clickstream import is_event
from tallyhouse.silver.sellers import SCORE_DECIMALS


@shared_aggregate(reads=[fact_classified_listing_snapshot])
def listing_figures(listings: DataFrame) -> DataFrame:
    """Return one row with total and active listing counts, and relisting and duplication metrics."""
    was_relisted = has_reason(reasons.RELISTED) | (col("relist_count") > 0)
    return listings.agg(
        *alias_columns(
            total_listings=count("*"),
            active_listings=count_if(classifieds.is_active()),
            relisted_numerator=count_if(was_relisted),
            deduplicated_listings=count_if(~col("anomaly_flag")),
            corroborated_numerator=count_if(has_reason(reasons.LISTING_RING)),
            flagged_denominator=count_if("anomaly_flag"),
        )
    )


def compute_contact_metrics(events: DataFrame, policy: Policy) -> DataFrame:
    """Return one row with the count of buyer-to-seller contact events across all listings."""
    contacts = events.filter(is_event(*policy.events.contact_rate))
    return contacts.agg(count("*").alias("contact_numerator"))


@kpi_view(reads=[listing_figures])
def active_listing_count(listings: DataFrame) -> DataFrame:
    """Return the number of active listings."""
    return listings.select("active_listings")


@kpi_view(reads=[listing_figures, fact_classified_listing_event])
def listing_contact_rate(
    listings: DataFrame, events: DataFrame, policy: Policy
) -> DataFrame:
    """Return counts of buyer contacts (numerator) and active listings (denominator)."""
    metrics = combine_metrics(listings, compute_contact_metrics(events, policy))
    return metrics.select(
        "contact_numerator",
        *alias_columns(active_listing_denominator="active_listings")
    )


@kpi_view(reads=[listing_figures])
def relisting_rate(listings: DataFrame) -> DataFrame:
    """Return counts of declared or detected relistings (numerator) and all listings (denominator)."""
    return listings.select(
        "relisted_numerator", *alias_columns(listing_denominator="total_listings")
    )


@kpi_view(reads=[listing_figures])
def duplicate_listing_inflation_factor(listings: DataFrame) -> DataFrame:
    """Return listing counts before and after excluding relistings and listing rings."""
    return listings.select("total_listings", "deduplicated_listings")


@kpi_view(reads=[dim_seller])
def seller_risk_score_distribution(sellers: DataFrame, policy: Policy) -> DataFrame:
    """Count sellers per risk tier. Sellers without a score default to low risk."""
    tier = assign_band(
        F.round("seller_risk_score", SCORE_DECIMALS), policy.risk_bands, "LOW"
    )
    return sellers.groupBy(tier.alias("risk_tier")).agg(
        count("*").alias("seller_count")
    )


@kpi_view(reads=[listing_figures], level=INFERRED)
def validated_report_rate(listings: DataFrame) -> DataFrame:
    """Count flagged listings and those corroborated by a photo shared with another seller."""
    return listings.select("corroborated_numerator", "flagged_denominator")


VIEWS = (
    active_listing_count,
    listing_contact_rate,
    relisting_rate,
    duplicate_listing_inflation_factor,
    seller_risk_score_distribution,
    validated_report_rate,
)
