"""Silver tables for loyalty, web and store customer accounts and their identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    max_by,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import (
    ColumnOrName,
    all_not_null,
    first_match,
    alias_columns,
)
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.text import blank_to_null, tokens
from tallyhouse.operators.components import connected_components, link_to_min_member
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.governance import CLASSIFICATION_COLUMN, Rule
from tallyhouse.operators.history import latest_per_key
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.set_similarity import link_similar_sets
from tallyhouse.operators.standardise import normalise_contacts
from tallyhouse.plans.tables import governed_table, silver_table
from tallyhouse.policy import Policy
from tallyhouse.session import materialise
from tallyhouse.silver import reasons

CUSTOMER_SYSTEMS = ("LOYALTY", "EC", "POS")
CLASSIFIEDS_SYSTEM = "NL"
RECORD_ORDER = ("changed_at", "record_id")
MATCH_PASSES = ("LOYALTY_CARD", "EMAIL", "PHONE", "FUZZY")


def _latest_account_records(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    projected = records.select("account_id", *RECORD_ORDER, *columns)
    return latest_per_key(projected, ["account_id"], RECORD_ORDER)


def merge_identities() -> Rule:
    """Mark directly or transitively linked accounts as merged into one customer."""
    return Rule(
        reasons.CUSTOMER_IDENTITY,
        matches=col("group_size") > 1,
        method="MERGED",
        marks={CLASSIFICATION_COLUMN: "MERGED"},
    )


@silver_table(reads=[bronze.account_records], grain=["record_id"])
def customer_records(records: DataFrame, policy: Policy) -> DataFrame:
    """Return the full history of each customer account, with normalised email and phone."""
    history = records.filter(col("source_system").isin(*CUSTOMER_SYSTEMS))
    history = history.drop("email_hash", "phone_hash", "is_flagged")
    return normalise_contacts(history, "email", "phone", policy.phone_country_code)


@silver_table(reads=[customer_records], grain=["account_id"])
def current_customers(records: DataFrame) -> DataFrame:
    """Return the latest record for each account, with the columns used for matching.

    ``identity_tokens`` requires both a name and an address, as neither is selective enough alone.
    The result is materialised because matching reads it repeatedly.
    """
    columns = [
        "account_name",
        "address",
        "email",
        "phone",
        "loyalty_card_number",
        "loyalty_tier",
    ]
    latest_records = _latest_account_records(records, *columns).withColumns(
        {"name_tokens": tokens("account_name"), "address_tokens": tokens("address")}
    )
    has_name_and_address = (size("name_tokens") > 0) & (size("address_tokens") > 0)
    identity_tokens = sort_array(array_union("name_tokens", "address_tokens"))
    with_match_keys = latest_records.withColumns(
        {
            "loyalty_card_number": blank_to_null("loyalty_card_number"),
            "identity_tokens": when(has_name_and_address, identity_tokens),
        }
    )
    return materialise(with_match_keys.drop("address", "name_tokens", "address_tokens"))


def link_accounts(accounts: DataFrame, min_score: float, policy: Policy) -> DataFrame:
    """Return ``(left_id, right_id, score, pass_no)`` links for the passes in :data:`MATCH_PASSES`.

    The links include each account's best match and connect all matching accounts without
    enumerating every pair, since thousands of accounts can share a key such as a till's email.
    """
    exact_keys = ["loyalty_card_number", "email", "phone"]
    exact_scores = lit(
        [policy.loyalty_card_score, policy.email_score, policy.phone_score]
    )
    account_keys = accounts.select(
        col("account_id").alias("left_id"),
        posexplode(array(*exact_keys)).alias("pass_no", "key"),
    ).dropna(subset="key")
    exact_links = link_to_min_member(
        account_keys, ["key", "pass_no"], "left_id", "right_id"
    ).select(
        "left_id", "right_id", "pass_no", exact_scores[col("pass_no")].alias("score")
    )
    fuzzy_links = link_similar_sets(
        accounts, "account_id", "identity_tokens", min_score
    ).select(
        "left_id",
        "right_id",
        *alias_columns(pass_no=lit(len(exact_keys)), score="similarity"),
    )
    return union_by_name([exact_links.filter(col("score") >= min_score), fuzzy_links])


def select_best_matches(links: DataFrame) -> DataFrame:
    """Select each account's top-scoring link, breaking ties by lowest matched id, then pass."""
    bidirectional_links = array(
        struct(*alias_columns(account_id="left_id", matched_account_id="right_id")),
        struct(*alias_columns(account_id="right_id", matched_account_id="left_id")),
    )
    sort_key = struct((-col("score")).alias("cost"), "matched_account_id", "pass_no")
    return (
        links.select("score", "pass_no", inline(bidirectional_links))
        .groupBy("account_id")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "account_id",
            "best.matched_account_id",
            (-col("best.cost")).alias("score"),
            lit(list(MATCH_PASSES))[col("best.pass_no")].alias("match_pass"),
        )
    )


@silver_table(reads=[current_customers], grain=["account_id"])
def identity_matches(customers: DataFrame, policy: Policy) -> DataFrame:
    """Return each account's best match, including borderline matches that need manual review."""
    matches = select_best_matches(
        link_accounts(customers, policy.identity_review_score, policy)
    )
    return matches.withColumn("is_merged", col("score") >= policy.identity_merge_score)


@silver_table(reads=[current_customers])
def merge_links(customers: DataFrame, policy: Policy) -> DataFrame:
    """Return the account links that meet the merge score threshold."""
    return link_accounts(customers, policy.identity_merge_score, policy)


@governed_table(
    reads=[current_customers, merge_links],
    grain=["account_id"],
    rules=[merge_identities],
    is_costly=True,
)
def customer_master(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Map each account to a master id, the lowest account id in its connected component."""
    components = connected_components(links, "left_id", "right_id")
    accounts = (
        customers.select("account_id", "account_name", *RECORD_ORDER)
        .join(components.withColumnRenamed("node", "account_id"), "account_id", "left")
        .withColumn("master_id", coalesce("component", "account_id"))
    )
    name_sort_key = when(col("account_name").isNotNull(), struct(*RECORD_ORDER))
    groups = accounts.groupBy("master_id").agg(
        *alias_columns(
            group_size=count("*"), best_name=max_by("account_name", name_sort_key)
        )
    )
    return lookup(accounts.select("account_id", "master_id"), groups, "master_id")


@silver_table(reads=[bronze.account_records, customer_records], grain=["account_id"])
def hashed_account_links(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Match each classifieds account to a customer by email and phone hash.

    Customers are aggregated per hash before the join, so shared contact details cause no fan-out.
    """
    hash_columns = ["email_hash", "phone_hash"]
    accounts = _latest_account_records(
        records.filter(col("source_system") == CLASSIFIEDS_SYSTEM),
        *(lower(trim(name)).alias(name) for name in hash_columns),
    )
    hashed = _latest_account_records(customers, "email", "phone").select(
        "account_id", *alias_columns(email_hash=md5("email"), phone_hash=md5("phone"))
    )
    match_types = {
        "BOTH": hash_columns,
        "EMAIL": ["email_hash"],
        "PHONE": ["phone_hash"],
    }
    for match_type, keys in match_types.items():
        stats = struct(
            *alias_columns(first=F.min("account_id"), count=count("*"))
        ).alias(match_type)
        accounts = lookup(
            accounts, hashed.filter(all_not_null(keys)).groupBy(*keys).agg(stats), keys
        )

    both_count, email_count, phone_count = (
        null_to_zero(f"{match_type}.count") for match_type in match_types
    )
    return accounts.select(
        "account_id",
        *alias_columns(
            customer_id=coalesce(
                *(f"{match_type}.first" for match_type in match_types)
            ),
            matched_on=first_match(
                (col(match_type).isNotNull(), match_type) for match_type in match_types
            ),
            candidate_count=email_count + phone_count - both_count,
        ),
    )
