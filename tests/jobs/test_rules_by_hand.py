"""Boundary tests for business rules and metrics, with hand-calculated results."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.analysis.revenue import revenue_waterfall
from tallyhouse.analysis.stock import store_snapshot_outages
from tallyhouse.gold.dimension_jobs import dim_lookups
from tallyhouse.gold.fact_jobs import fact_store_sale_line
from tallyhouse.gold.lookups import dim_store
from tallyhouse.marts import jobs as kpis
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.policy import DEFAULT_POLICY
from tallyhouse.quality.jobs import inventory_reconciliation
from tallyhouse.silver import jobs as silver
from tallyhouse.silver import linking_jobs as linking
from tallyhouse.silver.sellers import ACTIVITY_COUNTS, seller_trust
from tests.support import parse_utc, collect_by_key, rows

NOON = parse_utc("2024-08-10 12:00:00")


def iso_timestamp(**offset) -> str:
    return f"{NOON + timedelta(**offset):%Y-%m-%dT%H:%M:%S}Z"


def order(amount, status="DLV", **offset) -> dict:
    lines = [dict(line_subtotal_excl_tax=amount)]
    return dict(
        placed_time=iso_timestamp(**offset), order_status=status, order_lines=lines
    )


def test_revenue_reconciles_from_gross_to_net(spark, extracts):
    line = dict(quantity=2, unit_price=25.0, discount_amount=5.0)
    source = extracts(
        ec_orders=[order(100.0), order(40.0, " cnl ")],
        pos_transactions=[
            dict(txn_time=iso_timestamp(), txn_lines=[line, dict(discount_amount=9.0)])
        ],
        rr_returns=[dict(refunds=[dict(refund_amount=10.0), None])],
    )
    assert rows(revenue_waterfall(spark, source)) == [
        (1, "GSV", 190),
        (2, "CANCELLED_EC_REVENUE", 40),
        (3, "POS_DISCOUNTS", 5),
        (4, "NCR", 145),
    ]
    by_channel = collect_by_key(
        kpis.kpi_revenue_by_channel_phase(spark, source), "channel", "gsv", "ncr"
    )
    assert by_channel == {"EC": (140, 100), "STORE": (50, 45), "ALL": (190, 145)}
    leakage = collect_by_key(
        kpis.kpi_revenue_leakage(spark, source), "leakage_type", "leakage_amount"
    )
    assert leakage == {"CANCELLATION": 40, "RETURN_REFUND": 10}


def test_incremental_revenue_counts_only_days_with_sales(spark, extracts):
    baseline = [order(100.0, days=-days) for days in (20, 21, 22)]
    source = extracts(ec_orders=[*baseline, order(250.0), order(250.0, days=1)])
    assert rows(kpis.kpi_campaign_incremental_revenue(spark, source))[0][:3] == (
        500,
        200,
        300,
    )


def test_missing_tax_is_derived_from_policy_rate(spark, extracts):
    source = extracts(
        pos_transactions=[
            dict(total_incl_tax=118.0, tax_amount=18.0),
            dict(total_incl_tax=110.0),
        ]
    )
    policy = replace(DEFAULT_POLICY, tax_rate=Decimal("0.10"))
    receipts = silver.silver_pos_transactions(spark, source, policy=policy)
    assert rows(receipts, "amount_excl_tax") == [(100,), (100,)]


def test_guest_ids_are_derived_from_session_or_order(spark, extracts):
    guest_orders = [dict(customer_id="9999", session_id="s1"), dict(customer_id="9999")]
    source = extracts(ec_orders=[*guest_orders, dict(customer_id="99990")])
    orders = silver.silver_ec_orders(spark, source)
    assert collect_by_key(orders, "order_id", "customer_id") == {
        1: "GUEST-s1",
        2: "GUEST-EC-2",
        3: "99990",
    }


@pytest.mark.parametrize(("strict", "owed"), [(False, [5, 5, 5]), (True, [0, 5, 0])])
def test_captures_on_cancelled_order_create_reversal_liability(
    spark, extracts, strict, owed
):
    cancelled_at_noon = [dict(status="CNL", status_epoch=1723291200)]
    capture = dict(
        source_system="PG", order_ref=" ec-1", event_type="CAPTURED", amount=5.0
    )
    times = [iso_timestamp(), iso_timestamp(minutes=1), None]
    source = extracts(
        ec_orders=[dict(order_status="CNL", status_history=cancelled_at_noon)],
        order_events=[capture | {"event_time": time} for time in times],
    )
    policy = replace(DEFAULT_POLICY, only_captures_after_cancellation=strict)
    payments = silver.silver_payments(spark, source, policy=policy)
    assert rows(
        payments, "event_id", "reversal_liability", "strictly_after_cancel"
    ) == list(zip([1, 2, 3], owed, [False, True, False], strict=True))


def test_clock_drift_is_corrected_up_to_72_hours(spark, extracts):
    events = [
        dict(
            shipment_id=drift_hours,
            event_type=event_type,
            event_time=iso_timestamp(hours=hours),
        )
        for drift_hours in (0, 72, 73)
        for event_type, hours in (("PICKED_UP", 0), ("DELIVERED", -drift_hours))
    ]
    shipments = silver.silver_shipments(spark, extracts(order_events=events))
    assert collect_by_key(
        shipments, "shipment_id", "delivered_ts", "metric_certainty_level"
    ) == {
        0: (NOON, "CONFIRMED"),
        72: (NOON + timedelta(hours=36), "INFERRED"),
        73: (NOON - timedelta(hours=73), "UNRELIABLE"),
    }


def test_invalid_warehouse_stock_is_zeroed_and_null_stock_is_preserved(spark, extracts):
    snapshots = [
        dict(node_type="WAREHOUSE", sku=sku, atp_qty=atp, physical_qty=physical)
        for sku, atp, physical in (("A", 5, 0), ("B", 1, -2), ("C", 3, None))
    ]
    stock = silver.silver_warehouse_inventory(
        spark, extracts(inventory_snapshots=snapshots)
    )
    expected = {"A": (0, 0), "B": (0, 0), "C": (3, None)}
    assert collect_by_key(stock, "sku", "atp_qty", "physical_qty") == expected


def test_consistent_ledger_differs_only_by_opening_day_movements(spark, extracts):
    source = extracts(
        inventory_snapshots=[
            dict(snapshot_date=date(2024, 8, 10), physical_qty=10),
            dict(snapshot_date=date(2024, 8, 11), physical_qty=7),
        ],
        inventory_movements=[
            dict(sku="A", movement_type="RCVD", quantity=10, moved_at=NOON),
            dict(
                sku="A",
                movement_type="PICK",
                quantity=3,
                moved_at=NOON + timedelta(days=1),
            ),
        ],
    )
    assert rows(inventory_reconciliation(spark, source)) == [
        ("S1", "A", 10, 7, -3, 7, -10, 0)
    ]


def test_outages_include_leading_and_trailing_gaps(spark, extracts):
    keys = [("S1", "A", day) for day in range(1, 9)]
    keys += [("S2", "A", 2), ("S2", "B", 2), ("S2", "A", 5)]
    snapshots = [
        dict(node_id=n, sku=sku, snapshot_date=date(2024, 8, day))
        for n, sku, day in keys
    ]
    assert rows(
        store_snapshot_outages(spark, extracts(inventory_snapshots=snapshots))
    ) == [
        ("S2", date(2024, 8, 1), date(2024, 8, 1), 1, 0),
        ("S2", date(2024, 8, 3), date(2024, 8, 4), 2, 1),
        ("S2", date(2024, 8, 6), date(2024, 8, 8), 3, 0),
    ]


def test_attribution_uses_tagged_sessions_within_two_hour_lookback(spark, extracts):
    campaign = "BTS2024"
    visits = [
        ("v1", 120, campaign),
        ("v1", 5, None),
        ("v2", 121, campaign),
        ("v3", -1, campaign),
    ]
    source = extracts(
        ec_orders=[
            order(1.0) | {"visitor_id": visitor} for visitor in ("v1", "v2", "v3")
        ],
        web_events=[
            dict(
                session_id=f"s{minutes_before}",
                visitor_id=visitor,
                utm_campaign=tag,
                event_ts=NOON - timedelta(minutes=minutes_before),
            )
            for visitor, minutes_before, tag in visits
        ],
    )
    attributed = linking.campaign_attribution(spark, source)
    assert rows(attributed, "order_id", "attributed_session_id", "confidence") == [
        (1, "s120", 0.85),
        (2, None, None),
        (3, None, None),
    ]
    assert rows(linking.session_order_bridge(spark, source))[0] == (1, "s5", None, 300)


def test_relists_and_fraud_rings_never_match_on_null_image_hash(spark, extracts):
    listings = [
        ("1", "h", "SOLD", 0),
        ("1", "h", "ACTIVE", 0),
        ("1", "h", "ACTIVE", 1),
        ("2", "g", "ACTIVE", 0),
        ("3", "g", "REMOVED", 7),
        ("4", None, "SOLD", 0),
        ("4", None, "ACTIVE", 1),
        ("5", None, "ACTIVE", 1),
    ]
    source = extracts(
        listings=[
            dict(
                seller_id=s,
                image_hash=h,
                status_code=status,
                created_at=NOON + timedelta(0, t),
            )
            for s, h, status, t in listings
        ]
    )
    flagged = silver.silver_classified_listings(spark, source).dropna(
        subset="resolution_method"
    )
    assert collect_by_key(flagged, "listing_id", "original_listing_id") == {
        3: 1,
        4: None,
        5: None,
    }
    assert rows(linking.listing_fraud_rings(spark, source)) == [
        ("2", "2", 2, 1, 7),
        ("3", "2", 2, 1, 7),
    ]


def test_estimated_gmv_weights_asking_price_by_signal_type(spark, extracts):
    signals = ["SELLER_SOLD", "OFFER_ACC", "PHN_REVEAL", "CHAT_START", "CHAT", "VIEW"]
    source = extracts(
        listings=[dict(asking_price=1000.0)],
        web_events=[
            dict(site="CLASSIFIED", listing_id=1, event_type_code=s) for s in signals
        ],
    )
    assert rows(kpis.kpi_estimated_classified_gmv(spark, source)) == [
        (1130, Decimal("734.50"), Decimal("1525.50"), 1130, False, "ESTIMATED")
    ]


def test_title_match_thresholds_are_inclusive(spark, extracts):
    def make_title(num_typos):
        return "a " + "z" * num_typos + "b" * (18 - num_typos)

    source = extracts(
        pc_products=[dict(sku="A", product_name=make_title(0))],
        listings=[dict(title=make_title(num_typos)) for num_typos in (5, 7, 8)],
    )
    assert rows(
        linking.match_listing_titles(spark, source), "score", "b_classification"
    ) == [
        (0.65, "MANUAL_REVIEW"),
        (0.75, "MATCHED"),
        (None, "UNMATCHED"),
    ]


def test_identities_merge_transitively_at_or_above_threshold(spark, extracts):
    # These names and contact details are synthetic test data.
    source = extracts(
        account_records=[
            dict(account_id="a", account_name="Ada", address="1 2 3 4 5 6 7 8 9"),
            dict(
                account_id="b",
                account_name="ADA",
                address="8,7,6,5,4,3,2,1",
                phone="2031470106",
            ),
            dict(account_id="c", phone="+999 20314 70106"),
            dict(account_id="d", account_name="Ada", address="1 2 3 4 5 6 7"),
        ]
    )
    master = silver.silver_customer_master(spark, source)
    assert collect_by_key(master, "account_id", "master_id", "best_name") == {
        **dict.fromkeys("abc", ("a", "ADA")),
        "d": ("d", "Ada"),
    }
    assert rows(linking.match_customer_identities(spark, source)) == [
        ("a", "b", 0.9, "FUZZY", True),
        ("b", "c", 0.95, "PHONE", True),
        ("c", "b", 0.95, "PHONE", True),
        ("d", "b", 8 / 9, "FUZZY", False),
    ]


def test_trust_tier_thresholds_are_inclusive(spark):
    defaults = dict(
        order_count=2, delivered_count=2, listing_count=2, chat_count=2, reply_count=2
    )
    overrides = {
        "complained about": dict(complaint_count=9),
        "unreliable": dict(cancelled_count=2, late_count=2),
        "hopeless": dict.fromkeys(ACTIVITY_COUNTS, 2) | dict(reply_count=0),
    }
    activity = create_literal_df(
        spark,
        [
            (s, *((defaults | counts).get(c, 0) for c in ACTIVITY_COUNTS))
            for s, counts in overrides.items()
        ],
        ", ".join(
            ["seller_id string", *(f"{column} bigint" for column in ACTIVITY_COUNTS)]
        ),
    )
    flags = {
        **dict.fromkeys(overrides),
        "idle": False,
        "flagged": True,
        "hopeless": True,
    }
    sellers = create_literal_df(
        spark, flags.items(), "seller_id string, is_flagged boolean"
    )
    assert collect_by_key(
        seller_trust(sellers, activity), "seller_id", "trust_tier"
    ) == {
        "idle": "VERIFIED_TRUSTED",
        "complained about": "VERIFIED_TRUSTED",
        "unreliable": "UNDER_REVIEW",
        "flagged": "UNDER_REVIEW",
        "hopeless": "SUSPENDED",
    }


def test_fact_joins_to_dimension_without_surrogate_key_lookup(spark, extracts):
    source = extracts(pos_transactions=[dict(store_id="S1", txn_lines=[dict(sku="A")])])
    stores = dim_store(dim_lookups(spark, source))
    lines = fact_store_sale_line(spark, source)
    assert rows(lines.join(stores, "store_key"), "region") == [("WEST",)]
