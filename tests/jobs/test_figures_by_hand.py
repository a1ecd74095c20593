"""Boundary and null tests for rules, KPIs, links and analyses, with hand-calculated results."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.job_index import JOBS
from tallyhouse.marts.marketplace import seller_risk_score_distribution
from tallyhouse.operators.frames import create_literal_df
from tests.support import parse_utc, collect_by_key, rows


@pytest.fixture
def run(spark, extracts):
    return lambda job_name, **tables: JOBS[job_name](spark, extracts(**tables))


def surrogate_key(natural_key: str) -> str:
    return hashlib.sha256(natural_key.encode()).hexdigest()


def order(amount=10.0, time="10-Aug-2024", sku="A", quantity=1, **fields) -> dict:
    lines = [dict(sku=sku, quantity=quantity, line_subtotal_excl_tax=amount)]
    return dict(placed_time=time, subtotal_excl_tax=amount, order_lines=lines) | fields


def receipt(amount=10.0, time="10-Aug-2024", sku="A", **fields) -> dict:
    return (
        dict(txn_time=time, txn_lines=[dict(sku=sku, quantity=1, unit_price=amount)])
        | fields
    )


def order_event(
    order_id: int, event_type: str, time: str = "10-Aug-2024", **fields
) -> dict:
    return dict(
        order_ref=f"EC-{order_id}", event_type=event_type, event_time=time, **fields
    )


def refund(amount, time: str) -> dict:
    return dict(refund_amount=amount, refunded_at=parse_utc(time))


def ad_event(listing_id: int, event_type: str, **fields) -> dict:
    return dict(
        site="CLASSIFIED", listing_id=listing_id, event_type_code=event_type, **fields
    )


def warehouse_stock(node_id: str, day: int, atp_qty, **fields) -> dict:
    snapshot = dict(
        node_type="WAREHOUSE", node_id=node_id, snapshot_date=date(2024, 8, day)
    )
    return snapshot | dict(atp_qty=atp_qty, physical_qty=9) | fields


def test_uninspected_and_opened_returns_are_corrected_independently(run):
    def make_return(status, quantity, condition, restocked_as):
        inspection = dict(inspection_status=status, restocked_qty=quantity)
        return dict(
            condition_on_receipt=condition,
            restocked_as_condition=restocked_as,
            **inspection,
        )

    receipts = run(
        "silver_return_receipts",
        rr_returns=[
            make_return("PENDING", 1, "OPENED", "NEW"),
            make_return("PENDING", 0, "SEALED", "NEW"),
            make_return("PENDING", None, "OPENED", None),
            make_return(None, 2, None, "NEW"),
        ],
    )
    both_reasons = "RETURNED_STOCK_COUNTED_BEFORE_INSPECTION,OPEN_BOX_SOLD_AS_NEW"
    columns = "restocked_qty", "restocked_as_condition", "anomaly_reason_code"
    assert collect_by_key(receipts, "return_id", *columns) == {
        1: (0, "OPEN_BOX", both_reasons),
        2: (0, "NEW", None),
        3: (None, None, None),
        4: (2, "NEW", None),
    }


def test_catalogue_name_replaces_title_only_without_token_overlap(run):
    titles = ["garden hose", "KETTLE, used", "!!", None]
    offers = run(
        "silver_product_master",
        pc_products=[dict(sku="A", product_name="Red kettle")],
        listings=[dict(site="MARKETPLACE", sku="A", title=title) for title in titles],
    )
    assert collect_by_key(offers, "listing_id", "title", "best_overlap") == {
        1: ("Red kettle", None),
        2: ("KETTLE, used", 0.5),
        3: ("!!", None),
        4: (None, None),
    }


def test_review_is_unverified_only_before_delivery_date(run):
    times = ["2024-08-11T23:59:59Z", "2024-08-12T00:00:00Z", None]
    review = dict(kind="REVIEW", order_id=1, is_verified_purchase=True)
    reviews = run(
        "silver_reviews",
        ec_orders=[order()],
        order_events=[order_event(1, "DELIVERED", "2024-08-12T18:00:00Z")],
        customer_feedback=[dict(created_time=time, **review) for time in times],
    )
    assert collect_by_key(
        reviews, "review_id", "days_post_delivery", "is_verified_purchase"
    ) == {
        1: (-1, False),
        2: (0, True),
        3: (None, True),
    }


def test_duplicate_case_resolves_to_referenced_or_earliest_case(run):
    def make_case(day, **fields):
        incident = dict(kind="CASE", customer_id="c", order_id=1, category="LATE")
        return incident | dict(created_time=day and f"{day}-Aug-2024") | fields

    cases = [
        make_case(12, is_duplicate_flag=True),
        make_case(11),
        make_case(13, is_duplicate_flag=True, canonical_case_ref=77),
        make_case(None),
        make_case(10, is_duplicate_flag=True, order_id=None),
    ]
    result = run("silver_support_cases", customer_feedback=cases)
    assert collect_by_key(result, "case_id", "canonical_case_id") == {
        1: 2,
        2: 2,
        3: 77,
        4: 4,
        5: 5,
    }


def test_refunds_are_recognised_in_sale_period_until_month_end(run):
    refunds = [
        refund(3.0, "2024-08-31 23:59"),
        refund(4.0, "2024-09-01"),
        refund(10.0, "2024-09-01"),
    ]
    times = dict(request_time="20-Aug-2024", receipt_time="23-Aug-2024")
    tables = dict(
        ec_orders=[order()],
        rr_returns=[
            dict(
                order_id=1,
                paid_amount=10.0,
                refunds=refunds,
                return_channel="STORE",
                **times,
            ),
            dict(txn_id=9, refunds=[refund(5.0, "2024-09-02")], return_channel="STORE"),
        ],
    )
    impact_cols = "revenue_impact_original_period", "revenue_impact_return_period"
    assert rows(
        run("fact_refund", **tables), "return_id", *impact_cols, "b_classification"
    ) == [
        (1, 0, 4, "RECOGNISE_IN_RETURN_PERIOD"),
        (1, 0, 10, None),
        (1, 3, 0, None),
        (2, 5, 0, None),
    ]
    assert rows(run("kpi_returns", **tables)) == [
        (2, 1, 3, 1, 1, "INFERRED", "CONFIRMED")
    ]
    leakage = run("kpi_revenue_leakage", **tables)
    assert collect_by_key(leakage, "leakage_type", "leakage_amount") == {
        "CANCELLATION": 0,
        "RETURN_REFUND": 22,
    }


def test_only_delivered_pickups_without_collection_scan_are_unconfirmed(run):
    pickups = [
        order(delivery_method="BOPIS", order_status=s)
        for s in ("DLV", "DLV", "NEW", None)
    ]
    orders = run(
        "fact_order_fulfilment",
        ec_orders=[*pickups, order(order_status="DLV")],
        order_events=[order_event(2, "BOPIS_COLLECTED", "unreadable")],
    )
    assert rows(orders.filter("collection_unconfirmed"), "order_id") == [(1,)]


def test_hashed_contact_matching_ignores_case_and_skips_empty_values(run):
    # These email addresses are synthetic test data.
    hashes = [
        hashlib.md5(email.encode()).hexdigest().upper()
        for email in ("a@example.com", "")
    ]
    links = run(
        "link_hashed_accounts",
        account_records=[
            dict(account_id="c2", email=" A@Example.com"),
            dict(account_id="c1", email="a@example.com"),
            dict(account_id="c0", email=""),
            dict(account_id="n1", source_system="NL", email_hash=hashes[0]),
            dict(account_id="n2", source_system="NL", email_hash=hashes[1]),
        ],
    )
    assert rows(links) == [("n1", "c1", "EMAIL", 2), ("n2", None, None, 0)]


def test_confidence_score_weights_five_components_and_scales_gmv(run):
    attributes = dict(title="t", description="d", condition_code="USED", image_hash="h")
    tables = dict(
        account_records=[dict(account_id="s", source_system="NL", phone_hash="x")],
        listings=[
            dict(seller_id="s", asking_price=100.0, **attributes),
            dict(relist_count=1),
        ],
        web_events=[
            *(ad_event(1, "CHAT_START") for _ in range(4)),
            ad_event(1, "REPORTED"),
        ],
    )
    scores = collect_by_key(
        run("listing_confidence_score", **tables), "listing_id", "confidence"
    )
    assert scores == pytest.approx({1: 0.925, 2: 0.375})
    weighted_gmv = run("confidence_weighted_classified_gmv", **tables)
    assert rows(weighted_gmv, "gmv_unweighted", "gmv_point") == [(32, Decimal("29.60"))]


def test_margin_uses_point_in_time_store_cost_and_treats_unknown_cost_as_zero(run):
    margins = run(
        "kpi_margin_by_channel",
        pc_products=[
            dict(sku="A", standard_cost=4.0),
            dict(sku="A", standard_cost=7.0, changed_at=parse_utc("2024-08-10")),
        ],
        pos_transactions=[receipt(time="09-Aug-2024"), receipt(), receipt(sku="B")],
        ec_orders=[order(5.0), order(order_status="CNL")],
    )
    assert collect_by_key(
        margins, "channel", "revenue_denominator", "margin_numerator"
    ) == {
        "STORE": (30, 19),
        "EC": (5, 5),
        "ALL": (35, 24),
    }


def test_inventory_kpis_count_corrected_and_missing_days(run):
    counts = [(1, 5), (1, 5), (2, -1), (5, None)]
    snapshots = [
        *(
            dict(snapshot_date=date(2024, 8, day), physical_qty=qty)
            for day, qty in counts
        ),
        warehouse_stock("W1", 1, 0),
        warehouse_stock("W2", 1, 3, physical_qty=0),
        warehouse_stock("W3", 1, None),
    ]
    accuracy = run("kpi_inventory_accuracy", inventory_snapshots=snapshots)
    assert rows(accuracy) == [(2, 5, 1, 2, "CONFIRMED")]
    stockouts = run("kpi_stockout_and_oversell", inventory_snapshots=snapshots)
    assert rows(stockouts) == [(date(2024, 8, 1), 2, 3, 1, "CONFIRMED")]


def test_funnel_steps_are_counted_independently_per_session(run):
    steps = {
        "a": ["CART_ADD", "ADD_TO_CART"],
        "b": ["PURCHASE", "ADD_CART"],
        "c": ["ORDER_PLACED"],
        "d": ["CHECKOUT_START", None],
        None: ["ADD_TO_CART"],
    }
    events = [
        dict(session_id=s, event_type_code=step) for s in steps for step in steps[s]
    ]
    assert rows(run("kpi_cart_and_checkout", web_events=events)) == [
        (1, 2, 2, 1, "CONFIRMED")
    ]


def test_product_view_matches_store_purchase_on_same_or_next_two_days(run):
    visit = dict(
        session_id="s", customer_id="c", event_ts=parse_utc("2024-08-10 23:00")
    )
    purchase_days = {"A": 10, "B": 12, "C": 13, "D": 9}
    metrics = run(
        "kpi_browse_online_buy_in_store",
        web_events=[dict(sku=sku, **visit) for sku in (*purchase_days, None)],
        pos_transactions=[
            receipt(time=f"{day:02}-Aug-2024", sku=sku, customer_id="c")
            for sku, day in purchase_days.items()
        ],
    )
    assert rows(metrics) == [(1, 2, 4, "INFERRED")]


def test_seller_contact_is_attributed_up_to_24_hours_after_view(run):
    contacts = {
        "a": "2024-08-11 12:00:00",
        "b": "2024-08-11 12:00:01",
        "c": "2024-08-10 11:59",
    }
    view = dict(sku="A", event_ts=parse_utc("2024-08-10 12:00"))
    events = [
        *(dict(session_id=visitor, visitor_id=visitor, **view) for visitor in contacts),
        *(
            ad_event(1, "CHAT", visitor_id=v, event_ts=parse_utc(time))
            for v, time in contacts.items()
        ),
    ]
    metrics = run("kpi_browse_then_contact_seller", web_events=events)
    assert rows(metrics) == [(1, 1, 1, 3, "INFERRED")]


def test_delivery_is_on_time_up_to_120_hours(run):
    events = [
        order_event(1, "CAPTURED", "2024-08-10T01:00:00Z"),
        order_event(1, "DELIVERED", "2024-08-15T00:00:00Z"),
        order_event(2, "CAPTURED", "2024-08-10T02:00:00Z"),
        order_event(2, "DELIVERED", "2024-08-15T00:00:01Z"),
    ]
    metrics = run("kpi_fulfilment", ec_orders=[order()] * 3, order_events=events)
    assert rows(metrics) == [(1.5, 2, 1, 2, 1, 3, "CONFIRMED")]


def test_classified_health_subtracts_all_fraud_ring_members(run):
    metrics = run(
        "kpi_classified_health",
        listings=[
            dict(seller_id="a", image_hash="h", status_code="ACTIVE"),
            dict(seller_id="b", image_hash="h", status_code="SOLD"),
            dict(seller_id="c", status_code="ACTIVE", relist_count=2),
            {},
        ],
        web_events=[
            ad_event(1, "CHAT"),
            ad_event(1, "CHAT_START"),
            ad_event(99, "OFFER_MADE"),
        ],
    )
    assert rows(metrics) == [(4, 2, 2, 1, 2, 2, 2, "INFERRED", "CONFIRMED")]


def test_risk_tier_lower_bound_is_inclusive_after_rounding_to_six_decimals(spark):
    scores = [None, 0.0, 0.399999, 0.3999996, 0.4, 0.649999, 0.6499996, 0.65, 0.9, 1.0]
    sellers = create_literal_df(
        spark, [(score,) for score in scores], "seller_risk_score double"
    )
    counts = collect_by_key(
        seller_risk_score_distribution(sellers), "risk_tier", "seller_count"
    )
    assert counts == {"LOW": 3, "MEDIUM": 3, "HIGH": 4}


def test_receipt_total_is_split_into_tax_and_revenue(run):
    receipts = [
        receipt(total_incl_tax=105.0, tax_amount=5.0),
        receipt(total_incl_tax=118.0),
        receipt(total_incl_tax=59.0, status_code="void"),
        receipt(),
    ]
    fact = run("fact_pos_transaction", pos_transactions=receipts)
    assert collect_by_key(
        fact, "txn_id", "tax_amount", "amount_excl_tax", "confirmed_excl_tax"
    ) == {
        1: (5, 100, 100),
        2: (18, 100, 100),
        3: (9, 50, 0),
        4: (None, None, None),
    }


def test_order_header_keeps_gross_value_and_assigns_distinct_guest_keys(run):
    orders = [
        order(customer_id="c"),
        order(20.0, order_status="CNL", customer_id="9999", session_id="s"),
        order(None, customer_id="9999"),
    ]
    fact = run("fact_ec_order", ec_orders=orders)
    assert collect_by_key(
        fact, "order_id", "subtotal_excl_tax", "confirmed_subtotal", "customer_key"
    ) == {
        1: (10, 10, surrogate_key("c")),
        2: (20, 0, surrogate_key("GUEST-s")),
        3: (None, None, surrogate_key("GUEST-EC-3")),
    }


def test_only_captures_on_cancelled_orders_create_reversal_liability(run):
    events = [
        (1, "CAPTURED"),
        (2, "CAPTURED"),
        (2, "REFUNDED"),
        (2, "FAILED"),
        (7, "CAPTURED"),
    ]
    fact = run(
        "fact_payment",
        ec_orders=[order(), order(order_status="CNL")],
        order_events=[
            order_event(*event, source_system="PG", amount=10.0) for event in events
        ],
    )
    amount_cols = ("charged_amount", "refunded_amount", "reversal_liability")
    assert collect_by_key(fact, "event_id", "order_id", *amount_cols) == {
        1: (1, 10, 0, 0),
        2: (2, 10, 0, 10),
        3: (2, 0, 10, 0),
        4: (2, 0, 0, 0),
        5: (None, 10, 0, 0),
    }


def test_revenue_bridge_reconciles_claimed_to_confirmed(run):
    bridge = run(
        "claimed_revenue_bridge",
        ec_orders=[order(10.0), order(20.0, order_status="CNL"), order(time=None)],
        pos_transactions=[
            receipt(total_incl_tax=118.0),
            receipt(total_incl_tax=55.0, tax_amount=5.0, status_code="VOID"),
        ],
        listings=[dict(asking_price=300.0)],
        web_events=[ad_event(1, "SELLER_SOLD", event_ts=parse_utc("2024-08-28 23:59"))],
    )
    assert rows(bridge) == [("CAMPAIGN", 503, 300, 23, 20, 50, 110)]


def test_campaign_attribution_prefers_promo_code_over_session(run):
    promotion = dict(
        code_set="PROMOTION", code="BTS", canonical_code="BTS", parent_code="CAMPAIGN"
    )
    visit = dict(
        visitor_id="v", utm_campaign="BTS2024", event_ts=parse_utc("2024-08-10")
    )
    revenue = run(
        "campaign_revenue_by_attribution",
        ref_codes=[promotion],
        ec_orders=[
            order(1.0, promo_code=" bts", visitor_id="v"),
            order(2.0, promo_code=" ", visitor_id="v"),
            order(4.0, promo_code="OTHER"),
            order(8.0),
            order(16.0, "29-Aug-2024"),
        ],
        web_events=[dict(session_id="s", **visit)],
    )
    assert collect_by_key(revenue, "attribution", "confirmed_revenue") == dict(
        CAMPAIGN_CODE=1, TAGGED_SESSION=2, OTHER_CODE=4, NONE=8
    )


def test_store_sale_matches_same_customer_web_visit_in_previous_48_hours(run):
    times = ["2024-08-09T23:59:59Z", "2024-08-12T00:00:00Z", "2024-08-12T00:00:01Z"]
    sales = run(
        "store_sales_after_web_visits",
        account_records=[
            dict(account_id=account, loyalty_card_number="1") for account in "ab"
        ],
        web_events=[
            dict(session_id="s", customer_id="a", event_ts=parse_utc("2024-08-10"))
        ],
        pos_transactions=[
            receipt(time=t, customer_id="b", total_incl_tax=118.0) for t in times
        ],
    )
    assert rows(sales) == [("CAMPAIGN", "NONE", 1, 1, 100, "INFERRED")]


def test_each_sale_line_joins_to_exactly_one_member_per_dimension(run):
    def make_versions(initial: dict, changes: dict) -> list[dict]:
        return [initial, initial | changes | dict(changed_at=parse_utc("2024-08-10"))]

    account = dict(account_id="9999", loyalty_card_number="1", loyalty_tier="BRONZE")
    lines = run(
        "gold_point_in_time_joins",
        pc_products=make_versions(
            dict(sku="A", category_code="OLD"), dict(category_code="NEW")
        ),
        account_records=[
            *make_versions(account, dict(loyalty_tier="GOLD")),
            account | dict(account_id="1"),
        ],
        pos_transactions=[
            receipt(1.0, "2024-08-09T23:59:59Z", customer_id="9999"),
            receipt(2.0, customer_id="9999"),
            receipt(3.0, "31-Dec-2023", customer_id="9999"),
        ],
        ec_orders=[order(4.0, customer_id="9999"), order(5.0, sku=None)],
    )
    columns = (
        "product_member",
        "category_code",
        "customer_member",
        "loyalty_tier",
        "master_id",
    )
    assert collect_by_key(lines, "revenue", *columns) == {
        1: ("VERSION", "OLD", "VERSION", "BRONZE", "1"),
        2: ("VERSION", "NEW", "VERSION", "GOLD", "1"),
        3: ("UNKNOWN", None, "UNKNOWN", None, "1"),
        4: ("VERSION", "NEW", "GUEST", None, None),
        5: ("UNKNOWN", None, "UNKNOWN", None, None),
    }


def test_facts_resolve_dimension_keys_through_orders(run):
    links = run(
        "gold_bus_matrix_links",
        ec_orders=[
            order(customer_id="9999", delivery_method="BOPIS", seller_id="s"),
            order(seller_id="s"),
        ],
        order_events=[
            order_event(1, "FAILED", payment_method="UPI"),
            order_event(1, "CAPTURED", "12-Aug-2024", payment_method="CARD"),
            order_event(1, "CAPTURED", "11-Aug-2024", payment_method="WALLET"),
        ],
        rr_returns=[dict(order_id=1)],
        customer_feedback=[
            dict(kind="CASE", order_id=order_id) for order_id in (1, 2, 3)
        ],
    )
    expected = [
        ("fact_customer_complaint", "CHANNEL", surrogate_key("BOPIS"), 1),
        ("fact_customer_complaint", "CHANNEL", surrogate_key("MARKETPLACE"), 1),
        ("fact_customer_complaint", "CHANNEL", "NONE", 1),
        ("fact_customer_complaint", "SELLER", surrogate_key("s"), 2),
        ("fact_customer_complaint", "SELLER", "NONE", 1),
        ("fact_ecommerce_order_line", "PAYMENT", surrogate_key("CARD"), 1),
        ("fact_ecommerce_order_line", "PAYMENT", "NONE", 1),
        ("fact_return_line", "CUSTOMER", surrogate_key("GUEST-EC-1"), 1),
        ("fact_return_line", "DELIVERY", surrogate_key("BOPIS"), 1),
        ("fact_seller_performance_snapshot", "RISK_TIER", "NONE", 1),
    ]
    assert rows(links) == sorted(expected)


AMBIGUOUS_SOURCE_ROWS = dict(
    ec_orders=[
        order(100.0, delivery_method="BOPIS", order_status="DLV", visitor_id="v"),
        order(20.0, order_status="CNL", seller_id="s"),
    ],
    order_events=[
        order_event(1, "CAPTURED"),
        order_event(2, "DELIVERED", "14-Aug-2024"),
        order_event(2, "PICKED_UP", "15-Aug-2024"),
    ],
    pos_transactions=[receipt(7.0)],
    rr_returns=[
        dict(
            order_id=1,
            return_channel="STORE",
            paid_amount=9.0,
            refunds=[refund(6.0, "2024-09-01")],
        )
    ],
    pc_products=[dict(sku="A", product_name="red kettle")],
    listings=[
        dict(seller_id="a", image_hash="h", asking_price=50.0, title="red kettle"),
        dict(seller_id="b", image_hash="h", title="red ketxxx"),
        {},
    ],
    web_events=[
        ad_event(1, "SELLER_SOLD"),
        ad_event(1, "CHAT_START"),
        dict(
            session_id="s",
            visitor_id="v",
            utm_campaign="BTS2024",
            event_type_code="ADD_TO_CART",
            event_ts=parse_utc("2024-08-10"),
        ),
    ],
    inventory_snapshots=[
        warehouse_stock("W1", 1, 0),
        warehouse_stock("W1", 2, 3, physical_qty=0),
        *(dict(snapshot_date=date(2024, 8, day)) for day in (1, 3)),
    ],
    inventory_movements=[
        dict(movement_type=kind, quantity=quantity, reference_number=reference)
        for kind, quantity, reference in [
            ("DMG", 2, None),
            ("PICK", 3, " "),
            ("PICK", 9, "EC-1"),
        ]
    ],
    customer_feedback=[
        dict(kind="CASE"),
        dict(kind="CASE", is_duplicate_flag=True, canonical_case_ref=1),
    ],
    account_records=[
        dict(account_id="x", account_name="ann lee", address="1 elm road"),
        dict(account_id="y", account_name="ann lee", address="1 elm road north"),
        dict(account_id="s", source_system="TS"),
    ],
)


def test_team_claims_report_raw_and_corrected_values(run):
    claims = run("team_claims_reconciliation", **AMBIGUOUS_SOURCE_ROWS)
    assert collect_by_key(
        claims, "metric", "team", "raw_value", "corrected_value", "denominator"
    ) == {
        "REVENUE": ("SALES", 177, 107, None),
        "NCR": ("FINANCE", 107, 107, None),
        "CLASSIFIED_GMV": ("MARKETPLACE", 50, 34, None),
        "LISTINGS": ("MARKETPLACE", 3, 1, None),
        "STOCKOUTS": ("INVENTORY", 1, 2, 2),
        "ACCURACY": ("INVENTORY", 2, 2, 3),
        "ABANDONMENT": ("ECOMMERCE", 1, 1, 1),
        "PAYMENT_FAILURE": ("ECOMMERCE", 1, 1, 2),
        "ON_TIME": ("ECOMMERCE", 1, 0, 1),
        "PICKUPS": ("STORE_OPS", 0, 1, None),
        "BORIS": ("STORE_OPS", 1, 1, None),
        "COMPLAINTS": ("SUPPORT", 2, 1, None),
    }
    estimates = claims.filter("metric_certainty_level = 'ESTIMATED'")
    assert rows(estimates, "metric") == [("CLASSIFIED_GMV",)]


def test_each_rejected_interpretation_changes_its_metric(run):
    assert rows(run("ambiguity_alternatives_impact", **AMBIGUOUS_SOURCE_ROWS)) == [
        ("B1", 100, 0, -100),
        ("B2", 0, 6, 6),
        ("B3", 2, 5, 3),
        ("B4", 1, 2, 1),
        ("B5", 2, 1, -1),
        ("B6", 34, 50, 16),
        ("B7", 1, 0, -1),
        ("B8", 1, 0, -1),
    ]


def test_customer_profile_aggregates_linked_accounts_and_excludes_guests(run):
    linked = [
        dict(account_id=account, loyalty_card_number="1") for account in ("9999", "a")
    ]
    profiles = run(
        "customer_cross_channel_profile",
        account_records=[*linked, dict(account_id="z")],
        ec_orders=[
            order(1.0, "20-Aug-2024", customer_id="9999"),
            order(2.0, customer_id="a"),
            order(customer_id="a", order_lines=None),
        ],
        pos_transactions=[receipt(4.0, "11-Aug-2024", customer_id="9999"), receipt()],
        web_events=[dict(session_id="s", customer_id="9999")] * 2,
        rr_returns=[
            dict(order_id=1, refunds=[refund(1.0, "2024-09-01")]),
            dict(txn_id=1, refunds=[refund(3.0, "2024-09-01")]),
        ],
        customer_feedback=[
            dict(kind="CASE", customer_id="a"),
            dict(
                kind="CASE",
                customer_id="a",
                is_duplicate_flag=True,
                canonical_case_ref=1,
            ),
            dict(kind="CASE", customer_id="9999"),
        ],
    )
    assert rows(profiles) == [
        ("9999", 2, 2, 1, 1, 2, 4, parse_utc("2024-08-11"), 1, 3, 1, 0),
        ("z", 1, 0, 0, 0, 0, 0, None, 0, 0, 0, 0),
    ]


def test_open_box_share_falls_back_from_product_median_to_overall_median(run):
    opened = dict(
        condition_on_receipt="OPENED", restocked_as_condition="NEW", restocked_qty=2
    )
    names = ("kettle", "lamp", "rug")
    prices = [("kettle", 50.0), ("kettle", 100.0), ("kettle", 0.0), ("lamp", 25.0)]
    premiums = run(
        "open_box_price_premium",
        pc_products=[
            dict(sku=name, product_name=name, list_price=100.0) for name in names
        ],
        listings=[
            dict(title=t, asking_price=p, condition_code="OPEN_BOX") for t, p in prices
        ],
        rr_returns=[
            *(dict(sku=sku, **opened) for sku in ("kettle", "rug", None)),
            dict(sku="rug"),
        ],
    )
    columns = "comparable_count", "open_box_share", "price_premium"
    assert collect_by_key(premiums, "return_id", *columns) == {
        1: (2, 0.75, 50),
        2: (0, 0.5, 100),
        3: (0, 0.5, None),
    }


def test_lines_are_oversold_when_cumulative_demand_exceeds_stock_as_of_prior_day(run):
    oversold = run(
        "oversold_order_lines",
        inventory_snapshots=[
            warehouse_stock("W1", 1, 3),
            warehouse_stock("W2", 8, 50),
            warehouse_stock("W2", 9, 2),
            warehouse_stock("W2", 10, 99),
            warehouse_stock("W3", 9, None),
            warehouse_stock("W4", 9, 40, owner_seller_id="s"),
        ],
        ec_orders=[
            order(time="2024-08-10T09:00:00Z", quantity=4),
            order(quantity=4),
            order(quantity=1),
            order(quantity=2),
            order(quantity=9, seller_id="s"),
            order(time="01-Aug-2024", quantity=9),
            order(time="02-Aug-2024", quantity=4),
        ],
    )
    assert collect_by_key(
        oversold, "order_id", "available_qty", "demand_qty", "short_qty"
    ) == {
        4: (5, 7, 2),
        1: (5, 11, 4),
        7: (3, 4, 1),
    }
