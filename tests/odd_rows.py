"""Generate small extracts full of edge cases. All names, contact details and text are synthetic.

Values are sampled from small pools to produce key collisions, timestamps that tie or fall exactly
on a boundary, and frequent nulls in nullable columns.
"""

import hashlib
import random
from datetime import date, datetime, timedelta

from tests.support import CODES

SKUS = ["A", "A", "B", "C", "D", "a", "UNKNOWN", "GONE"]
CUSTOMERS = ["9999", "9999", "C1", "C1", "C2", "C10", " c1", "nobody"]
SELLERS = ["N1", "N1", "N2", "N3", "N10", "T1", "T2", "stranger"]
VISITORS = ["v1", "v1", "v2", ""]
WORDS = ["Red", "crème", "KETTLE", "kettles", "lamp", "k9", "木椅", "★", "pro"]
NAME_WORDS = [
    "Ada",
    "BO",
    "cy",
    "Zoë",
    "flat",
    "1",
    "2b",
    "elm",
    "road",
    "lane",
    "town",
    "990",
]
EMAILS = [
    "till@shop.example",
    " Till@Shop.Example",
    "zoë@post.example",
    "@",
    "a b@c",
    "",
    "none",
]
PHONES = ["2031470106", "00999 (20314) 70106", "+999 2031470107", "12345", " "]
STATUSES = ["CNL", " cancelled ", "DLV", "delivered", "DLV", "NEW", "VOID", "", "??"]
AMOUNTS = [0.0, 0.01, 0.05, 10.0, 59.0, 118.0, 999.99, -5.0]
QUANTITIES = [-2, 0, 0, 1, 2, 7]
SHOP_EVENTS = [
    "PRODUCT_VIEW",
    "ADD_TO_CART",
    "CART_ADD",
    "CHECKOUT_INIT",
    "PURCHASE",
    "cart_add",
]
AD_EVENTS = [
    *("VIEW", "CHAT", "CHAT_START", "PHN_REVEAL", "OFFER_MADE", "OFFER_ACC"),
    *("SELLER_REPLY", "SELLER_SOLD", "REPORTED", "MODERATED"),
]
ORDER_EVENTS = [
    *("CAPTURED", "REFUNDED", "PICKED_UP", "PICKED_UP"),
    *("DELIVERED", "DELIVERED", "BOPIS_READY", "BOPIS_COLLECTED"),
]
DAYS = [(2024, 8, 8)] * 6 + [
    (2024, 8, 29),
    (2024, 8, 1),
    (2024, 1, 1),
    (2024, 9, 15),
    (2025, 1, 1),
]
HOURS = [-2, 0, 0, 2, 24, 36, 72, 73, 120]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every source table, keyed by table name."""
    rng = random.Random(seed)

    def nullable(values):
        return None if rng.random() < 0.12 else rng.choice(values)

    def random_array(make_element):
        return nullable(
            [[nullable([make_element()]) for _ in range(rng.randint(0, 3))]]
        )

    def random_text(words, max_words):
        separator = rng.choice([" ", ", ", "-"])
        return nullable([separator.join(rng.sample(words, rng.randint(0, max_words)))])

    def random_timestamp(micros=(0, 0, 0, 500_000)):
        offset = timedelta(
            hours=rng.choice(HOURS), seconds=rng.choice([-1, 0, 0, 0, 1])
        )
        return datetime(*rng.choice(DAYS), microsecond=rng.choice(micros)) + offset

    def random_timestamp_string():
        utc = random_timestamp(micros=[0])
        local = utc + timedelta(hours=5, minutes=30)
        parseable = [
            str(int((utc - datetime(1970, 1, 1)).total_seconds())),
            f" {utc:%Y-%m-%dt%H:%M:%S}z ",
            f"{local:%Y-%m-%dT%H:%M:%S}+05:30",
            f"{local:%Y-%m-%d %H:%M:%S}",
            f"{local:%Y.%m.%d %H:%M}",
            f"{local.day}/{local.month}/{local:%Y %H:%M}",
            f"{utc:%d-%b-%Y}".upper(),
        ]
        return nullable([*parseable, rng.choice([" ", "n/a", "31/02/2024 10:00"])])

    def random_contact_hash(contacts):
        digest = hashlib.md5(rng.choice(contacts).encode()).hexdigest()
        return nullable([digest, f" {digest.upper()}"])

    def mostly_null(values):
        return rng.choice(values) if rng.random() < 0.3 else None

    def add_duplicates(records):
        return records + rng.choices(records, k=len(records) // 4)

    def make_account(account_ids, source_systems):
        return dict(
            account_id=rng.choice(account_ids),
            source_system=rng.choice(source_systems),
            account_name=random_text(NAME_WORDS[:4], 3),
            address=random_text(NAME_WORDS, 12),
            email=mostly_null(EMAILS),
            phone=mostly_null(PHONES),
            loyalty_card_number=mostly_null(["L1", " L1 ", "L2", " "]),
            loyalty_tier=nullable(["BASIC", "PLUS"]),
            email_hash=random_contact_hash(
                ["till@shop.example", "zoë@post.example", ""]
            ),
            phone_hash=random_contact_hash(["+9992031470106", "+9992031470107", ""]),
            is_flagged=nullable([True, False, False]),
            changed_at=random_timestamp(),
            received_at=datetime(2024, rng.choice([3, 4, 7, 8]), 1),
        )

    def make_web_event(event_id):
        site = rng.choice(["SHOP", "SHOP", "CLASSIFIED"])
        return dict(
            event_id=event_id,
            site=site,
            session_id=nullable([f"s{session}" for session in range(70)]),
            visitor_id=nullable(VISITORS),
            customer_id=nullable(CUSTOMERS),
            utm_campaign=nullable(["BTS2024", "BTS2024", "bts2024", "NONE"]),
            device_type=nullable(["APP", "MOBILE"]),
            event_type_code=nullable(SHOP_EVENTS if site == "SHOP" else AD_EVENTS),
            sku=nullable(SKUS),
            listing_id=nullable(range(70)),
            event_ts=random_timestamp(),
        )

    snapshot_keys = {
        (node, rng.choice("ABC"), date(2024, 7, 28) + timedelta(days=rng.randrange(36)))
        for node in rng.choices(["S1", "S2", "S3", "W1", "W2"], [8, 4, 1, 4, 2], k=160)
    }
    other_customers = [f"C{i}" for i in range(3, 70)]
    return {
        "ref_codes": [
            *CODES,
            dict(
                code_id=99,
                code_set="DELIVERY_METHOD",
                code="BOPIS",
                canonical_code="BOPIS",
                sla_max_days=2,
            ),
        ],
        "pc_products": [
            dict(
                sku=rng.choice("ABCDEFGH"),
                product_name=random_text(WORDS, 4),
                category_code=nullable(["KETTLE", "KITCHEN", "UNLISTED"]),
                standard_cost=nullable(AMOUNTS),
                changed_at=random_timestamp(),
            )
            for _ in range(30)
        ],
        "account_records": [
            *(
                make_account(CUSTOMERS[:6] * 5 + other_customers, ["EC", "POS"])
                for _ in range(130)
            ),
            *(
                make_account([*SELLERS[:7], *other_customers[:9]], ["TS", "NL"])
                for _ in range(40)
            ),
        ],
        "ec_orders": [
            dict(
                customer_id=nullable(CUSTOMERS),
                session_id=nullable(["s1", "s2", ""]),
                visitor_id=nullable(VISITORS),
                seller_id=nullable(SELLERS),
                placed_time=random_timestamp_string(),
                order_status=nullable(STATUSES),
                promo_code=nullable(["", "  ", " TERM15"]),
                delivery_method=nullable(["BOPIS", "BOPIS", "bopis", "EXPRESS"]),
                subtotal_excl_tax=nullable(AMOUNTS),
                order_lines=random_array(
                    lambda: dict(
                        sku=nullable(SKUS),
                        quantity=nullable(QUANTITIES),
                        line_subtotal_excl_tax=nullable(AMOUNTS),
                    )
                ),
                status_history=random_array(
                    lambda: dict(
                        status=nullable(STATUSES),
                        status_epoch=nullable([1723075200, 1723082400]),
                    )
                ),
            )
            for _ in range(90)
        ],
        "pos_transactions": [
            dict(
                store_id=nullable(["S1", "S2", "S3", "S4", "S5"]),
                txn_time=random_timestamp_string(),
                status_code=nullable(STATUSES),
                customer_id=nullable(CUSTOMERS),
                loyalty_card_number=nullable(["L1", ""]),
                total_incl_tax=nullable(AMOUNTS),
                tax_amount=nullable([None, 0.0, 18.0]),
                txn_lines=random_array(
                    lambda: dict(
                        sku=nullable(SKUS),
                        quantity=nullable(QUANTITIES),
                        unit_price=nullable(AMOUNTS),
                        discount_amount=nullable(AMOUNTS),
                        line_total=nullable(AMOUNTS),
                    )
                ),
            )
            for _ in range(80)
        ],
        "order_events": add_duplicates(
            [
                dict(
                    event_id=i,
                    source_system=rng.choice(["PG", "DC", "DC"]),
                    order_ref=nullable([f"EC-{i // 4}"] * 8 + [f" ec-{i // 4} ", " "]),
                    event_type=nullable(ORDER_EVENTS),
                    event_time=random_timestamp_string(),
                    shipment_id=nullable([i // 8]),
                    carrier_code=nullable(["FAST", "slow"]),
                    amount=nullable(AMOUNTS),
                )
                for i in range(340)
            ]
        ),
        "rr_returns": [
            dict(
                order_id=nullable([None, rng.randrange(100)]),
                txn_id=nullable(range(90)),
                sku=nullable(SKUS),
                paid_amount=nullable(AMOUNTS),
                return_channel=nullable(["STORE", "store", "COURIER"]),
                request_time=random_timestamp_string(),
                receipt_time=random_timestamp_string(),
                inspection_status=nullable(["PENDING", "pending", "PASSED"]),
                condition_on_receipt=nullable(["OPENED", "NEW"]),
                restocked_as_condition=nullable(["NEW", "OPEN_BOX"]),
                restocked_qty=nullable(QUANTITIES),
                refunds=random_array(
                    lambda: dict(
                        refund_amount=nullable(AMOUNTS),
                        refunded_at=nullable([random_timestamp()]),
                    )
                ),
            )
            for _ in range(70)
        ],
        "customer_feedback": [
            dict(
                kind=rng.choice(["REVIEW", "CASE", "CASE", "OTHER"]),
                customer_id=nullable(CUSTOMERS[:3]),
                order_id=nullable([1, 2, rng.randrange(100)]),
                sku=nullable(SKUS),
                created_time=random_timestamp_string(),
                stars=nullable([0, 1, 4, 5, 6]),
                is_verified_purchase=nullable([True, True, False]),
                category=nullable(["LATE", "UNKNOWN"]),
                is_duplicate_flag=nullable([True, False]),
                canonical_case_ref=mostly_null([1, 500]),
            )
            for _ in range(120)
        ],
        "inventory_movements": add_duplicates(
            [
                dict(
                    movement_id=i // 2,
                    node_type=["STORE", "WAREHOUSE"][i % 2],
                    node_id=rng.choice(["S1", "S2", "W1"]),
                    sku=nullable(SKUS),
                    movement_type=nullable(
                        ["PICK", " pck", "RCVD", "ret", "DMG", "", "ADJ"]
                    ),
                    quantity=nullable([0, 1, 5]),
                    reference_number=nullable(["", " ", "EC-1"]),
                    moved_at=random_timestamp(),
                )
                for i in range(200)
            ]
        ),
        "inventory_snapshots": add_duplicates(
            [
                dict(
                    node_id=node,
                    node_type="STORE" if node.startswith("S") else "WAREHOUSE",
                    sku=sku,
                    snapshot_date=day,
                    physical_qty=nullable(QUANTITIES),
                    sellable_qty=nullable(QUANTITIES),
                    atp_qty=nullable(QUANTITIES),
                    owner_seller_id=mostly_null(["T1", ""]),
                )
                for node, sku, day in sorted(snapshot_keys)
            ]
        ),
        "listings": [
            dict(
                site=rng.choice(["CLASSIFIED", "CLASSIFIED", "MARKETPLACE"]),
                seller_id=nullable(SELLERS),
                sku=nullable(SKUS),
                title=random_text(WORDS, 4),
                asking_price=nullable(AMOUNTS),
                image_hash=nullable(["h", "h", "H", "", f"own{rng.randrange(20)}"]),
                status_code=nullable(
                    ["ACTIVE", "ACTIVE", "SOLD", "EXPIRED", "REMOVED"]
                ),
                relist_count=nullable([0, 0, 2]),
                created_at=random_timestamp(),
                closed_at=nullable([None, random_timestamp()]),
            )
            for _ in range(90)
        ],
        "web_events": add_duplicates([make_web_event(i) for i in range(360)]),
    }
