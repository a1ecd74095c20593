"""Declared schemas of the source extracts. Columns ending in ``_time`` are timestamp strings."""

SOURCE_SCHEMAS = {
    "ref_codes": """
        code_id bigint, code_set string, code string, canonical_code string, code_name string,
        parent_code string, sla_min_days int, sla_max_days int
    """,
    "pc_products": """
        change_id bigint, sku string, product_name string, brand string, category_code string,
        standard_cost decimal(18,2), list_price decimal(18,2), changed_at timestamp
    """,
    "account_records": """
        record_id bigint, account_id string, source_system string, account_name string,
        address string, email string, phone string, loyalty_card_number string,
        loyalty_tier string, email_hash string, phone_hash string, is_flagged boolean,
        changed_at timestamp, received_at timestamp
    """,
    "ec_orders": """
        order_id bigint, order_number string, customer_id string, session_id string,
        visitor_id string, seller_id string, placed_time string, order_status string,
        promo_code string, delivery_method string, subtotal_excl_tax decimal(18,2),
        tax_amount decimal(18,2),
        order_lines array<struct<
            sku: string, quantity: bigint, line_subtotal_excl_tax: decimal(18,2)>>,
        status_history array<struct<status: string, status_epoch: bigint>>
    """,
    "pos_transactions": """
        txn_id bigint, store_id string, txn_time string, status_code string, customer_id string,
        loyalty_card_number string, payment_method string, total_incl_tax decimal(18,2),
        tax_amount decimal(18,2),
        txn_lines array<struct<
            sku: string, quantity: bigint, unit_price: decimal(18,2),
            discount_amount: decimal(18,2), line_total: decimal(18,2)>>
    """,
    "order_events": """
        event_id bigint, source_system string, order_ref string, event_type string,
        event_time string, shipment_id bigint, carrier_code string, payment_method string,
        amount decimal(18,2), received_at timestamp
    """,
    "rr_returns": """
        return_id bigint, order_id bigint, txn_id bigint, sku string, quantity bigint,
        paid_amount decimal(18,2), reason_code string, return_channel string, store_id string,
        request_time string, receipt_time string, inspection_status string,
        condition_on_receipt string, restocked_as_condition string, restocked_qty bigint,
        refunds array<struct<refund_amount: decimal(18,2), refunded_at: timestamp>>
    """,
    "customer_feedback": """
        feedback_id bigint, kind string, customer_id string, order_id bigint, sku string,
        created_time string, channel string, stars int, is_verified_purchase boolean,
        category string, outcome string, is_duplicate_flag boolean, canonical_case_ref bigint,
        body string
    """,
    "inventory_movements": """
        movement_id bigint, node_type string, node_id string, sku string, movement_type string,
        quantity bigint, reference_number string, moved_at timestamp, received_at timestamp
    """,
    "inventory_snapshots": """
        node_id string, node_type string, sku string, snapshot_date date, physical_qty bigint,
        sellable_qty bigint, atp_qty bigint, owner_seller_id string
    """,
    "listings": """
        listing_id bigint, site string, seller_id string, sku string, title string,
        description string, condition_code string, asking_price decimal(18,2), image_hash string,
        status_code string, relist_count int, created_at timestamp, closed_at timestamp
    """,
    "web_events": """
        event_id bigint, site string, session_id string, visitor_id string, customer_id string,
        utm_campaign string, device_type string, event_type_code string, sku string,
        listing_id bigint, offer_amount decimal(18,2), event_ts timestamp, received_at timestamp
    """,
}
