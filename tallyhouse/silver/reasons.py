"""Reason codes written to ``anomaly_reason_code`` for flagged rows."""

# Structural anomalies, each with a single well-defined correction.
CANCELLED_IN_REVENUE = "CANCELLED_ORDER_IN_REVENUE"
CAPTURED_AFTER_CANCELLATION = "PAYMENT_CAPTURED_AFTER_CANCELLATION"
TAX_BASIS_MISMATCH = "TAX_SHIPPING_INCLUSION_MISMATCH"
SELLER_DECLARED_SALE = "CLASSIFIED_SOLD_AS_CONFIRMED_REVENUE"
PHANTOM_ATP = "ATP_MISMATCH_WEBSITE_VS_WAREHOUSE"
NEGATIVE_STOCK = "NEGATIVE_ATP"
UNINSPECTED_RESTOCK = "RETURNED_STOCK_COUNTED_BEFORE_INSPECTION"
MISSING_SNAPSHOT = "MISSING_INVENTORY_SNAPSHOT_DAY"
WRONG_PRODUCT = "SKU_MAPPED_TO_DIFFERENT_PRODUCTS"
OPEN_BOX_AS_NEW = "OPEN_BOX_SOLD_AS_NEW"
PLACEHOLDER_CUSTOMER = "PLACEHOLDER_CUSTOMER_ID_COLLISION"
RELISTED = "LISTING_SOLD_THEN_RELISTED"
LISTING_RING = "COORDINATED_FAKE_LISTING_RING"
DELIVERED_BEFORE_SHIPPED = "DELIVERED_BEFORE_SHIPPED"
EARLY_REVIEW = "REVIEW_BEFORE_DELIVERY"
DUPLICATE_CASE = "DUPLICATE_COMPLAINT_CASE"

# Ambiguous patterns, classified according to an explicit business rule.
CAMPAIGN_ATTRIBUTION = "CAMPAIGN_ATTRIBUTION_AMBIGUOUS"
REFUND_PERIOD = "PARTIAL_REFUND_PERIOD_AMBIGUOUS"
UNREFERENCED_PICK = "INVENTORY_MOVEMENT_NO_ORDER_REF"
PRODUCT_IDENTITY = "CLASSIFIED_PRODUCT_IDENTITY_AMBIGUOUS"
CUSTOMER_IDENTITY = "CROSS_CHANNEL_IDENTITY_AMBIGUOUS"
ESTIMATED_VALUE = "ESTIMATED_GMV_MODEL_AMBIGUOUS"
PICKUP_UNCONFIRMED = "BOPIS_PICKUP_CONFIRMATION_MISSING"
SELLER_TRUST = "SELLER_TRUST_SCORE_DESIGN_AMBIGUOUS"
