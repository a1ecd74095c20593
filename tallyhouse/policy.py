"""Business settings: the calendar, thresholds, weights and event sets that the jobs apply.

Override any of them with ``dataclasses.replace(DEFAULT_POLICY, ...)`` and pass the result to a
job as ``policy``.
"""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from decimal import Decimal

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Phase:
    """A named, inclusive date range."""

    name: str
    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


@dataclass(frozen=True)
class Calendar:
    """The reporting year and the campaign dates that divide it into phases."""

    first_day: date = date(2024, 1, 1)
    ramp_start: date = date(2024, 8, 1)
    campaign_start: date = date(2024, 8, 8)
    campaign_end: date = date(2024, 8, 28)
    last_trading_day: date = date(2024, 9, 14)
    last_day: date = date(2024, 12, 31)
    fiscal_start_month: int = 4

    @property
    def baseline(self) -> Phase:
        return Phase("BASELINE", self.first_day, self.ramp_start - ONE_DAY)

    @property
    def campaign(self) -> Phase:
        return Phase("CAMPAIGN", self.campaign_start, self.campaign_end)

    @property
    def phases(self) -> tuple[Phase, ...]:
        return (
            self.baseline,
            Phase("RAMP", self.ramp_start, self.campaign_start - ONE_DAY),
            self.campaign,
            Phase("POST", self.campaign_end + ONE_DAY, self.last_day),
        )

    @property
    def trading_phases(self) -> tuple[Phase, ...]:
        """The phases, with the final one ending on the last trading day instead of at year end."""
        return replace(self, last_day=self.last_trading_day).phases


@dataclass(frozen=True)
class TimeFormat:
    """A timestamp format used by a source system.

    ``shape`` is a regular expression that matches the string and ``pattern`` is the Spark datetime
    pattern that parses it. ``zone`` is the assumed time zone, or None if the string includes one.
    """

    shape: str
    pattern: str
    zone: str | None = None


LOCAL_ZONE = "+05:30"

# Timestamp string formats used by the source systems. Epoch seconds are always supported.
SOURCE_TIME_FORMATS = (
    TimeFormat(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)", "yyyy-MM-dd'T'HH:mm:ssXXX"
    ),
    TimeFormat(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "yyyy-MM-dd HH:mm:ss", LOCAL_ZONE),
    TimeFormat(r"\d{4}\.\d\d\.\d\d \d\d:\d\d", "yyyy.MM.dd HH:mm", LOCAL_ZONE),
    TimeFormat(r"\d\d?/\d\d?/\d{4} \d\d:\d\d", "d/M/yyyy HH:mm", LOCAL_ZONE),
    TimeFormat(r"\d\d-[a-z]{3}-\d{4}", "dd-MMM-yyyy", "+00:00"),
)


@dataclass(frozen=True)
class EventSets:
    """Clickstream event types grouped by business category."""

    cart: tuple[str, ...] = ("ADD_TO_CART", "CART_ADD", "ADD_CART")
    checkout: tuple[str, ...] = (
        "CHECKOUT_INIT",
        "CHECKOUT_START",
        "CHECKOUT_INITIATED",
    )
    purchase: tuple[str, ...] = (
        "CHECKOUT_COMPLETE",
        "PURCHASE",
        "ORDER_CONFIRMED",
        "ORDER_PLACED",
    )
    contact: tuple[str, ...] = (
        "CHAT",
        "CHAT_START",
        "PHN_REVEAL",
        "OFFER_MADE",
        "OFFER_ACC",
    )
    # The two published contact rates are defined on the older CHAT code, without CHAT_START.
    contact_rate: tuple[str, ...] = ("CHAT", "PHN_REVEAL", "OFFER_ACC", "OFFER_MADE")
    follow_up: tuple[str, ...] = ("CHAT", "PHN_REVEAL", "OFFER_ACC")


@dataclass(frozen=True)
class Policy:
    """Configurable business rules, as distinct from technical settings."""

    calendar: Calendar = Calendar()
    events: EventSets = EventSets()
    time_formats: tuple[TimeFormat, ...] = SOURCE_TIME_FORMATS

    # Sales and payments.
    tax_rate: Decimal = Decimal("0.18")
    guest_placeholder: str = "9999"
    only_captures_after_cancellation: bool = False

    # Fulfilment and inventory.
    max_clock_drift_hours: int = 72
    assumed_transit_hours: int = 36
    delivery_promise_hours: int = 120
    pick_match_window: timedelta = timedelta(hours=24)

    # Campaign attribution.
    campaign_tag: str = "BTS2024"
    attribution_window: timedelta = timedelta(hours=2)
    attribution_confidence: float = 0.85

    # Identity resolution: the score of each exact-match pass, and the merge and review thresholds.
    phone_country_code: str = "999"
    loyalty_card_score: float = 1.00
    email_score: float = 0.98
    phone_score: float = 0.95
    identity_merge_score: float = 0.90
    identity_review_score: float = 0.70

    # Thresholds for matching classified listing titles to the product catalogue.
    title_match_score: float = 0.75
    title_review_score: float = 0.65

    # Classifieds: each signal's weight as a fraction of the asking price, and the error band.
    signal_weights: tuple[tuple[str, Decimal], ...] = (
        ("SELLER_SOLD", Decimal("0.60")),
        ("OFFER_ACC", Decimal("0.30")),
        ("PHN_REVEAL", Decimal("0.15")),
        ("CHAT_START", Decimal("0.08")),
    )
    estimate_band: Decimal = Decimal("0.35")
    ring_min_sellers: int = 2
    contacts_for_full_engagement: int = 3
    listing_confidence_weights: tuple[tuple[str, float], ...] = (
        ("originality", 0.30),
        ("seller_standing", 0.25),
        ("completeness", 0.15),
        ("engagement", 0.15),
        ("clean_record", 0.15),
    )

    # Seller trust: the weight of each risk signal, and the minimum trust score for each tier.
    seller_risk_weights: tuple[tuple[str, float], ...] = (
        ("cancellation_rate", 0.20),
        ("late_rate", 0.20),
        ("complaint_rate", 0.15),
        ("duplicate_rate", 0.12),
        ("report_rate", 0.10),
        ("return_rate", 0.10),
        ("moderation_rate", 0.08),
        ("unanswered_rate", 0.05),
    )
    trust_tiers: tuple[tuple[str, float], ...] = (
        ("VERIFIED_TRUSTED", 0.85),
        ("STANDARD", 0.65),
        ("UNDER_REVIEW", 0.40),
        ("HIGH_RISK", 0.20),
    )
    risk_bands: tuple[tuple[str, float], ...] = (("HIGH", 0.65), ("MEDIUM", 0.40))


DEFAULT_POLICY = Policy()
