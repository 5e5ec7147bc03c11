"""Immutable job settings, validated on construction before any data is read."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

TIER_1 = "TIER_1_HIGH_INTENT"
TIER_2 = "TIER_2_WARM"
TIER_3 = "TIER_3_BROWSER"
TIER_4 = "TIER_4_LOW_SIGNAL"

# Inclusive score decile range for each activation tier, highest tier first.
TIER_DECILES = {TIER_1: (9, 10), TIER_2: (7, 8), TIER_3: (4, 6), TIER_4: (1, 3)}
TIERS = tuple(TIER_DECILES)

# Visitors without a tier have either already converted or have too little activity to score.
CONVERTED = "CONVERTED"
UNSCORED = "UNSCORED"
INTENT_LEVELS = (CONVERTED, *TIERS, UNSCORED)

# Attribution window: days after a visit or ad click during which the ad platform credits a conversion.
LOOKBACK_DAYS = 14


class SettingsError(ValueError):
    """Raised when a setting is out of range or conflicts with another setting."""


def require(condition: bool, message: str) -> None:
    """Raise a ``SettingsError`` with ``message`` unless ``condition`` holds."""
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class DateRange:
    """Inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        require(
            self.start <= self.end,
            f"date range ends ({self.end}) before it starts ({self.start})",
        )

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def days(self, step: int = 1) -> list[date]:
        """Return the dates in the range at intervals of ``step`` days, beginning with ``start``."""
        return [
            self.start + timedelta(n)
            for n in range(0, (self.end - self.start).days + 1, step)
        ]


@dataclass(frozen=True)
class HoldoutSplit:
    """Time-based split into a scoring window and a later holdout window in which purchases are observed."""

    scoring: DateRange
    holdout: DateRange

    def __post_init__(self) -> None:
        require(
            self.scoring.end < self.holdout.start,
            "the holdout window must start after the scoring window ends; an overlap leaks the outcome",
        )

    @classmethod
    def at(
        cls, cutoff: date, scoring_days: int = 20, holdout_days: int = 10
    ) -> "HoldoutSplit":
        """Create a split whose holdout window starts on ``cutoff``."""
        return cls(
            DateRange(cutoff - timedelta(scoring_days), cutoff - timedelta(1)),
            DateRange(cutoff, cutoff + timedelta(holdout_days - 1)),
        )


@dataclass(frozen=True)
class RunSchedule:
    """Daily scoring schedule. Each run covers ``window_days`` days, ending ``lag_days`` before the run date."""

    runs: DateRange
    window_days: int = 30
    lag_days: int = 2

    def __post_init__(self) -> None:
        require(self.window_days >= 1, "window_days must be at least 1")
        require(self.lag_days >= 0, "lag_days must not be negative")

    def window(self, as_of: date) -> DateRange:
        """Return the session date range scored by the run on ``as_of``."""
        end = as_of - timedelta(self.lag_days)
        return DateRange(end - timedelta(self.window_days - 1), end)

    @property
    def session_dates(self) -> DateRange:
        """The session date range covering all scheduled runs."""
        return DateRange(
            self.window(self.runs.start).start, self.window(self.runs.end).end
        )


@dataclass(frozen=True)
class DailyRunTiming:
    """Settings for deriving the local run time, scoring window and trailing holdout from a run date."""

    hour: int = 6
    time_zone: str = "Europe/Stockholm"
    window_days: int = 30
    lag_days: int = 2
    holdout_days: int = 10

    def __post_init__(self) -> None:
        require(0 <= self.hour <= 23, "hour must be from 0 to 23")
        require(self.lag_days >= 0, "lag_days must not be negative")
        require(
            1 <= self.holdout_days < self.window_days,
            "the holdout must take some of the window's days, not all",
        )

    def run_at(self, run_date: date) -> datetime:
        """Return the timezone-aware scheduled time for ``run_date``."""
        try:
            return datetime.combine(run_date, time(self.hour), ZoneInfo(self.time_zone))
        except ZoneInfoNotFoundError as error:
            raise SettingsError(f"unknown time zone {self.time_zone!r}") from error

    def window(self, run_date: date) -> DateRange:
        """Return the scoring window for ``run_date``."""
        return RunSchedule(
            DateRange(run_date, run_date), self.window_days, self.lag_days
        ).window(run_date)

    def split(self, run_date: date) -> HoldoutSplit:
        """Split the run's window, reserving the last ``holdout_days`` days as the holdout."""
        cutoff = self.window(run_date).end - timedelta(self.holdout_days - 1)
        return HoldoutSplit.at(
            cutoff, self.window_days - self.holdout_days, self.holdout_days
        )


@dataclass(frozen=True)
class Signal:
    """A scoring input, defined as a visitor feature divided by ``unit``."""

    label: str
    feature: str
    unit: int = 1


# Scoring signals in summation order, keyed by their names in the settings registry.
SIGNALS = {
    "product_detail_view": Signal("view", "product_detail_views"),
    "add_to_cart": Signal("cart", "add_to_cart_events"),
    "checkout_initiation": Signal("checkout", "checkout_initiations"),
    "unique_products_viewed": Signal("product", "unique_products_viewed"),
    "session_count": Signal("session", "session_count"),
    "time_on_site_min": Signal("minute", "total_time_on_site_sec", unit=60),
    "bounce_penalty": Signal("bounce", "bounce_rate"),
}


@dataclass(frozen=True)
class ScoreModel:
    """Scoring model that sums ``min(signal, cap) * weight`` over all weighted signals.

    ``purchase_measure`` is the feature that identifies converted visitors, who are excluded from scoring:
    ``completed_purchases`` counts purchase hits, while ``total_transactions`` uses the session totals.
    """

    weights: Mapping[str, float]
    caps: Mapping[str, float] = field(default_factory=dict)
    purchase_measure: str = "completed_purchases"

    def __post_init__(self) -> None:
        require(bool(self.weights), "a score model needs at least one weight")
        for name, value in (*self.weights.items(), *self.caps.items()):
            require(
                name in SIGNALS,
                f"unknown signal {name!r}; choose from {', '.join(SIGNALS)}",
            )
            require(math.isfinite(value), f"weight and cap of {name} must be finite")
        require(
            self.purchase_measure in ("completed_purchases", "total_transactions"),
            f"unknown purchase measure {self.purchase_measure!r}",
        )

    @property
    def uses_products(self) -> bool:
        """Whether the model requires the product arrays, the largest part of a session record."""
        return "unique_products_viewed" in self.weights

    def without_caps(self, *names: str) -> "ScoreModel":
        """Return a copy of the model with the named signals uncapped."""
        return replace(
            self,
            caps={name: cap for name, cap in self.caps.items() if name not in names},
        )


# Default lead score weights and caps. The maximum raw score is 307.
FULL_MODEL = ScoreModel(
    weights={
        "product_detail_view": 3,
        "add_to_cart": 8,
        "checkout_initiation": 15,
        "unique_products_viewed": 2,
        "session_count": 4,
        "time_on_site_min": 1,
        "bounce_penalty": -5,
    },
    caps={
        "product_detail_view": 20,
        "add_to_cart": 10,
        "checkout_initiation": 5,
        "unique_products_viewed": 15,
        "session_count": 8,
        "time_on_site_min": 30,
    },
)

# Model for the upload audience. It excludes unique products viewed, so it never reads the product arrays.
EXPORT_MODEL = ScoreModel(
    weights={
        name: value
        for name, value in FULL_MODEL.weights.items()
        if name != "unique_products_viewed"
    },
    caps={
        name: value
        for name, value in FULL_MODEL.caps.items()
        if name != "unique_products_viewed"
    },
    purchase_measure="total_transactions",
)

# Model for the validation reports: add-to-cart and checkout signals only, uncapped.
SLIM_MODEL = ScoreModel(
    weights={"add_to_cart": 8, "checkout_initiation": 15},
    purchase_measure="total_transactions",
)

MODELS = {"full": FULL_MODEL, "export": EXPORT_MODEL, "slim": SLIM_MODEL}


@dataclass(frozen=True)
class ExportSettings:
    """Settings for exporting scored visitors as offline conversions."""

    conversion_name: str = "Predictive Lead Score - Tier 1"
    currency: str = "USD"
    multiplier: float = 1.0
    minimum_tier: str = TIER_1

    def __post_init__(self) -> None:
        require(bool(self.conversion_name), "conversion_name must not be empty")
        require(bool(self.currency), "currency must not be empty")
        require(
            0 <= self.multiplier < math.inf,
            "multiplier must be finite and not negative",
        )
        require(
            self.minimum_tier in TIERS, f"unknown minimum tier {self.minimum_tier!r}"
        )


@dataclass(frozen=True)
class DeliveryPolicy:
    """Batch size, retry and exponential backoff settings for conversion uploads.

    Receipts are persisted roughly every ``requests_per_wave`` requests. ``senders`` limits the number of concurrent
    upload tasks and defaults to the cluster's parallelism.
    """

    request_rows: int = 2000
    max_retries: int = 3
    base_backoff_ms: int = 500
    requests_per_wave: int = 5_000
    senders: int | None = None

    def __post_init__(self) -> None:
        require(self.request_rows >= 1, "request_rows must be at least 1")
        require(self.max_retries >= 0, "max_retries must not be negative")
        require(self.base_backoff_ms >= 0, "base_backoff_ms must not be negative")
        require(self.requests_per_wave >= 1, "requests_per_wave must be at least 1")
        require(self.senders is None or self.senders >= 1, "senders must be at least 1")


@dataclass(frozen=True)
class Route:
    """Activation destination, conversion name and bid adjustment limits for a tier."""

    destination: str
    conversion_name: str | None = None
    min_bid_pct: int | None = None
    max_bid_pct: int | None = None

    def __post_init__(self) -> None:
        require(bool(self.destination), "destination must not be empty")
        if self.min_bid_pct is not None and self.max_bid_pct is not None:
            require(
                self.min_bid_pct <= self.max_bid_pct,
                "min_bid_pct must not exceed max_bid_pct",
            )


# Default activation channel for each tier. The lowest tier has none and is never activated.
DEFAULT_ROUTES = {
    TIER_1: Route("upload", "Predictive Lead Score - Tier 1", max_bid_pct=20),
    TIER_2: Route(
        "retargeting", "Predictive Lead Score - Tier 2", min_bid_pct=5, max_bid_pct=10
    ),
    TIER_3: Route("awareness", min_bid_pct=-10),
}


@dataclass(frozen=True)
class UpliftScenario:
    """Business case assumptions: top-tier capture rates (per thousand), exchange rate and CPA reduction."""

    capture_permille: tuple[int, ...] = (3, 10, 50)
    sek_per_usd: float = 10.5
    cpa_cut: float = 0.2

    def __post_init__(self) -> None:
        require(bool(self.capture_permille), "give at least one capture rate")
        require(
            all(0 <= rate <= 1000 for rate in self.capture_permille),
            "capture rates go from 0 to 1000",
        )
        require(
            0 < self.sek_per_usd < math.inf, "sek_per_usd must be finite and above 0"
        )
        require(0 <= self.cpa_cut <= 1, "cpa_cut must be a share from 0 to 1")


@dataclass(frozen=True)
class StreamTriggerSettings:
    """Trigger settings for a streaming query with a file source.

    By default the query processes all available files in one batch and stops. ``max_files`` limits the files per
    micro-batch. Setting ``every`` to a trigger interval such as ``"1 minute"`` keeps the query running.
    """

    every: str | None = None
    max_files: int | None = None

    def __post_init__(self) -> None:
        require(
            self.max_files is None or self.max_files >= 1,
            "max_files must be at least 1",
        )


# Default date ranges, used when the caller does not specify any.
DEFAULT_WINDOW = DateRange(date(2017, 4, 1), date(2017, 4, 30))
DEFAULT_SPLIT = HoldoutSplit.at(date(2017, 4, 21))
DEFAULT_SCHEDULE = RunSchedule(DateRange(date(2017, 4, 1), date(2017, 6, 2)))
