"""The run timestamp and business constants. Models never read the system clock or hard-code business rules."""

import dataclasses
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class Settings:
    """Run configuration and business parameters for a job."""

    # The run timestamp. A fixed default keeps results reproducible; scheduled runs override it.
    now: datetime = datetime(2026, 7, 5, 18, tzinfo=UTC)
    local_zone: str = "Europe/Zurich"

    # Ingestion
    history_start: datetime = datetime(2026, 1, 1, tzinfo=UTC)
    crm_lookback_days: int = 14
    bank_lookback_days: int = 31
    crm_run_time: time = time(5, 30)
    crm_object_types: Sequence[str] = (
        "contacts",
        "deals",
        "line_items",
        "licences",
        "commissions",
    )
    credential_names: Sequence[str] = (
        "authorization",
        "hapikey",
        "access_token",
        "token",
    )
    bank_page_cap: int = 100
    stale_load_hours: int = 26
    freshness_warn_hours: int = 36
    freshness_error_hours: int = 72
    skipped_erp_tables: Sequence[str] = ("ir_attachment", "mail_message")
    dropped_erp_columns: Sequence[str] = (
        "res_users.password",
        "sale_order.access_token",
        "quality_check.picture",
    )
    # Also drop every ERP column whose name contains a match for this regex, e.g. "(?i)secret|token$".
    dropped_erp_pattern: str | None = None

    # Supply chain
    home_company: int = 1
    retired_company: int = 8
    main_warehouse_path: str = "1/7/"
    intercompany_customer: str = "Group Subsidiary Corp."
    max_bom_depth: int = 15
    units_built_per_week: int = 18
    horizon_weeks: int = 6
    high_spend_chf: float = 66729.06
    high_complexity: float = 7
    extreme_cost_ratio: float = 20
    reliable_coverage: float = 0.6
    # Cost backfill dates, as days before the run date.
    cost_backfill_offsets: Sequence[int] = (21, 14, 11, 7, 0)

    # Revenue
    recurring_types: Sequence[str] = (
        "Platform",
        "Sensor",
        "Maintenance",
        "Care",
        "CarePlus",
        "Pilot",
    )
    renamed_types: Mapping[str, str] = field(
        default_factory=lambda: {"Legacy": "Pilot"}
    )
    first_revenue_month: date = date(2020, 1, 1)
    last_revenue_month: date = date(2030, 12, 1)
    commission_year: str = "2026"
    hardware_types: Sequence[str] = ("Drone", "Payload")

    # Spend
    chf_rates: Mapping[str, float] = field(
        default_factory=lambda: {"CHF": 1.0, "USD": 0.84, "EUR": 0.94, "GBP": 1.10}
    )
    seat_system: str = "seats"
    standard_seat_chf: float = 25
    premium_seat_chf: float = 125
    seat_billing_day: int = 16
    pooled_payer: str = "Quillon Varnaskel"
    pooled_vendor: str = "Zephrax"

    def __post_init__(self):
        if self.now.tzinfo is None or self.history_start.tzinfo is None:
            raise ValueError("Times in the settings need a zone or an offset")

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Read settings from a TOML file whose keys are field names; omitted fields keep their defaults."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    def at(self, now: datetime) -> "Settings":
        """Return a copy with the run timestamp set to ``now``."""
        return dataclasses.replace(self, now=now)

    def on(self, day: date) -> "Settings":
        """Return a copy with the run timestamp set to local noon on ``day``."""
        return self.at(datetime.combine(day, time(12), ZoneInfo(self.local_zone)))

    @property
    def run_day(self) -> date:
        return self.now.astimezone(ZoneInfo(self.local_zone)).date()

    @property
    def run_week(self) -> date:
        return monday_of(self.run_day)

    @property
    def run_month(self) -> date:
        return self.run_day.replace(day=1)

    @property
    def cost_backfill_days(self) -> list[date]:
        return sorted(
            self.run_day - timedelta(days=days) for days in self.cost_backfill_offsets
        )

    @property
    def supply_day(self) -> date:
        """The supply snapshot date: the run date, or the following Monday for a Sunday run."""
        return self.run_day + timedelta(days=self.run_day.isoweekday() == 7)

    @property
    def next_crm_run(self) -> datetime:
        todays_run = datetime.combine(self.now.astimezone(UTC), self.crm_run_time, UTC)
        return todays_run if todays_run > self.now else todays_run + timedelta(days=1)


def monday_of(day: date) -> date:
    return day - timedelta(days=day.weekday())
