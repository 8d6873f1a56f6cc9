"""Seat assignments, pricing and utilization for the company's AI tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    substring_index,
    translate,
    trunc,
    when,
)

from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.functions.rules import first_match
from tallyhouse.functions.text import capitalize_words, surrogate_key
from tallyhouse.ingest.sheets import read_sheet_entries
from tallyhouse.operators.history import snapshots_to_history
from tallyhouse.operators.intervals import expand_months
from tallyhouse.operators.joins import keep_matching, lookup
from tallyhouse.operators.ranking import latest_by_key, latest_snapshot
from tallyhouse.session import stage
from tallyhouse.settings import Settings
from tallyhouse.sources.sheets import ALIASES, LINE_ORDER, MEMBERS, USAGE
from tallyhouse.warehouse import Warehouse, model

# Change types relative to the previous seat version, in priority order.
CHANGE_TYPES = {
    "removed": "NOT is_present",
    "added": "version_no = 1",
    "seat_tier_changed": "tier IS DISTINCT FROM previous.tier",
    "status_changed": "status IS DISTINCT FROM if(previous.is_present, previous.status, 'removed')",
    "role_changed": "role IS DISTINCT FROM previous.role",
    "unchanged": "true",
}


@model
def email_aliases(wh: Warehouse) -> DataFrame:
    """Return the lowercased mapping from alternate to canonical emails for each system."""
    return read_sheet_entries(wh, ALIASES).selectExpr(
        "lower(system) AS system",
        "lower(alternate_email) AS alternate_email",
        "lower(canonical_email) AS canonical_email",
        "person",
    )


def resolve_aliases(df: DataFrame, aliases: DataFrame, system: str) -> DataFrame:
    """Resolve ``email`` to its canonical form (non-recursively) and add ``source_email`` and the alias's ``person``."""
    mapping = (
        aliases.filter(col("system") == system)
        .drop("system")
        .withColumnRenamed("alternate_email", "source_email")
    )
    resolved = lookup(
        df.withColumn("source_email", lower("email")), mapping, "source_email"
    )
    return resolved.withColumn(
        "email", coalesce("canonical_email", "source_email")
    ).drop("canonical_email")


@model
def member_snapshots(wh: Warehouse) -> DataFrame:
    """Return one row per member and export. Without an alias, the display name is derived from the email."""
    entries = read_sheet_entries(wh, MEMBERS, *LINE_ORDER, *MEMBERS.columns).dropna(
        subset=["email", "export_date"]
    )
    members = resolve_aliases(entries, email_aliases(wh), wh.settings.seat_system)
    name_from_email = capitalize_words(
        translate(substring_index("source_email", "@", 1), ".", " ")
    )
    return (
        latest_by_key(members, ["email", "export_date"], LINE_ORDER)
        .withColumn("display_name", coalesce("person", name_from_email))
        .selectExpr(
            "email",
            "export_date",
            "source_email",
            "display_name",
            "member_name",
            "role",
            "lower(status) AS status",
            "lower(tier) AS tier",
            "lower(status) <=> 'active' AS is_active",
        )
    )


@model
def member_exports(wh: Warehouse) -> DataFrame:
    """Materialize ``member_snapshots`` for the models that need both its rows and its export dates."""
    return (
        member_snapshots(wh)
        if wh.publishes(member_snapshots)
        else stage(member_snapshots(wh))
    )


@model
def current_members(wh: Warehouse) -> DataFrame:
    """Return the members in the latest export, with the date of the first export they appeared in."""
    exports = member_exports(wh)
    first_seen = exports.groupBy("email").agg(
        F.min("export_date").alias("first_export_date")
    )
    return (
        latest_snapshot(exports, "export_date")
        .join(first_seen, "email")
        .selectExpr(
            "email",
            "export_date",
            "first_export_date",
            "display_name",
            "role",
            "status",
            "tier",
            "is_active",
        )
    )


@model
def seat_usage(wh: Warehouse) -> DataFrame:
    """Return the usage report rows with emails resolved to their canonical form."""
    entries = read_sheet_entries(wh, USAGE, *LINE_ORDER, *USAGE.columns)
    usage = resolve_aliases(entries, email_aliases(wh), wh.settings.seat_system)
    return usage.selectExpr(
        *LINE_ORDER,
        "email",
        "source_email",
        *(name for name in USAGE.columns if name != "email")
    )


@model
def seat_history(wh: Warehouse) -> DataFrame:
    """Build an SCD Type 2 history of role, status and tier. Members missing from an export are marked as removed."""
    versions = snapshots_to_history(
        member_exports(wh),
        "email",
        "export_date",
        tracked=["role", "status", "tier"],
        carried=["display_name"],
    )
    is_billed = expr("status = 'active' AND tier IN ('standard', 'premium')")
    return versions.select(
        "email",
        "version_no",
        surrogate_key("email", "version_no", "valid_from").alias("version_id"),
        "valid_from",
        "valid_to",
        "last_observed",
        "display_name",
        "role",
        expr("if(is_present, status, 'removed') AS status"),
        "tier",
        first_match(
            (condition, name) for name, condition in CHANGE_TYPES.items()
        ).alias("change_type"),
        when(is_billed, _seat_price(wh.settings))
        .otherwise(0)
        .cast(MONEY_TYPE)
        .alias("price_chf"),
    )


@model
def seat_months(wh: Warehouse) -> DataFrame:
    """Return one seat per member and fully or partly active month, priced at that month's last active tier."""
    run_month = wh.settings.run_month
    active = seat_history(wh).filter("status = 'active'")
    active_months = expand_months(
        active, "valid_from", coalesce("valid_to", lit(run_month)), last=run_month
    )
    seats = active_months.select(
        "email",
        "month_date",
        "version_no",
        "display_name",
        expr("if(tier = 'premium', 'premium', 'basic') AS seat_tier"),
        _seat_price(wh.settings).alias("price_chf"),
    )
    return latest_by_key(seats, ["email", "month_date"], ["version_no"])


@model
def seat_utilization(wh: Warehouse) -> DataFrame:
    """Join seats to usage for months with a usage report, labeling each row ``used``, ``idle`` or ``no_seat``."""
    usage = (
        seat_usage(wh)
        .dropna(subset=["email", "period_start"])
        .groupBy("email", trunc("period_start", "month").alias("month_date"))
        .agg(F.sum("requests").alias("requests"), F.sum("spend_usd").alias("spend_usd"))
    )
    finding = first_match(
        [("seat_tier IS NULL", "no_seat"), ("requests > 0", "used")], default="idle"
    )
    return (
        keep_matching(seat_months(wh), usage, "month_date")
        .join(usage, ["email", "month_date"], "full")
        .fillna(0, ["requests", "spend_usd"])
        .select(
            "email",
            "month_date",
            "seat_tier",
            "price_chf",
            "requests",
            "spend_usd",
            finding.alias("finding"),
        )
    )


def _seat_price(settings: Settings) -> Column:
    price = when(col("tier") == "premium", settings.premium_seat_chf).otherwise(
        settings.standard_seat_chf
    )
    return price.cast(MONEY_TYPE)
