"""Recurring data quality audits of the warehouse's inputs and reports."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, concat_ws, isnotnull, lit

from tallyhouse.ingest.sheets import read_sheet_entries, read_sheet_lines
from tallyhouse.operators.joins import keep_matching, reconcile
from tallyhouse.operators.sets import union_all
from tallyhouse.quality import checks
from tallyhouse.quality.checks import ERROR, WARN, ColumnRule
from tallyhouse.revenue import arr
from tallyhouse.revenue.recognition import frozen_licences, recognize_licences
from tallyhouse.session import run_concurrently
from tallyhouse.sources import sheets
from tallyhouse.supply import erp
from tallyhouse.supply.clear_to_build import NO_TAKE_RATE, clear_to_build_snapshot
from tallyhouse.supply.costing import current_costs
from tallyhouse.supply.erp import CleanTable
from tallyhouse.supply.products import get_product_master
from tallyhouse.supply.stock import PENDING_STATES, done_legs, stock_balances
from tallyhouse.warehouse import Warehouse

STOCK_TOLERANCE = 0.001

COLUMN_RULES = {
    erp.moves: [
        ColumnRule("product_id"),
        ColumnRule("quantity"),
        ColumnRule("is_done"),
        ColumnRule("move_state", ["draft", *PENDING_STATES, "done", "cancel"]),
    ],
    erp.quants: [ColumnRule("quantity")],
    erp.templates: [ColumnRule("product_type", ["consu", "service"])],
    erp.variants: [ColumnRule("product_code")],
    erp.sale_orders: [
        ColumnRule("partner_id"),
        ColumnRule("order_state"),
        ColumnRule("order_state", ["draft", "sent", "sale", "cancel"]),
    ],
    erp.purchase_orders: [
        ColumnRule("partner_id"),
        ColumnRule("order_state"),
        ColumnRule(
            "order_state", ["draft", "sent", "to approve", "purchase", "done", "cancel"]
        ),
    ],
}


@dataclass(frozen=True)
class ForeignKey:
    child: CleanTable
    column: str
    parent: CleanTable
    severity: str = ERROR

    @property
    def name(self) -> str:
        return f"{self.child.model}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey(erp.moves, "product_id", erp.variants),
    ForeignKey(erp.bom_lines, "product_id", erp.variants),
    ForeignKey(erp.bom_lines, "bom_id", erp.boms),
    ForeignKey(erp.variants, "template_id", erp.templates),
    ForeignKey(erp.sale_lines, "order_id", erp.sale_orders),
    ForeignKey(erp.purchase_lines, "order_id", erp.purchase_orders),
    ForeignKey(erp.moves, "transfer_id", erp.transfers, WARN),
    ForeignKey(erp.quants, "location_id", erp.locations, WARN),
    ForeignKey(erp.sale_orders, "partner_id", erp.partners, WARN),
)


def audit_column_rules(wh: Warehouse) -> DataFrame:
    """Return the active ERP rows that violate a not-null or accepted-values rule."""

    def find_violations(table: CleanTable) -> DataFrame:
        violations = checks.find_rule_violations(
            table(wh), table.key, COLUMN_RULES[table]
        )
        return violations.select(lit(table.model).alias("model"), "*")

    names = [
        f"{table.model}.{rule.column}.{rule.name}"
        for table, rules in COLUMN_RULES.items()
        for rule in rules
    ]
    check = concat_ws(".", "model", "column_name", "rule_name")
    return _save_audit_results(
        wh,
        "column_rules",
        union_all(*map(find_violations, COLUMN_RULES)),
        check,
        dict.fromkeys(names, ERROR),
    )


def audit_unique_keys(wh: Warehouse) -> DataFrame:
    """Return duplicate business keys. Keys containing a null are skipped, except for a null ``lot_id`` in stock."""
    members = read_sheet_lines(wh, sheets.MEMBERS, "email", "export_date")
    planning = read_sheet_lines(wh, sheets.PLANNING, "product_code")
    quants = erp.quants(wh).select("product_id", "location_id", "lot_id")
    keys = {
        "variant_code": erp.variants(wh).select("product_code").dropna(),
        "stock_balance": quants.dropna(subset=["product_id", "location_id"]),
        "planning_code": planning.select("product_code").dropna(),
        "member_export": members.selectExpr(
            "lower(email) AS email", "export_date"
        ).dropna(),
    }
    findings = (
        checks.repeated_keys(df, df.columns).select(
            lit(name).alias("check_name"),
            array_join(
                array(*(col(column).cast("string") for column in df.columns)), "|", ""
            ).alias("key_text"),
            "occurrences",
        )
        for name, df in keys.items()
    )
    return _save_audit_results(
        wh,
        "unique_keys",
        union_all(*findings),
        col("check_name"),
        dict.fromkeys(keys, ERROR),
    )


def audit_foreign_keys(wh: Warehouse) -> DataFrame:
    """Return orphaned foreign keys in active ERP rows, with the cause: parent deleted, excluded or never present."""

    def find_orphans(key: ForeignKey) -> DataFrame:
        parents = key.parent.stored_rows(wh)
        exclusion_reasons = parents.select(
            "id", erp.exclusion_reason(parents, wh.settings).alias("cause")
        )
        return checks.find_orphan_keys(
            key.child(wh), key.child.key, key.column, exclusion_reasons
        ).select(
            lit(key.name).alias("reference_name"),
            "missing_id",
            lit(key.severity).alias("severity"),
            "cause",
            "orphan_rows",
            "first_orphan_id",
        )

    severities = {key.name: key.severity for key in FOREIGN_KEYS}
    return _save_audit_results(
        wh,
        "foreign_keys",
        union_all(*map(find_orphans, FOREIGN_KEYS)),
        col("reference_name"),
        severities,
    )


def audit_arr_baseline(wh: Warehouse) -> DataFrame:
    """Return the ARR baseline values that even recognition doesn't reproduce from the baseline's frozen inputs.

    The inputs are fixed, so any mismatch indicates a formula difference. Cloud revenue is excluded because it
    has no frozen inputs.
    """
    recomputed = (
        recognize_licences(frozen_licences(wh), wh.settings)
        .groupBy(*arr.ARR_KEY)
        .agg(F.sum("even_usd").alias("recomputed_usd"))
    )
    baseline = read_sheet_entries(wh, sheets.ARR_BASELINE).filter(
        col("licence_type") != arr.CLOUD
    )
    return (
        reconcile(recomputed, baseline, arr.ARR_KEY, ("recomputed_usd", "monthly_usd"))
        .filter(
            isnotnull("monthly_usd")
            & (F.round(F.abs("difference"), 6) > arr.TOLERANCE_USD)
        )
        .selectExpr(
            *arr.ARR_KEY,
            "monthly_usd AS baseline_usd",
            "coalesce(recomputed_usd, 0) AS recomputed_usd",
        )
    )


def audit_stock_ledger(wh: Warehouse) -> DataFrame:
    """Return mismatches between completed moves and stored balances, per storable product and internal location."""
    keys = ["product_id", "location_id"]
    internal_locations = erp.locations(wh).filter("location_kind = 'internal'")
    legs = keep_matching(done_legs(wh), internal_locations, "location_id")
    quants = stock_balances(wh).filter("location_kind = 'internal'")
    mismatches = reconcile(
        legs.groupBy(*keys).agg(F.sum("signed_qty").alias("ledger_qty")),
        quants.groupBy(*keys).agg(F.sum("quantity").alias("balance_qty")),
        keys,
        ("ledger_qty", "balance_qty"),
    ).filter(F.abs("difference") > STOCK_TOLERANCE)
    storable_products = get_product_master(wh, "is_storable", known_in_use=True).filter(
        "is_storable"
    )
    return keep_matching(mismatches, storable_products, "product_id").selectExpr(
        *keys,
        "coalesce(ledger_qty, 0) AS ledger_qty",
        "coalesce(balance_qty, 0) AS balance_qty",
        "difference",
        """CASE WHEN balance_qty IS NULL THEN 'no_balance'
                WHEN ledger_qty IS NULL THEN 'no_moves'
                ELSE 'drift' END AS reason""",
    )


def audit_snapshots(wh: Warehouse) -> DataFrame:
    """Check that the latest supply snapshot has planning data and the latest cost snapshot has costs.

    A report that has never been published is computed from current data for the check.
    """
    supply, costs = run_concurrently(
        wh.spark,
        lambda: wh.stored(clear_to_build_snapshot.__name__)
        or clear_to_build_snapshot(wh),
        lambda: current_costs(wh),
    )
    reports = {
        "clear_to_build_snapshot": checks.check_latest_snapshot_populated(
            supply, "snapshot_date", ["take_rate", "status"], placeholder=NO_TAKE_RATE
        ),
        "bom_cost_history": checks.check_latest_snapshot_populated(
            costs, "snapshot_week", ["average_line_cost", "vendor_line_cost"]
        ),
    }
    return union_all(
        *(
            df.select(lit(name).alias("report_name"), "*")
            for name, df in reports.items()
        )
    )


def _save_audit_results(
    wh: Warehouse,
    audit: str,
    findings: DataFrame,
    check: Column,
    severities: dict[str, str],
) -> DataFrame:
    """Overwrite the audit's findings table, append each check's outcome to its results, and return the findings."""
    stored = wh.store.replace(f"audit_{audit}_findings", findings)
    results = checks.summarize_checks(stored, check, severities).withColumn(
        "checked_at", lit(wh.settings.now)
    )
    wh.store.append(f"audit_{audit}_results", results)
    return stored
