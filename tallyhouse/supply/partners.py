"""Business partner models: organizations, their contacts, and internal ERP users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sets import union_all
from tallyhouse.session import stage
from tallyhouse.supply import erp
from tallyhouse.warehouse import Warehouse, model


@model
def erp_users(wh: Warehouse) -> DataFrame:
    """Return one row per ERP user, with the name from their partner record."""
    names = erp.partners(wh).selectExpr("partner_id", "partner_name AS user_name")
    return lookup(erp.users(wh), names, "partner_id")


@model
def organizations(wh: Warehouse) -> DataFrame:
    """Return companies and sole traders (individuals with no parent who have orders and are not ERP users)."""
    partners = erp.partners(wh)
    # Read raw rows: deleted orders and the retired company's orders still qualify a partner as a customer.
    customers = partners.join(
        erp.sale_orders.stored_rows(wh).select("partner_id").distinct(), "partner_id"
    )
    role_flags = union_all(
        erp.purchase_orders(wh).selectExpr("partner_id", "true AS has_purchases"),
        customers.selectExpr(
            "coalesce(parent_id, partner_id) AS partner_id", "true AS has_sales"
        ),
        erp.users(wh).selectExpr("partner_id", "true AS is_user"),
    )
    roles = role_flags.groupBy("partner_id").agg(
        *(F.max(role).alias(role) for role in role_flags.columns[1:])
    )
    is_sole_trader = expr(
        "NOT is_company AND parent_id IS NULL AND is_user IS NULL AND (has_purchases OR has_sales)"
    )
    return (
        partners.join(roles, "partner_id", "left")
        .filter(col("is_company") | is_sole_trader)
        .selectExpr(
            "partner_id AS organization_id",
            "partner_name AS organization_name",
            "is_company",
            "is_active",
            "(supplier_rank > 0 OR has_purchases) IS TRUE AS is_vendor",
            "(customer_rank > 0 OR has_sales) IS TRUE AS is_customer",
        )
    )


@model
def organization_contacts(wh: Warehouse) -> DataFrame:
    """Return the contacts whose direct parent is an organization."""
    contacts = erp.partners(wh).filter("NOT is_company AND address_type = 'contact'")
    joined = lookup(
        contacts.withColumnRenamed("parent_id", "organization_id"),
        _get_organization_names(wh),
        "organization_id",
        "inner",
    )
    return joined.selectExpr(
        "partner_id AS contact_id",
        "organization_id",
        "organization_name",
        "partner_name AS contact_name",
        "email",
        "is_active",
    )


@model
def partner_organizations(wh: Warehouse) -> DataFrame:
    """Map partners to organizations. Companies and top-level partners map to themselves, others to their parent.

    During a build the result is staged so it is computed only once, because many tables depend on it.
    """
    resolved = erp.partners(wh).selectExpr(
        "partner_id",
        "if(is_company, partner_id, coalesce(parent_id, partner_id)) AS organization_id",
    )
    with_names = lookup(resolved, _get_organization_names(wh), "organization_id")
    return stage(with_names) if wh.publishes(organizations) else with_names


def with_organization(wh: Warehouse, df: DataFrame, role: str) -> DataFrame:
    """Resolve ``partner_id`` to ``<role>_id`` and ``<role>_name``."""
    return lookup(
        df,
        partner_organizations(wh).toDF("partner_id", f"{role}_id", f"{role}_name"),
        "partner_id",
    )


def with_user_name(
    wh: Warehouse, df: DataFrame, output_col: str, user: str = "user_id"
) -> DataFrame:
    return lookup(
        df,
        erp_users(wh).selectExpr(f"user_id AS {user}", f"user_name AS {output_col}"),
        user,
    )


def with_partner_name(wh: Warehouse, df: DataFrame, output_col: str) -> DataFrame:
    return lookup(
        df,
        erp.partners(wh).selectExpr("partner_id", f"partner_name AS {output_col}"),
        "partner_id",
    )


def _get_organization_names(wh: Warehouse) -> DataFrame:
    return organizations(wh).selectExpr("organization_id", "organization_name")
