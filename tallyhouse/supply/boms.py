"""Bills of materials (BOMs): line details and multi-level explosion.

An *edge* connects the template that a BOM produces to a variant that it consumes. Traversal continues
along the edges of that variant's template. Only the edges between assemblies are traversed, which are a
small fraction of all edges; the components are attached in one final join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.operators.hierarchy import extend_paths, summarize_paths, walk_hierarchy
from tallyhouse.operators.joins import (
    fan_out_join,
    flag_matching,
    keep_matching,
    lookup,
)
from tallyhouse.operators.ranking import first_by_key
from tallyhouse.session import stage
from tallyhouse.supply import erp
from tallyhouse.supply.planning import take_rates
from tallyhouse.supply.products import get_product_master
from tallyhouse.warehouse import Warehouse, model


@model
def bom_headers(wh: Warehouse) -> DataFrame:
    """Return one row per BOM (active or not) and product of its template, with a null product if there is none."""
    headers = erp.boms(wh).drop("product_id")
    parents = keep_matching(
        get_product_master(wh, "template_id", "product_code", "product_name"),
        headers,
        "template_id",
    )
    return fan_out_join(headers, stage(parents), "template_id").selectExpr(
        "bom_id",
        "template_id",
        "product_id AS parent_id",
        "product_code AS parent_code",
        "product_name AS parent_name",
        "bom_type",
        "is_active AS bom_is_active",
        "bom_type = 'phantom' AS is_phantom",
        "bom_type = 'subcontract' AS is_subcontract",
        "output_qty",
    )


@model
def bom_line_details(wh: Warehouse) -> DataFrame:
    """Return each BOM line with its component details, once per matching row in ``bom_headers``."""
    components = get_product_master(
        wh, "product_code", "product_name", known_in_use=True
    )
    lines = lookup(erp.bom_lines(wh), components, "product_id")
    return lookup(lines, bom_headers(wh), "bom_id", "inner").selectExpr(
        "line_id",
        "parent_id",
        "bom_id",
        "bom_type",
        "bom_is_active",
        "is_phantom",
        "is_subcontract",
        "output_qty",
        "product_id AS component_id",
        "quantity AS component_qty",
        "product_code AS component_code",
        "product_name AS component_name",
        "parent_code",
        "parent_name",
    )


@model
def bom_consolidated(wh: Warehouse) -> DataFrame:
    """Compute each template's multi-level requirements for planning, summing line quantities over all active BOMs."""
    edges = _build_edges(
        wh, _get_active_boms(wh), "sum(quantity) AS quantity", "count(*) AS paths"
    )
    return summarize_paths(
        _expand_paths(edges, edges, wh.settings.max_bom_depth)
    ).selectExpr(
        "parent AS template_id",
        "child AS component_id",
        "quantity AS total_qty",
        "depth AS max_depth",
        "paths AS path_count",
    )


@model
def bom_leaf_components(wh: Warehouse) -> DataFrame:
    """Return the purchased leaf components per unit of each active, assembled variant, for costing.

    Only each template's first active BOM is used, and quantities are divided by its output quantity.
    """
    primary_boms = first_by_key(
        _get_active_boms(wh), ["template_id"], ["sequence_no", "bom_id"]
    )
    edges = _build_edges(
        wh, primary_boms, "sum(try_divide(quantity, output_qty)) AS quantity"
    )
    leaves = summarize_paths(
        _expand_paths(
            edges, edges.filter("NOT is_assembled"), wh.settings.max_bom_depth
        )
    )
    roots = (
        erp.variants(wh)
        .filter("is_active")
        .selectExpr("product_id AS root_id", "template_id AS parent")
    )
    return lookup(leaves, roots, "parent", "inner").selectExpr(
        "root_id",
        "child AS component_id",
        "quantity AS qty_per_unit",
        "depth AS max_depth",
    )


@model
def bom_cycle_check(wh: Warehouse) -> DataFrame:
    """Report each assembled template's depth, whether it exceeds the depth limit, and whether it is in a cycle."""
    depth_limit = wh.settings.max_bom_depth
    edges = _build_edges(wh, _get_active_boms(wh))
    final_edges = edges.withColumn(
        "child", expr("struct(child AS product_id, child_template AS template_id)")
    )
    return (
        _expand_paths(edges, final_edges, depth_limit + 1)
        .groupBy("parent", "child")
        .agg(
            expr("max(depth) AS longest"),
            expr(f"min(depth) <= {depth_limit} AS is_reached"),
        )
        .groupBy(col("parent").alias("template_id"))
        .agg(
            expr(f"least(max(longest), {depth_limit}) AS depth"),
            expr(f"max(longest) > {depth_limit} AS is_cut"),
            expr("bool_or(is_reached AND child.template_id <=> parent) AS is_on_loop"),
            expr("count_if(is_reached) AS component_count"),
        )
    )


@model
def bom_where_used(wh: Warehouse) -> DataFrame:
    """Summarize where each leaf component is used, flagging end-product components with a missing or zero take rate."""
    roles = get_product_master(wh, "product_role", known_in_use=True).withColumnRenamed(
        "product_id", "root_id"
    )
    usage = (
        lookup(bom_leaf_components(wh), roles, "root_id")
        .groupBy("component_id")
        .agg(
            expr("count(*) AS root_count"),
            expr("count_if(product_role = 'end_product') AS end_product_count"),
            expr("min(qty_per_unit) AS min_qty"),
            expr("max(qty_per_unit) AS max_qty"),
            expr("max(max_depth) AS max_depth"),
        )
    )
    planned = lookup(
        get_product_master(wh, "product_code", known_in_use=True),
        take_rates(wh),
        "product_code",
        "inner",
    )
    return usage.join(
        planned.selectExpr("product_id AS component_id", "take_rate"),
        "component_id",
        "left",
    ).selectExpr(
        "*", "end_product_count > 0 AND coalesce(take_rate, 0) = 0 AS is_unplanned"
    )


def _get_active_boms(wh: Warehouse) -> DataFrame:
    return erp.boms(wh).filter("is_active AND template_id IS NOT NULL")


def _build_edges(wh: Warehouse, boms: DataFrame, *agg_exprs: str) -> DataFrame:
    """Build the edges of ``boms`` as paths of depth 1, aggregating repeated lines with the SQL ``agg_exprs``.

    ``is_assembled`` indicates whether ``child_template`` has an active BOM. Both are null for an unknown variant.
    """
    lines = erp.bom_lines(wh).filter("product_id IS NOT NULL AND quantity > 0")
    headers = boms.selectExpr("bom_id", "template_id AS parent", "output_qty")
    edges = (
        lookup(lines, headers, "bom_id", "inner")
        .groupBy("parent", col("product_id").alias("child"))
        .agg(lit(1).alias("depth"), *map(expr, agg_exprs))
    )
    variants = flag_matching(
        erp.variants(wh), _get_active_boms(wh), "template_id", "is_assembled"
    )
    children = variants.selectExpr(
        "product_id AS child", "template_id AS child_template", "is_assembled"
    )
    return stage(lookup(edges, children, "child"))


def _expand_paths(
    edges: DataFrame, final_edges: DataFrame, max_depth: int
) -> DataFrame:
    """Build template-to-variant paths: zero or more assembly edges followed by one of ``final_edges``."""
    assembly_edges = edges.filter("is_assembled").withColumn(
        "child", col("child_template")
    )
    indirect_paths = extend_paths(
        walk_hierarchy(assembly_edges, max_depth - 1), final_edges
    )
    return indirect_paths.unionByName(final_edges.selectExpr(*indirect_paths.columns))
