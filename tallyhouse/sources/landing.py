"""Schemas and readers for the landing tables.

Each table is a Parquet file or folder named ``<name>.parquet``. ERP tables contain several record
types, with ``model`` as the discriminator column.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "erp_stock": """
        id bigint, model string, company int, product_id bigint, location_id bigint, quantity double,
        location_dest_id bigint, transfer_id bigint, sale_line_id bigint, scrap_id bigint,
        returned_move_id bigint, move_state string, is_done boolean, is_scrapped boolean,
        is_inventory boolean, price_unit double, scheduled_at timestamp, done_at timestamp,
        lot_id bigint, reserved_quantity double, deleted_at timestamp""",
    "erp_products": """
        id bigint, model string, company int, template_id bigint, product_code string,
        standard_price string, is_active boolean, name_json string, description_json string,
        product_type string, category_id bigint, unit_id bigint, purchase_unit_id bigint,
        planner_user_id bigint, expert_id bigint, part_number string, is_storable boolean,
        is_purchasable boolean, list_price double, deleted_at timestamp""",
    "erp_boms": """
        id bigint, model string, bom_id bigint, template_id bigint, product_id bigint, bom_type string,
        sequence_no int, is_active boolean, product_qty double, deleted_at timestamp""",
    "erp_orders": """
        id bigint, model string, company int, order_name string, order_state string, partner_id bigint,
        user_id bigint, currency_id bigint, ordered_at timestamp, notes string, crm_status string,
        legacy_ids string, cleared_date date, pickup_date date, transfer_type_id bigint,
        sale_order_id bigint, deleted_at timestamp""",
    "erp_lines": """
        id bigint, model string, company int, order_id bigint, template_id bigint, product_id bigint,
        partner_id bigint, currency_id bigint, display_type string, quantity double,
        qty_received double, price_unit double, discount double, planned_at timestamp,
        sequence_no int, vendor_priority string, date_end date, deleted_at timestamp""",
    "erp_partners": """
        id bigint, model string, parent_id bigint, partner_id bigint, partner_name string,
        email string, is_company boolean, is_active boolean, address_type string, supplier_rank int,
        customer_rank int, deleted_at timestamp""",
    "erp_lookups": """
        id bigint, model string, company int, parent_id bigint, title string, kind string,
        parent_path string, cost_method string, factor double, currency_id bigint, rate_date date,
        rate double, deleted_at timestamp""",
    "erp_dump": "dumped_at timestamp, file_no bigint, line_no bigint, line_text string",
    "crm_mirror": """
        object_id string, object_type string, created_at timestamp, updated_at timestamp,
        archived boolean, archived_at timestamp, properties_json string,
        edges array<struct<
            to_type string, to_id string, category string, type_id string, edge_label string,
            first_seen_at timestamp, last_seen_at timestamp, deleted_at timestamp>>,
        first_seen_at timestamp, last_seen_at timestamp, deletion_source string, deleted_at timestamp""",
    "api_pages": """
        request_id string, source_system string, run_id string, attempt int, run_mode string,
        run_started_at timestamp, resource_name string, page_number int, requested_at timestamp,
        params_json string, status_code int, duration_ms bigint, retry_count int,
        error_message string, body string""",
    "sheet_rows": "sheet string, file_no bigint, line_no bigint, cells array<string>",
    "setting_rows": "sheet string, file_no bigint, line_no bigint, cells array<string>",
}


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _with_file_metadata(
        name, spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def stream_landed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob pattern that matches one.
    return _with_file_metadata(name, reader.parquet(f"{data_dir}/{{{name}.parquet}}"))


def _with_file_metadata(name: str, df: DataFrame) -> DataFrame:
    """Add the source file and landing time to ``api_pages``. Other tables don't use them, so skip the overhead."""
    metadata_columns = [
        "_metadata.file_path AS source_file",
        "_metadata.file_modification_time AS landed_at",
    ]
    return df.selectExpr("*", *metadata_columns) if name == "api_pages" else df
