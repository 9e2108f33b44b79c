"""Declared schemas of the three layers.

Schemas are fixed and never inferred.  Every column is nullable: the
source systems enforce no key, uniqueness or NOT NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def field(name: str, data_type: DataType) -> StructField:
    """A nullable column: no source system enforces NOT NULL."""
    return StructField(name, data_type, True)


def _schema(*fields: StructField) -> StructType:
    return StructType(list(fields))


BRONZE_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        field("cst_id", LongType()),
        field("cst_key", StringType()),
        field("cst_firstname", StringType()),
        field("cst_lastname", StringType()),
        field("cst_marital_status", StringType()),
        field("cst_gndr", StringType()),
        field("cst_create_date", DateType()),
    ),
    "crm_prd_info": _schema(
        field("prd_id", LongType()),
        field("prd_key", StringType()),
        field("prd_nm", StringType()),
        field("prd_cost", IntegerType()),
        field("prd_line", StringType()),
        field("prd_start_dt", TimestampNTZType()),
        field("prd_end_dt", TimestampNTZType()),
    ),
    "crm_sales_details": _schema(
        field("sls_ord_num", StringType()),
        field("sls_prd_key", StringType()),
        field("sls_cust_id", LongType()),
        field("sls_order_dt", IntegerType()),
        field("sls_ship_dt", IntegerType()),
        field("sls_due_dt", IntegerType()),
        field("sls_sales", IntegerType()),
        field("sls_quantity", IntegerType()),
        field("sls_price", IntegerType()),
    ),
    "erp_cust_az12": _schema(
        field("cid", StringType()),
        field("bdate", DateType()),
        field("gen", StringType()),
    ),
    "erp_loc_a101": _schema(
        field("cid", StringType()),
        field("cntry", StringType()),
    ),
    "erp_px_cat_g1v2": _schema(
        field("id", StringType()),
        field("cat", StringType()),
        field("subcat", StringType()),
        field("maintenance", StringType()),
    ),
}

SILVER_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        field("cst_id", LongType()),
        field("cst_key", StringType()),
        field("cst_firstname", StringType()),
        field("cst_lastname", StringType()),
        field("cst_marital_status", StringType()),
        field("cst_gndr", StringType()),
        field("cst_create_date", DateType()),
        field("dwh_create_date", TimestampNTZType()),
    ),
    "crm_prd_info": _schema(
        field("prd_id", LongType()),
        field("cat_id", StringType()),
        field("prd_key", StringType()),
        field("prd_nm", StringType()),
        field("prd_cost", IntegerType()),
        field("prd_line", StringType()),
        field("prd_start_dt", DateType()),
        field("prd_end_dt", DateType()),
        field("dwh_create_date", TimestampNTZType()),
    ),
    "crm_sales_details": _schema(
        field("sls_ord_num", StringType()),
        field("sls_prd_key", StringType()),
        field("sls_cust_id", LongType()),
        field("sls_order_dt", DateType()),
        field("sls_ship_dt", DateType()),
        field("sls_due_dt", DateType()),
        field("sls_sales", IntegerType()),
        field("sls_quantity", IntegerType()),
        field("sls_price", IntegerType()),
        field("dwh_create_date", TimestampNTZType()),
    ),
    "erp_cust_az12": _schema(
        field("cid", StringType()),
        field("bdate", DateType()),
        field("gen", StringType()),
        field("dwh_create_date", TimestampNTZType()),
    ),
    "erp_loc_a101": _schema(
        field("cid", StringType()),
        field("cntry", StringType()),
        field("dwh_create_date", TimestampNTZType()),
    ),
    "erp_px_cat_g1v2": _schema(
        field("id", StringType()),
        field("cat", StringType()),
        field("subcat", StringType()),
        field("maintenance", StringType()),
        field("dwh_create_date", TimestampNTZType()),
    ),
}

GOLD_SCHEMAS: dict[str, StructType] = {
    "dim_customers": _schema(
        field("customer_key", LongType()),
        field("customer_id", LongType()),
        field("customer_number", StringType()),
        field("first_name", StringType()),
        field("last_name", StringType()),
        field("country", StringType()),
        field("marital_status", StringType()),
        field("gender", StringType()),
        field("birthdate", DateType()),
        field("create_date", DateType()),
    ),
    "dim_products": _schema(
        field("product_key", LongType()),
        field("product_id", LongType()),
        field("product_number", StringType()),
        field("product_name", StringType()),
        field("category_id", StringType()),
        field("category", StringType()),
        field("subcategory", StringType()),
        field("maintenance", StringType()),
        field("cost", IntegerType()),
        field("product_line", StringType()),
        field("start_date", DateType()),
    ),
    "fact_sales": _schema(
        field("order_number", StringType()),
        field("product_key", LongType()),
        field("customer_key", LongType()),
        field("order_date", DateType()),
        field("shipping_date", DateType()),
        field("due_date", DateType()),
        field("sales_amount", IntegerType()),
        field("quantity", IntegerType()),
        field("price", IntegerType()),
    ),
}

AUDIT_SCHEMA = _schema(
    field("layer", StringType()),
    field("table_name", StringType()),
    field("rows_written", LongType()),
    field("started_at", TimestampNTZType()),
    field("duration_seconds", LongType()),
    field("status", StringType()),
    field("error_message", StringType()),
)

# What the warehouse keeps of each audit row.
LOAD_HISTORY_SCHEMA = _schema(*AUDIT_SCHEMA.fields, field("run_id", StringType()), field("load_duration_seconds", LongType()))

COMMIT_SCHEMA = _schema(
    field("layer", StringType()),
    field("run_id", StringType()),
    field("committed_at", StringType()),
    field("table_name", StringType()),
    field("path", StringType()),
    # Where the folder lies if this layer was made from it; null for the layer's own folders.
    field("taken_from", StringType()),
)

# Extract files that the bronze tables hold.
FILES_SCHEMA = _schema(
    field("table_name", StringType()),
    field("path", StringType()),
    field("modified_at", TimestampType()),
    field("length", LongType()),
)

QUALITY_REPORT_SCHEMA = _schema(
    field("check_name", StringType()),
    field("layer", StringType()),
    field("finding_rows", LongType()),
    field("passed", BooleanType()),
)
