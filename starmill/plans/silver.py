"""Silver jobs: one bronze table in, one cleaned silver table out.

Each job is a pure DataFrame transformation.  Only ``clean_customers`` and
``clean_products`` shuffle (once, on their key); the other four are
row-wise projections that stay inside the scan's code-generated stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions import parse_int_date
from starmill.operators.cleanse import (
    close_validity,
    fill_missing,
    keep_latest,
    normalize_keys,
    null_future_dates,
    parse_int_dates,
    reconcile_amounts,
    repaired_amount_and_price,
    split_key,
    stamp_load_time,
    standardize_aliases,
    standardize_codes,
    strip_key_prefix,
    trim_columns,
)
from starmill.sources.schemas import SILVER_SCHEMAS

# Code vocabularies of the source systems: output label -> accepted codes
# (compared after trimming and upper-casing).
MARITAL_STATUS_CODES = {"Single": ["S"], "Married": ["M"]}
CRM_GENDER_CODES = {"Female": ["F"], "Male": ["M"]}
PRODUCT_LINE_CODES = {"Mountain": ["M"], "Road": ["R"], "Other Sales": ["S"], "Touring": ["T"]}
ERP_GENDER_CODES = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
# Country aliases; any other non-blank value passes through trimmed.
COUNTRY_ALIASES = {"Germany": ["DE"], "United States": ["US", "USA"]}
UNKNOWN = "n/a"
SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
# Marker some ERP customer numbers carry before the CRM number.
ERP_CUSTOMER_MARKER = "NAS"


# Records of one customer dated the same day are told apart by these
# columns, greatest first, so batch and streaming loads keep the same record.
CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def clean_customers(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Newest record per ``cst_id`` (NULL ids dropped, a NULL date is older
    than any date), names trimmed, marital status and gender spelled out."""
    latest = keep_latest(
        df,
        ["cst_id"],
        [
            F.col("cst_create_date").desc_nulls_last(),
            *[F.col(c).desc_nulls_last() for c in CUSTOMER_TIEBREAK],
        ],
    )
    cleaned = trim_columns(latest, ["cst_firstname", "cst_lastname"])
    cleaned = standardize_codes(cleaned, "cst_marital_status", MARITAL_STATUS_CODES, UNKNOWN)
    cleaned = standardize_codes(cleaned, "cst_gndr", CRM_GENDER_CODES, UNKNOWN)
    return stamp_load_time(cleaned.withColumn("cst_id", F.col("cst_id").cast("long")), loaded_at).select(*_names("crm_cust_info"))


def clean_products(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Product versions with the key split into category id and product
    number, cost filled, line spelled out and validity rebuilt.

    Validity is rebuilt per full raw key before the key is split, so a
    product number sold under two category prefixes keeps two open versions.
    """
    rebuilt = close_validity(df, ["prd_key"], "prd_start_dt", "prd_end_dt", tiebreak=["prd_id", "prd_nm", "prd_cost", "prd_line"])
    dated = rebuilt.withColumn("prd_start_dt", F.col("prd_start_dt").cast("date"))
    cleaned = split_key(dated, "prd_key", "cat_id")
    cleaned = fill_missing(cleaned, {"prd_cost": 0})
    cleaned = standardize_codes(cleaned, "prd_line", PRODUCT_LINE_CODES, UNKNOWN)
    return stamp_load_time(cleaned.withColumn("prd_id", F.col("prd_id").cast("long")), loaded_at).select(*_names("crm_prd_info"))


def clean_sales_columns(loaded_at_col) -> list:
    """The silver sales projection; every expression reads only raw columns."""
    repaired = repaired_amount_and_price(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"), "sls_sales", "sls_price")
    return [
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        *[parse_int_date(c).alias(c) for c in SALES_DATE_COLUMNS],
        repaired["sls_sales"].alias("sls_sales"),
        "sls_quantity",
        repaired["sls_price"].alias("sls_price"),
        loaded_at_col.alias("dwh_create_date"),
    ]


def clean_sales(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price; no line
    is dropped and repeats stay.  Amount and price are repaired together
    from the original values, in one projection."""
    cleaned = reconcile_amounts(parse_int_dates(df, SALES_DATE_COLUMNS))
    return stamp_load_time(cleaned.withColumn("sls_cust_id", F.col("sls_cust_id").cast("long")), loaded_at).select(
        *_names("crm_sales_details")
    )


def clean_demographics(df: DataFrame, as_of: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """ERP demographics: marker stripped from the customer number, birthdates
    after ``as_of`` nulled, gender spelled out; no deduplication."""
    cleaned = strip_key_prefix(df, "cid", ERP_CUSTOMER_MARKER)
    cleaned = null_future_dates(cleaned, ["bdate"], as_of)
    cleaned = standardize_codes(cleaned, "gen", ERP_GENDER_CODES, UNKNOWN)
    return stamp_load_time(cleaned, loaded_at).select(*_names("erp_cust_az12"))


def clean_locations(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """ERP locations: customer number normalised, country codes and blanks
    standardised; no deduplication."""
    cleaned = standardize_aliases(normalize_keys(df, "cid"), "cntry", COUNTRY_ALIASES, UNKNOWN)
    return stamp_load_time(cleaned, loaded_at).select(*_names("erp_loc_a101"))


def clean_categories(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The category lookup copied unchanged, stamped with the load time."""
    return stamp_load_time(df, loaded_at).select(*_names("erp_px_cat_g1v2"))


def _names(table: str) -> list[str]:
    return [f.name for f in SILVER_SCHEMAS[table].fields]


def cleaners(bronze: dict[str, DataFrame], as_of: dt.date, loaded_at: dt.datetime) -> dict[str, Callable[[], DataFrame]]:
    """What cleans each of the six tables, keyed by its bronze name, with one load time.

    Cleaning products writes a table of its own, so nothing starts until a
    cleaner is called.
    """
    return {
        "crm_cust_info": lambda: clean_customers(bronze["crm_cust_info"], loaded_at),
        "crm_prd_info": lambda: clean_products(bronze["crm_prd_info"], loaded_at),
        "crm_sales_details": lambda: clean_sales(bronze["crm_sales_details"], loaded_at),
        "erp_cust_az12": lambda: clean_demographics(bronze["erp_cust_az12"], as_of, loaded_at),
        "erp_loc_a101": lambda: clean_locations(bronze["erp_loc_a101"], loaded_at),
        "erp_px_cat_g1v2": lambda: clean_categories(bronze["erp_px_cat_g1v2"], loaded_at),
    }


def clean_all(bronze: dict[str, DataFrame], as_of: dt.date, loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """All six silver tables, keyed by their bronze names, with one load time."""
    return {table: clean() for table, clean in cleaners(bronze, as_of, loaded_at).items()}
