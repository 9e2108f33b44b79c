"""The warehouse's data-quality checks over bronze, silver and gold.

Layered checks run the same rule on the raw table (``layer = 'bronze'``)
and on its cleaned counterpart (``layer = 'silver'``), so a reader sees
what cleaning fixed and what it left.  ``quality_report`` runs them all,
writes each check's findings as a table and reports their row counts.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions import date_to_int, map_aliases, map_codes, normalize_key
from starmill.operators import quality as q
from starmill.plans.gold import STAR_CTES_SQL, Star, with_star
from starmill.plans.silver import COUNTRY_ALIASES, ERP_GENDER_CODES, UNKNOWN
from starmill.sources.concurrent import run_concurrently
from starmill.sources.schemas import QUALITY_REPORT_SCHEMA

LAYERS = ("bronze", "silver")
# Plausibility bounds of the checks.
EARLIEST_SALES_DATE = dt.date(1900, 1, 1)
LATEST_SALES_DATE = dt.date(2050, 1, 1)
EARLIEST_INT_DATE, LATEST_INT_DATE = 19000101, 20500101
EARLIEST_BIRTHDATE = dt.date(1926, 1, 1)


def _layered(bronze: dict[str, DataFrame], silver: dict[str, DataFrame], build) -> DataFrame:
    parts = [build(layer, tables).select(F.lit(layer).alias("layer"), "*") for layer, tables in (("bronze", bronze), ("silver", silver))]
    return parts[0].unionByName(parts[1])


def dq_bad_keys(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated customer and product ids, per layer and table."""
    keyed = (("crm_cust_info", "cst_id"), ("crm_prd_info", "prd_id"))

    def build(layer, tables):
        parts = [
            q.bad_keys(tables[t], k).select(F.lit(t).alias("table_name"), F.col(k).cast("long").alias("key_value"), "row_count")
            for t, k in keyed
        ]
        return parts[0].unionByName(parts[1])

    return _layered(bronze, silver, build)


UNTRIMMED_COLUMNS = (
    ("crm_cust_info", ("cst_firstname", "cst_lastname")),
    ("crm_prd_info", ("prd_nm",)),
    ("erp_px_cat_g1v2", ("cat", "subcat", "maintenance")),
)


def dq_untrimmed_values(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Distinct names and category texts with a leading or trailing space."""

    def build(layer, tables):
        parts = [
            q.untrimmed_values(tables[t], cols).select(F.lit(t).alias("table_name"), "column_name", "value")
            for t, cols in UNTRIMMED_COLUMNS
        ]
        return q.union_all(parts)

    return _layered(bronze, silver, build)


CODED_COLUMNS = (
    ("crm_cust_info", ("cst_gndr", "cst_marital_status")),
    ("crm_prd_info", ("prd_line",)),
    ("erp_cust_az12", ("gen",)),
    ("erp_loc_a101", ("cntry",)),
    ("erp_px_cat_g1v2", ("cat", "subcat", "maintenance")),
)


def dq_value_domains(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Every distinct value of each coded column with its row count."""

    def build(layer, tables):
        parts = [
            q.value_domain(tables[t], cols).select(F.lit(t).alias("table_name"), "column_name", "value", "row_count")
            for t, cols in CODED_COLUMNS
        ]
        return q.union_all(parts)

    return _layered(bronze, silver, build)


def dq_bad_costs(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Product versions with a NULL or negative cost."""
    return _layered(
        bronze,
        silver,
        lambda layer, t: q.null_or_negative(t["crm_prd_info"], "prd_cost").select(
            F.col("prd_id").cast("long").alias("prd_id"), "prd_key", "prd_cost"
        ),
    )


def dq_inverted_intervals(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Product versions whose end precedes their start (raw timestamps in
    bronze, rebuilt dates in silver)."""
    return _layered(
        bronze,
        silver,
        lambda layer, t: q.inverted_intervals(t["crm_prd_info"], "prd_start_dt", "prd_end_dt").select(
            F.col("prd_id").cast("long").alias("prd_id"),
            "prd_key",
            F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
            F.col("prd_end_dt").cast("date").alias("prd_end_dt"),
        ),
    )


SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def dq_invalid_int_dates(bronze: dict[str, DataFrame]) -> DataFrame:
    """Raw integer sales dates that cannot be valid dates."""
    return q.invalid_int_dates(bronze["crm_sales_details"], SALES_DATE_COLUMNS, "sls_ord_num", EARLIEST_INT_DATE, LATEST_INT_DATE)


def dq_dates_out_of_range(silver: dict[str, DataFrame]) -> DataFrame:
    """Parsed silver sales dates outside 1900-01-01 .. 2050-01-01."""
    return q.dates_out_of_range(silver["crm_sales_details"], SALES_DATE_COLUMNS, "sls_ord_num", EARLIEST_SALES_DATE, LATEST_SALES_DATE)


def dq_dates_out_of_order(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Lines ordered after they shipped or fell due (raw integers in bronze,
    parsed dates in silver, both shown as ``yyyyMMdd`` integers)."""

    def build(layer, tables):
        found = q.dates_out_of_order(tables["crm_sales_details"], "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])
        as_int = (lambda c: F.col(c)) if layer == "bronze" else (lambda c: date_to_int(c))
        return found.select(
            "sls_ord_num",
            "sls_prd_key",
            as_int("sls_order_dt").alias("order_dt"),
            as_int("sls_ship_dt").alias("ship_dt"),
            as_int("sls_due_dt").alias("due_dt"),
        )

    return _layered(bronze, silver, build)


def dq_inconsistent_amounts(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Distinct amount, quantity and price triples breaking the amount rule,
    with the values the repair would give them."""
    return _layered(
        bronze,
        silver,
        lambda layer, t: q.inconsistent_amounts(t["crm_sales_details"], "sls_sales", "sls_quantity", "sls_price").withColumnsRenamed(
            {"new_sls_sales": "new_sales", "new_sls_price": "new_price"}
        ),
    )


def dq_implausible_birthdates(bronze: dict[str, DataFrame], silver: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Distinct birthdates before 1926-01-01 or after ``as_of``."""
    return _layered(bronze, silver, lambda layer, t: q.implausible_dates(t["erp_cust_az12"], "bdate", EARLIEST_BIRTHDATE, as_of))


def dq_mapping_preview(bronze: dict[str, DataFrame]) -> DataFrame:
    """Each distinct raw gender and country beside its standardised value."""
    gen = q.mapping_preview(bronze["erp_cust_az12"], "gen", lambda c: map_codes(c, ERP_GENDER_CODES, UNKNOWN))
    cntry = q.mapping_preview(bronze["erp_loc_a101"], "cntry", lambda c: map_aliases(c, COUNTRY_ALIASES, UNKNOWN))
    return gen.select(F.lit("gen").alias("source_column"), "*").unionByName(cntry.select(F.lit("cntry").alias("source_column"), "*"))


def dq_key_preview(bronze: dict[str, DataFrame]) -> DataFrame:
    """Every raw location customer number beside its normalised form."""
    preview = q.key_preview(bronze["erp_loc_a101"], "cid", normalize_key)
    return preview.select(F.col("raw_key").alias("raw_cid"), F.col("clean_key").alias("clean_cid"))


def dq_malformed_category_ids(bronze: dict[str, DataFrame]) -> DataFrame:
    """Distinct category ids that are padded or lack a literal underscore."""
    return q.malformed_ids(bronze["erp_px_cat_g1v2"], "id", "_")


def dq_duplicate_dimension_keys(star: Star) -> DataFrame:
    """Surrogate and natural keys repeated in the gold dimensions."""
    checks = (
        ("dim_customers", star.customers, "customer_key"),
        ("dim_customers", star.customers, "customer_id"),
        ("dim_products", star.products, "product_key"),
        ("dim_products", star.products, "product_number"),
    )
    parts = [
        q.duplicate_keys(df, key).select(
            F.lit(dim).alias("dimension"), F.lit(key).alias("key_column"), F.col(key).cast("string").alias("key_value"), "row_count"
        )
        for dim, df, key in checks
    ]
    return q.union_all(parts)


def dq_orphan_facts(star: Star) -> DataFrame:
    """Fact lines that matched no product or no customer."""
    return q.orphan_rows(star.sales, ["product_key", "customer_key"])


def suspect_sales(sales: DataFrame, layer: str) -> DataFrame:
    """The sales lines of a layer that at least one check of this module reports.

    Every check of sales lines gives the same findings on these as on the whole
    table, so a report over all checks reads the largest table once per layer.
    """
    if layer == "bronze":
        dates = [q.is_invalid_int_date(F.col(c), EARLIEST_INT_DATE, LATEST_INT_DATE) for c in SALES_DATE_COLUMNS]
    else:
        dates = [q.is_outside(F.col(c), EARLIEST_SALES_DATE, LATEST_SALES_DATE) for c in SALES_DATE_COLUMNS]
    order = q.is_out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])
    amounts = q.breaks_amount_rule("sls_sales", "sls_quantity", "sls_price")
    used = ["sls_ord_num", "sls_prd_key", *SALES_DATE_COLUMNS, "sls_sales", "sls_quantity", "sls_price"]
    return sales.where(q.any_of([*dates, order, amounts])).select(used)


def all_checks(bronze: dict[str, DataFrame], silver: dict[str, DataFrame], star: Star, as_of: dt.date) -> dict[str, DataFrame]:
    """Every check by name; layered checks carry a ``layer`` column."""
    return {
        "dq_bad_keys": dq_bad_keys(bronze, silver),
        "dq_untrimmed_values": dq_untrimmed_values(bronze, silver),
        "dq_value_domains": dq_value_domains(bronze, silver),
        "dq_bad_costs": dq_bad_costs(bronze, silver),
        "dq_inverted_intervals": dq_inverted_intervals(bronze, silver),
        "dq_invalid_int_dates": dq_invalid_int_dates(bronze),
        "dq_dates_out_of_range": dq_dates_out_of_range(silver),
        "dq_dates_out_of_order": dq_dates_out_of_order(bronze, silver),
        "dq_inconsistent_amounts": dq_inconsistent_amounts(bronze, silver),
        "dq_implausible_birthdates": dq_implausible_birthdates(bronze, silver, as_of),
        "dq_mapping_preview": dq_mapping_preview(bronze),
        "dq_key_preview": dq_key_preview(bronze),
        "dq_malformed_category_ids": dq_malformed_category_ids(bronze),
        "dq_duplicate_dimension_keys": dq_duplicate_dimension_keys(star),
        "dq_orphan_facts": dq_orphan_facts(star),
    }


def quality_report(spark: SparkSession, checks: dict[str, DataFrame], findings_dir: str) -> DataFrame:
    """Write each check's findings under ``findings_dir`` and report the row
    count per check and layer (``'all'`` for checks without layers).

    Checks run as concurrent jobs.  Layered findings are written
    partitioned by ``layer``.  Counts are read
    back from the written files (partition listing and Parquet footers), so
    they are exactly what a reader of those tables sees and cannot be
    inflated by retried tasks; only the small counts reach the Spark driver.
    """
    def run(name: str, findings: DataFrame) -> list[tuple]:
        path = os.path.join(findings_dir, name)
        if "layer" in findings.columns:
            findings.write.partitionBy("layer").parquet(path)
            written = spark.read.schema(findings.schema).parquet(path)
            counts = [(layer, written.where(F.col("layer") == F.lit(layer)).count()) for layer in LAYERS]
        else:
            findings.write.parquet(path)
            counts = [("all", spark.read.schema(findings.schema).parquet(path).count())]
        return [(name, layer, n, n == 0) for layer, n in counts]

    results = run_concurrently([lambda n=n, f=f: run(n, f) for n, f in checks.items()])
    rows = [row for rows in results for row in rows]
    return spark.createDataFrame(rows, QUALITY_REPORT_SCHEMA)


# Reference SQL (DuckDB, over the raw tables; silver tables are the star's
# s_* expressions) -------------------------------------------------------------

_SILVER_SQL_NAMES = {
    "crm_cust_info": "s_cust",
    "crm_prd_info": "s_prd",
    "crm_sales_details": "s_sales",
    "erp_cust_az12": "s_demo",
    "erp_loc_a101": "s_loc",
    "erp_px_cat_g1v2": "s_cat",
}


def _source(layer: str, table: str) -> str:
    return table if layer == "bronze" else _SILVER_SQL_NAMES[table]


def _union_sql(parts) -> str:
    return "\nUNION ALL\n".join(parts)


DQ_BAD_KEYS_SQL = with_star(
    _union_sql(
        f"SELECT '{layer}' AS layer, '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count "
        f"FROM {_source(layer, t)} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
        for layer in LAYERS
        for t, k in (("crm_cust_info", "cst_id"), ("crm_prd_info", "prd_id"))
    )
)
DQ_UNTRIMMED_VALUES_SQL = with_star(
    _union_sql(
        f"SELECT DISTINCT '{layer}' AS layer, '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value "
        f"FROM {_source(layer, t)} WHERE {c} LIKE ' %' OR {c} LIKE '% '"
        for layer in LAYERS
        for t, cols in UNTRIMMED_COLUMNS
        for c in cols
    )
)
DQ_VALUE_DOMAINS_SQL = with_star(
    _union_sql(
        f"SELECT '{layer}' AS layer, '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
        f"CAST(count(*) AS BIGINT) AS row_count FROM {_source(layer, t)} GROUP BY {c}"
        for layer in LAYERS
        for t, cols in CODED_COLUMNS
        for c in cols
    )
)
DQ_BAD_COSTS_SQL = with_star(
    _union_sql(
        f"SELECT '{layer}' AS layer, CAST(prd_id AS BIGINT) AS prd_id, prd_key, prd_cost FROM {_source(layer, 'crm_prd_info')} "
        "WHERE prd_cost IS NULL OR prd_cost < 0"
        for layer in LAYERS
    )
)
DQ_INVERTED_INTERVALS_SQL = with_star(
    _union_sql(
        f"SELECT '{layer}' AS layer, CAST(prd_id AS BIGINT) AS prd_id, prd_key, CAST(prd_start_dt AS DATE) AS prd_start_dt, "
        f"CAST(prd_end_dt AS DATE) AS prd_end_dt FROM {_source(layer, 'crm_prd_info')} WHERE prd_end_dt < prd_start_dt"
        for layer in LAYERS
    )
)
DQ_INVALID_INT_DATES_SQL = _union_sql(
    f"SELECT '{c}' AS column_name, sls_ord_num, CAST(nullif({c}, 0) AS INTEGER) AS raw_value FROM crm_sales_details "
    f"WHERE {c} IS NOT NULL AND ({c} <= 0 OR length(CAST({c} AS VARCHAR)) <> 8 OR {c} > {LATEST_INT_DATE} "
    f"OR {c} < {EARLIEST_INT_DATE} OR try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NULL)"
    for c in SALES_DATE_COLUMNS
)
DQ_DATES_OUT_OF_RANGE_SQL = with_star(
    _union_sql(
        f"SELECT '{c}' AS column_name, sls_ord_num, {c} AS value FROM s_sales "
        f"WHERE {c} < DATE '{EARLIEST_SALES_DATE.isoformat()}' OR {c} > DATE '{LATEST_SALES_DATE.isoformat()}'"
        for c in SALES_DATE_COLUMNS
    )
)


def _date_int_sql(c: str) -> str:
    return f"CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS INTEGER)"


DQ_DATES_OUT_OF_ORDER_SQL = with_star(
    _union_sql(
        [
            "SELECT 'bronze' AS layer, sls_ord_num, sls_prd_key, sls_order_dt AS order_dt, sls_ship_dt AS ship_dt, sls_due_dt AS due_dt "
            "FROM crm_sales_details WHERE coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)",
            f"SELECT 'silver' AS layer, sls_ord_num, sls_prd_key, {_date_int_sql('sls_order_dt')} AS order_dt, "
            f"{_date_int_sql('sls_ship_dt')} AS ship_dt, {_date_int_sql('sls_due_dt')} AS due_dt "
            "FROM s_sales WHERE coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)",
        ]
    )
)


def _safe_int_sql(expr: str) -> str:
    return f"CASE WHEN ({expr}) BETWEEN -2147483648 AND 2147483647 THEN CAST(({expr}) AS INTEGER) END"


_EXPECTED_SQL = "CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))"
DQ_INCONSISTENT_AMOUNTS_SQL = with_star(
    _union_sql(
        f"""SELECT '{layer}' AS layer, sls_sales, sls_quantity, sls_price,
          CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR CAST(sls_sales AS BIGINT) <> {_EXPECTED_SQL}
            THEN {_safe_int_sql(_EXPECTED_SQL)} ELSE sls_sales END AS new_sales,
          CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN {_safe_int_sql('CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0)')} ELSE sls_price END AS new_price
        FROM (SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM {_source(layer, 'crm_sales_details')}
              WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0
                OR sls_price <= 0 OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)) t"""
        for layer in LAYERS
    )
)
DQ_IMPLAUSIBLE_BIRTHDATES_SQL = with_star(
    _union_sql(
        f"SELECT DISTINCT '{layer}' AS layer, bdate FROM {_source(layer, 'erp_cust_az12')} "
        f"WHERE bdate < DATE '{EARLIEST_BIRTHDATE.isoformat()}' OR bdate > current_date"
        for layer in LAYERS
    )
)
DQ_MAPPING_PREVIEW_SQL = """SELECT 'gen' AS source_column, gen AS raw_value,
  CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
    ELSE 'n/a' END AS clean_value
FROM (SELECT DISTINCT gen FROM erp_cust_az12) g
UNION ALL
SELECT 'cntry', cntry,
  CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a' WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
    WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States' ELSE trim(cntry, ' ') END
FROM (SELECT DISTINCT cntry FROM erp_loc_a101) c"""
DQ_KEY_PREVIEW_SQL = "SELECT cid AS raw_cid, replace(upper(cid), '-', '') AS clean_cid FROM erp_loc_a101"
DQ_MALFORMED_CATEGORY_IDS_SQL = (
    "SELECT DISTINCT id FROM erp_px_cat_g1v2 WHERE id IS NULL OR id LIKE ' %' OR id LIKE '% ' OR NOT contains(id, '_')"
)
DQ_DUPLICATE_DIMENSION_KEYS_SQL = with_star(
    _union_sql(
        f"SELECT '{dim}' AS dimension, '{key}' AS key_column, CAST({key} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count "
        f"FROM {dim} GROUP BY {key} HAVING count(*) > 1"
        for dim, key in (
            ("dim_customers", "customer_key"),
            ("dim_customers", "customer_id"),
            ("dim_products", "product_key"),
            ("dim_products", "product_number"),
        )
    )
)
DQ_ORPHAN_FACTS_SQL = with_star("SELECT * FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL")


def layer_row_counts(bronze: dict[str, DataFrame], silver: dict[str, DataFrame], star: Star) -> DataFrame:
    """Rows per table in bronze, silver and gold, to show where cleaning drops
    rows (customer deduplication) and where integration multiplies them
    (repeated ERP rows, product numbers under two categories)."""
    tables = [("bronze", t, df) for t, df in bronze.items()] + [("silver", t, df) for t, df in silver.items()]
    tables += [("gold", "dim_customers", star.customers), ("gold", "dim_products", star.products), ("gold", "fact_sales", star.sales)]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count")
        for layer, t, df in tables
    ]
    return q.union_all(parts)


LAYER_ROW_COUNTS_SQL = with_star(
    _union_sql(
        [f"SELECT 'bronze' AS layer, '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in _SILVER_SQL_NAMES]
        + [f"SELECT 'silver', '{t}', CAST(count(*) AS BIGINT) FROM {s}" for t, s in _SILVER_SQL_NAMES.items()]
        + [f"SELECT 'gold', '{t}', CAST(count(*) AS BIGINT) FROM {t}" for t in ("dim_customers", "dim_products", "fact_sales")]
    )
)


def _select_part(sql: str) -> str:
    """The statement after the star's common table expressions."""
    prefix = f"WITH {STAR_CTES_SQL}\n"
    return sql[len(prefix):] if sql.startswith(prefix) else sql


_CHECK_SQL = {
    "dq_bad_keys": DQ_BAD_KEYS_SQL,
    "dq_untrimmed_values": DQ_UNTRIMMED_VALUES_SQL,
    "dq_value_domains": DQ_VALUE_DOMAINS_SQL,
    "dq_bad_costs": DQ_BAD_COSTS_SQL,
    "dq_inverted_intervals": DQ_INVERTED_INTERVALS_SQL,
    "dq_invalid_int_dates": DQ_INVALID_INT_DATES_SQL,
    "dq_dates_out_of_range": DQ_DATES_OUT_OF_RANGE_SQL,
    "dq_dates_out_of_order": DQ_DATES_OUT_OF_ORDER_SQL,
    "dq_inconsistent_amounts": DQ_INCONSISTENT_AMOUNTS_SQL,
    "dq_implausible_birthdates": DQ_IMPLAUSIBLE_BIRTHDATES_SQL,
    "dq_mapping_preview": DQ_MAPPING_PREVIEW_SQL,
    "dq_key_preview": DQ_KEY_PREVIEW_SQL,
    "dq_malformed_category_ids": DQ_MALFORMED_CATEGORY_IDS_SQL,
    "dq_duplicate_dimension_keys": DQ_DUPLICATE_DIMENSION_KEYS_SQL,
    "dq_orphan_facts": DQ_ORPHAN_FACTS_SQL,
}
_LAYERED_CHECKS = {
    "dq_bad_keys", "dq_untrimmed_values", "dq_value_domains", "dq_bad_costs", "dq_inverted_intervals",
    "dq_dates_out_of_order", "dq_inconsistent_amounts", "dq_implausible_birthdates",
}

QUALITY_REPORT_SQL = with_star(
    "SELECT e.check_name, e.layer, CAST(count(f.check_name) AS BIGINT) AS finding_rows, count(f.check_name) = 0 AS passed\n"
    "FROM (VALUES "
    + ", ".join(
        f"('{name}', '{layer}')" for name in _CHECK_SQL for layer in (LAYERS if name in _LAYERED_CHECKS else ("all",))
    )
    + ") AS e(check_name, layer)\nLEFT JOIN (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, {'layer' if name in _LAYERED_CHECKS else chr(39) + 'all' + chr(39)} AS layer "
        f"FROM ({_select_part(sql)}) AS findings"
        for name, sql in _CHECK_SQL.items()
    )
    + "\n) AS f ON e.check_name = f.check_name AND e.layer = f.layer\nGROUP BY e.check_name, e.layer"
)
