from compare import diff, spark_rows
from pyspark.sql import functions as F

from starmill import jobs
from starmill.plans import checks
from starmill.sources import read_sources


def test_checks_fire_on_dirty_input(spark, odd_dir):
    for name in ("dq_bad_keys", "dq_untrimmed_values", "dq_bad_costs", "dq_inverted_intervals", "dq_invalid_int_dates",
                 "dq_dates_out_of_order", "dq_inconsistent_amounts", "dq_implausible_birthdates", "dq_malformed_category_ids",
                 "dq_orphan_facts", "dq_duplicate_dimension_keys"):
        assert getattr(jobs, name)(spark, odd_dir).count() > 0, name


def test_cleaning_clears_what_it_promises(spark, odd_dir, small_dir):
    keys = jobs.dq_bad_keys(spark, odd_dir)
    assert keys.where((F.col("layer") == "silver") & (F.col("table_name") == "crm_cust_info")).count() == 0
    assert jobs.dq_inverted_intervals(spark, small_dir).where(F.col("layer") == "silver").count() == 0
    untrimmed = jobs.dq_untrimmed_values(spark, odd_dir)
    assert untrimmed.where((F.col("layer") == "silver") & (F.col("table_name") == "crm_cust_info")).count() == 0
    surrogate = jobs.dq_duplicate_dimension_keys(spark, odd_dir).where(F.col("key_column").isin("customer_key", "product_key"))
    assert surrogate.count() == 0


def test_quality_report_counts_each_check(spark, small_dir, scratch):
    report = {(r["check_name"], r["layer"]): r for r in jobs.quality_report(spark, small_dir, findings_dir=scratch).collect()}
    assert len(report) == 23
    for name in ("dq_bad_keys", "dq_value_domains", "dq_dates_out_of_order"):
        found = getattr(jobs, name)(spark, small_dir)
        for layer in checks.LAYERS:
            n = found.where(F.col("layer") == layer).count()
            assert report[(name, layer)]["finding_rows"] == n
            assert report[(name, layer)]["passed"] == (n == 0)
    assert report[("dq_key_preview", "all")]["finding_rows"] == jobs.dq_key_preview(spark, small_dir).count()
    written = spark.read.parquet(f"{scratch}/dq_orphan_facts").count()
    assert report[("dq_orphan_facts", "all")]["finding_rows"] == written


def test_silver_inversions_only_come_from_versions_sharing_a_start(spark, odd_dir):
    inverted = jobs.dq_inverted_intervals(spark, odd_dir).where(F.col("layer") == "silver")
    products = jobs.clean_products(spark, odd_dir)
    shared = products.groupBy("cat_id", "prd_key", "prd_start_dt").count().where(F.col("count") > 1)
    unexplained = inverted.join(shared, ["prd_key", "prd_start_dt"], "left_anti")
    assert unexplained.count() == 0


def test_checks_find_the_same_in_suspect_lines(spark, odd_dir):
    raw, clean = read_sources(spark, odd_dir)["crm_sales_details"], jobs.clean_sales(spark, odd_dir)
    whole = {"bronze": {"crm_sales_details": raw}, "silver": {"crm_sales_details": clean}}
    few = {layer: {"crm_sales_details": checks.suspect_sales(tables["crm_sales_details"], layer)} for layer, tables in whole.items()}
    assert few["bronze"]["crm_sales_details"].count() < raw.count()
    for run in (
        lambda t: checks.dq_invalid_int_dates(t["bronze"]),
        lambda t: checks.dq_dates_out_of_range(t["silver"]),
        lambda t: checks.dq_dates_out_of_order(t["bronze"], t["silver"]),
        lambda t: checks.dq_inconsistent_amounts(t["bronze"], t["silver"]),
    ):
        assert diff(spark_rows(run(few)), spark_rows(run(whole))) == ""
