"""Tests for physical plan properties that results on small datasets cannot verify."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.types import StructType

from tillwright.functions.csv_fields import Dialect, parse_record
from tillwright.jobs.running_totals import RunningTotals
from tillwright.operators.constraints import find_orphan_rows, find_unknown_keys
from tillwright.operators.csv_lines import parse_typed_rows
from tillwright.operators.joins import skew_aware_join, find_new_rows
from tillwright.operators.reports import enrich_sales_with_dimensions
from tillwright.plans import exports, fraud, recommendations, reports, revenue, segments
from tillwright.sources.snapshots import Snapshot


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_report_scan_prunes_unused_columns(spark, given_dir, final_plan):
    plan = final_plan(reports.revenue_by_date(spark, given_dir))
    assert "ReadSchema: struct<date_id:bigint,revenue:decimal(10,2)>" in plan


def test_per_group_limits_apply_before_shuffle(spark, given_dir, final_plan):
    assert "row_number(), 10, Partial" in final_plan(
        reports.top_products_per_store(spark, given_dir)
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, given_dir, final_plan
):
    assert "partial_min_by" in final_plan(exports.product_dimension(spark, given_dir))


@pytest.fixture
def small_partitions(settings) -> None:
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.fixture
def hot_sales(spark):
    key_exprs = "string(id) AS customer_id", "string(id) AS store_id", "id AS date_id"
    ids = spark.range(60_000, numPartitions=8)
    return ids.selectExpr(
        "xxhash64(id) AS sale_id",
        "string(if(id % 3 = 0, 0, id)) AS product_id",
        *key_exprs,
    )


def test_sales_enrichment_uses_skew_join_for_hot_product_key(
    hot_sales, given, small_partitions, final_plan
):
    enriched_sales = enrich_sales_with_dimensions(
        hot_sales, *map(given, ("wh_dates", "wh_customers", "wh_products", "wh_stores"))
    )
    assert "(skew=true) [product_id" in final_plan(
        enriched_sales.agg(F.max(xxhash64("*")))
    )


def test_orphan_checks_use_partial_aggregation_and_skew_join(
    hot_sales, given, small_partitions, final_plan
):
    dimensions = {"product_id": given("wh_products"), "store_id": given("wh_stores")}
    plan = final_plan(find_unknown_keys(hot_sales, dimensions).agg(count("*")))
    assert (
        plan.count("Range (") == 1
        and plan.split("Range (")[0].split("Exchange")[-1].count("Aggregate") == 1
    )
    assert "skew=true" in final_plan(
        find_orphan_rows(hot_sales, "sale_id", dimensions).agg(F.max("sale_id"))
    )


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (exports.dimension_conflicts, "sales_raw", 1),
        (reports.dashboard_refresh, "wh_sales", 0),
    ],
)
def test_query_avoids_repeated_table_scans(
    spark, given_dir, final_plan, query, table, scans
):
    assert final_plan(query(spark, given_dir)).count(f"{table}.parquet") == scans


def test_running_totals_update_pushes_down_bucket_filter(spark, tmp_path, final_plan):
    totals = RunningTotals("totals", ("id",), ("total",))
    snapshot = totals.start(
        Snapshot.open(spark, str(tmp_path)),
        spark.range(50_000).withColumn("total", lit(1)),
    )
    snapshot = totals.add(
        snapshot.publish(), spark.range(3).withColumn("total", lit(1))
    )
    assert "PushedFilters: [In(bucket" in final_plan(
        totals.stored_for(snapshot, spark.range(10))
    )


def test_keyed_table_read_uses_single_sort(spark, tmp_path, final_plan):
    snapshot = Snapshot.open(spark, str(tmp_path))
    for line in (2, 1, 3):
        snapshot = snapshot.stage(
            append={
                "names": spark.range(3).selectExpr(
                    "id", f"'{line}' AS rank", f"{line} AS line"
                )
            }
        )
    names = snapshot.keyed("names", ["id"], "line").read("names")
    assert final_plan(names).count("Sort [") == 1
    assert sorted(names.collect()) == [(row_id, "1", 1) for row_id in range(3)]


def test_csv_string_columns_are_not_copied_through_numeric_casts(spark, final_plan):
    lines = spark.range(1).selectExpr(
        "'Oslo,' || id AS line_text", "2 AS width", "array(0, 1) AS places"
    )
    tokenized = lines.withColumn("fields", parse_record(col("line_text")))
    typed = parse_typed_rows(
        tokenized, StructType.fromDDL("city string, age int"), Dialect(["NA"]), []
    )
    assert (
        len([node for node in final_plan(typed).splitlines() if "city#" in node]) <= 2
    )
    assert typed.collect() == [("Oslo", 0, None, None)]


def test_self_join_with_aggregate_splits_skewed_partitions(
    spark, small_partitions, final_plan
):
    ids = spark.range(60_000, numPartitions=8)
    df = ids.selectExpr("if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS text")
    joined = skew_aware_join(df, df.groupBy("key").count(), "key")
    assert "skew=true" in final_plan(joined.agg(F.max("text"), F.max("count")))


def test_small_batch_is_broadcast_to_avoid_shuffling_target_table(
    spark, settings, final_plan
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    plan = final_plan(find_new_rows(spark.range(-5, 5), spark.range(1_000_000), "id"))
    assert "BroadcastHashJoin" in next(
        line for line in plan.splitlines() if "LeftSemi" in line
    )


@pytest.mark.parametrize(
    "query",
    [
        revenue.serve_revenue_requests,
        fraud.serve_fraud_requests,
        segments.serve_segments_by_frequency,
        recommendations.best_seller_correlation_matrix,
        recommendations.customer_recommendations,
    ],
)
def test_scoring_avoids_python_udfs_and_cross_joins(spark, odd_dir, final_plan, query):
    plan = final_plan(query(spark, odd_dir))
    assert not [
        node
        for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
        if node in plan
    ]
