"""Physical plan checks: batch jobs stay in the JVM, filters and column pruning reach the scans."""

import pytest

from emporium.plans import escrow, statistics


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_read_only_needed_columns(spark, small_dir):
    df = statistics.product_statistics(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:bigint>" in text
    assert "ReadSchema: struct<order_id:bigint,status:string>" in text
    assert "line_id" not in text


def test_statistics_aggregate_before_the_shuffle(spark, small_dir):
    text = plan_text(statistics.product_statistics(spark, small_dir))
    assert "partial_sum" in text


@pytest.mark.parametrize("job", [escrow.escrow_final_state, escrow.payment_outcomes, escrow.delivery_lead_times],
                         ids=["final_state", "payment_outcomes", "lead_times"])
def test_escrow_never_gathers_an_order_log(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "Window" not in text and "collect_list" not in text
    assert "partial_min" in text


def test_category_ranking_has_no_global_window_over_rows(spark, small_dir):
    text = plan_text(statistics.category_statistics(spark, small_dir))
    # the only window runs over per-partition counts, which are partitioned by nothing but tiny
    assert text.count("Window [") <= 1
    assert "RangePartitioning" in text or "Scan ExistingRDD" in text


def test_stream_actions_are_laid_out_by_order_once(spark, small_dir):
    from pyspark.sql import functions as F
    from emporium.operators.escrow import settle, unsettled
    from emporium.sources.tables import read_tables
    actions, orders = read_tables(spark, small_dir, "order_actions", "shop_orders")
    escrows = unsettled(orders).withColumn("last_seq", F.lit(None).cast("bigint"))
    text = plan_text(settle(actions.withColumn("_key", F.col("order_id_raw").try_cast("bigint")), escrows))
    assert text.count("Exchange hashpartitioning") <= 2


def test_constraint_checks_deal_keys_into_small_parts(spark):
    from emporium.operators import quality
    lines = spark.range(10).selectExpr("id AS line_id", "id AS order_id")
    orders = spark.range(5).selectExpr("id AS order_id")
    for report in (quality.duplicate_keys("order_lines", lines),
                   quality.orphans("order_lines", lines, "order_id", orders, "order_id")):
        assert f", {quality.PARTS}), REPARTITION_BY_NUM" in plan_text(report)
