import pytest

from emporium.plans import statistics as plans
from tests.helpers import assert_same_rows

CASES = [
    (plans.product_statistics, plans.PRODUCT_STATISTICS_SQL),
    (plans.product_statistics_fanout, plans.PRODUCT_STATISTICS_FANOUT_SQL),
    (plans.category_totals, plans.CATEGORY_TOTALS_SQL),
    (plans.category_statistics, plans.CATEGORY_STATISTICS_SQL),
    (plans.monthly_product_units, plans.MONTHLY_PRODUCT_UNITS_SQL),
    (plans.order_price_audit, plans.ORDER_PRICE_AUDIT_SQL),
    (plans.top_products_by_units, plans.TOP_PRODUCTS_BY_UNITS_SQL),
    (plans.customer_order_summary, plans.CUSTOMER_ORDER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_statistics_match_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same_rows(job(spark, folder), sql, folder)


def test_json_outputs_round_trip(spark, small_dir, tmp_path):
    import json
    stats = {r.name: (r.sold, r.waiting) for r in plans.product_statistics(spark, small_dir).collect()}
    docs = plans.product_statistics_json(spark, small_dir, output_dir=str(tmp_path / "p")).collect()
    assert len(docs) == len(stats)
    for row in docs:
        parsed = json.loads(row.json)
        assert set(parsed) == {"name", "sold", "waiting"}
        assert stats[row.name] == (parsed["sold"], parsed["waiting"]) and parsed["name"] == row.name
    ranking = [r.category for r in plans.category_statistics(spark, small_dir).orderBy("position").collect()]
    doc = plans.category_statistics_json(spark, small_dir, output_dir=str(tmp_path / "c")).collect()
    assert len(doc) == 1 and json.loads(doc[0].json) == {"statistics": ranking}
    # the folders hold the documents themselves, one per line
    written = [line for f in (tmp_path / "p").rglob("part-*") for line in f.read_text(encoding="utf-8").splitlines()]
    assert sorted(json.loads(line)["name"] for line in written) == sorted(stats)
