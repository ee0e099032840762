"""Physical plans keep the properties the jobs are built for."""

import os

from bazaar.operators import crawl as C
from bazaar.plans import catalog, feed, search
from bazaar.sources.tables import read_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_filter_parses_json_again(spark, tables_root):
    details = read_table(spark, os.path.join(tables_root, "sf0.001"), "detail_responses")
    plan = _plan(C.usable_details(details))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("parseJson" in line for line in filters)


def test_filters_reach_the_scan(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    docs_plan = _plan(search.kv_match_distinct(spark, tables))
    assert "PushedFilters: [IsNotNull(_index), EqualTo(_index,kv)]" in docs_plan
    topic_plan = _plan(feed.list_topic_records(spark, tables))
    assert "EqualTo(topic,catalog-items)" in topic_plan


def test_reports_run_without_python(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    for job in (catalog.best_sellers, catalog.shop_summary, catalog.location_category_rollup):
        plan = _plan(job(spark, tables))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_bodies_stay_out_of_the_latest_detail_shuffle(spark, tables_root):
    details = read_table(spark, os.path.join(tables_root, "sf0.001"), "detail_responses")
    plan = C.newest_per_key(C.hashed(C.usable_details(details)), ["itemid", "shopid"], C.DETAIL_FIELDS)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert moved and not any("body#" in part or "doc#" in part for part in moved)


def test_rejects_cost_no_second_parse(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    for job in (catalog.item_keys_from_search, catalog.items_from_details, search.decode_kv_documents):
        assert "parse" not in _plan(job(spark, tables)).lower()


def test_one_pass_keeps_rejects_beside_results(spark, tables_root, scratch):
    tables = os.path.join(tables_root, "sf0.001")
    catalog.items_from_details(spark, tables, out_dir=scratch)
    rejects = spark.read.parquet(os.path.join(scratch, "details-*")).filter("reason is not null")
    want = C.classify_details(read_table(spark, tables, "detail_responses")).filter("reason is not null")
    assert rejects.count() == want.count() > 0
    assert rejects.filter("body is null and reason != 'no_response'").count() == 0
