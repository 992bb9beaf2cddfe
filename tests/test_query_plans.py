"""Test column pruning, predicate pushdown and shuffle counts in the core jobs' physical plans."""

import re

import pytest
from tenderlens.plans import dataset, pages, reports
from tenderlens.sources.tables import read_table


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job):
        job(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (reports.price_gaps, "bid_id vendor_rank vendor_price"),
        (reports.top_repeat_winners, "record_id bid_id winner_name"),
        (
            dataset.flag_anomalies,
            "record_id bid_id bid_value vendor_rank vendor_price winner_price",
        ),
        (pages.evaluate_result_pages, "fetch_id html"),
    ],
)
def test_single_scan_with_column_pruning_and_predicate_pushdown(plan_of, job, columns):
    plan = plan_of(job)
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert "PushedFilters: [IsNotNull" in plan


@pytest.mark.parametrize(
    ("job", "shuffles", "python_stages"),
    [
        (dataset.clean_prices, 0, 0),
        (dataset.flag_anomalies, 1, 0),
        (reports.price_gaps, 1, 0),
    ],
)
def test_shuffle_and_python_stage_counts(plan_of, job, shuffles, python_stages):
    plan = plan_of(job)
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "MapInArrow"),
    ) == (shuffles, python_stages)


def test_flag_anomalies_avoids_window_for_skewed_bids(skew_spark, sample_dir, capsys):
    dataset.flag_anomalies(skew_spark, sample_dir).explain("formatted")
    assert count_plan_nodes(capsys.readouterr().out, "Window") == 0
