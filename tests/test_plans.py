"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest

from postharbor.plans.catalog import get_named_queries
from postharbor.sources.landing import LandingFolder
from postharbor.storage.documents import DocumentStore
from postharbor.storage.table import keep_latest
from postharbor.streaming.ingest import Ingest
from tests.support import land, get_physical_plan, post

QUERIES = get_named_queries()


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_ingest_batch_parses_once_and_deduplicates_before_single_shuffle(
    spark, tmp_path
):
    land(tmp_path / "landing", "a.log", [post(1, "a")])
    ingest = Ingest(
        DocumentStore(spark, str(tmp_path / "store")), str(tmp_path / "checkpoint")
    )
    plan = get_physical_plan(
        keep_latest("doc_id", "version")(
            ingest.documents(LandingFolder(spark, str(tmp_path / "landing")).read())
        )
    )
    assert plan.count("from_json(") == nodes(plan, "Exchange") == 1
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Filter", plan.partition("\n\n")[0], re.DOTALL
    )
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["track_filter", "keyword_exclude_filter"])
def test_filters_prune_columns_and_lowercase_text_once(spark, odd_capture, name):
    plan = get_physical_plan(QUERIES[name](spark, odd_capture))
    assert "ReadSchema: struct<seq:bigint,id:bigint,text:string>" in plan
    assert "PushedFilters: [IsNotNull(text)]" in plan
    assert plan.count("lower(") == 1
    assert nodes(plan, "Exchange") == 0


@pytest.mark.parametrize(
    "name",
    ["stage_funnel", "rate_limit_loss", "store_integrity_check", "schema_drift_report"],
)
def test_raw_json_is_scanned_once(spark, odd_capture, name):
    assert (
        nodes(get_physical_plan(QUERIES[name](spark, odd_capture)), "Scan parquet") == 1
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "progress_monitor",
        "progress_report",
        "ingest_backlog",
        "arrival_gaps",
        "volume_alerts",
        "lookup_by_id",
        "delivery_audit",
    ],
)
def test_plan_has_no_forced_broadcast_or_cartesian_product(spark, odd_capture, name):
    assert not re.search(
        "Broadcast|CartesianProduct|Python",
        get_physical_plan(QUERIES[name](spark, odd_capture)),
    )


def test_landing_search_scans_once_and_probes_use_whole_stage_codegen(
    spark, odd_capture
):
    result_df = QUERIES["landing_search"](spark, odd_capture)
    assert (
        len(re.findall(r"Location: .*landed_lines", get_physical_plan(result_df))) == 1
    )
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|SortMerge", final_plan)
    assert final_plan.count("Generate") - 1 == final_plan.count("* Generate") == 3
