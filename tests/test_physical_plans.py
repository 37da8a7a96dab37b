"""Tests for the physical plan properties that affect job scalability."""

import re

import pytest

from tallylog.plans import catalog
from tallylog.plans.changelogs import state_reconcile
from tallylog.plans.log_health import consumer_backlog
from tallylog.plans.lookups import enrich_bookings_as_of
from tallylog.plans.published_counts import published_counts_reconcile
from tallylog.plans.reference_table import item_ref_latest, item_ref_versions


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(job):
        job(session, small_tables).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "enrich_bookings_as_of",
        "enrich_bookings_fixed_table",
        "dropped_bookings",
        "booking_accounting_daily",
        "payload_item_overwrites",
        "item_count_inflation",
        "reference_wait_quantiles",
        "state_loss_impact",
        "handoff_decode",
        "hot_keys_estimate",
    ],
)
def test_plan_parses_payloads_once_in_jvm_and_avoids_cross_joins(plan_of, name):
    plan = plan_of(catalog.JOBS[name])
    assert plan.count("from_json(") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    # Only tables size-checked by broadcast_if_small appear as a LocalTableScan, and nothing else
    # may be broadcast.
    assert not re.search("BroadcastExchange.*\n(?!.*LocalTableScan)", plan)


def test_as_of_join_shuffles_bookings_by_key_once(plan_of):
    plan = plan_of(enrich_bookings_as_of)
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("booking_log.parquet") == 1


def test_windows_with_same_partition_key_share_one_shuffle(plan_of):
    plan = plan_of(item_ref_versions)
    assert (plan.count("Window ["), plan.count("Exchange")) == (3, 1)


def test_snapshot_uses_partial_aggregation_before_shuffle(plan_of):
    assert re.search("Exchange.*partial_max", plan_of(item_ref_latest), re.DOTALL)


def test_join_reuses_shuffle_from_upstream_aggregation(plan_of):
    assert plan_of(state_reconcile).count("Exchange hashpartitioning") == 2


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(store,auto-count-0000000014)" in plan_of(published_counts_reconcile)
    assert "msg_" not in plan_of(consumer_backlog)
