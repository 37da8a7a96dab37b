"""Tests that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from tallylog.operators.slices import HOT_KEY_SETTING
from tallylog.plans import (
    bookings,
    bookings_sql,
    catalog,
    changelogs,
    changelogs_sql,
    clicks,
    clicks_sql,
    events,
    events_sql,
    item_counts,
    item_counts_sql,
    live_counts,
    live_counts_sql,
    log_health,
    log_health_sql,
    lookups,
    lookups_sql,
    migration,
    migration_sql,
    predictions,
    predictions_sql,
    published_counts,
    published_counts_sql,
    reference_table,
    reference_table_sql,
    saved_state,
    saved_state_sql,
    takeovers,
    takeovers_sql,
    upgrades,
    upgrades_sql,
)
from tests.support import row_multiset, run_duckdb

pytestmark = pytest.mark.filterwarnings("ignore::tallylog.errors.UnnamedStateWarning")

STATEMENTS = {
    bookings.booking_json_parse: bookings_sql.TYPED_BOOKINGS,
    bookings.booking_quarantine: bookings_sql.REJECTED_BOOKINGS,
    bookings.booking_rekey_export: bookings_sql.REKEYED_BOOKINGS,
    bookings.booking_field_census: bookings_sql.FIELD_PROFILE,
    bookings.booking_log_archive_stream: bookings_sql.ARCHIVE_SUMMARY,
    reference_table.item_ref_latest: reference_table_sql.CURRENT_ITEM_RECORDS,
    reference_table.item_ref_versions: reference_table_sql.ITEM_PERIODS,
    reference_table.reference_state_growth: reference_table_sql.DAILY_GROWTH,
    reference_table.split_reference_keys: reference_table_sql.SPLIT_KEYS,
    reference_table.item_ref_upsert_stream: reference_table_sql.CURRENT_ITEMS,
    reference_table.live_deliveries_per_item_stream: (
        reference_table_sql.CURRENT_DELIVERIES_PER_ITEM
    ),
    lookups.enrich_bookings_as_of: lookups_sql.ENRICHED_AS_OF,
    lookups.enrich_bookings_fixed_table: lookups_sql.ENRICHED_FROM_FINAL_TABLE,
    lookups.dropped_bookings: lookups_sql.DROPPED_BOOKINGS,
    lookups.booking_accounting_daily: lookups_sql.DAILY_OUTCOMES,
    lookups.dropped_booking_redrive: lookups_sql.RECOVERED_BOOKINGS,
    lookups.as_of_vs_final_drift: lookups_sql.FINAL_TABLE_DRIFT,
    lookups.payload_item_overwrites: lookups_sql.OVERWRITTEN_ITEMS,
    item_counts.deliveries_per_item_batch: item_counts_sql.BOOKINGS_PER_ITEM,
    item_counts.count_log_export: item_counts_sql.COUNT_RECORDS,
    item_counts.item_count_updates: item_counts_sql.COUNT_UPDATES,
    item_counts.item_count_inflation: item_counts_sql.COUNT_INFLATION,
    item_counts.item_counts_incremental_merge: item_counts_sql.COUNTS_WITH_RUNS,
    live_counts.deliveries_per_item_stream: item_counts_sql.BOOKINGS_PER_ITEM,
    live_counts.deliveries_per_item_offset_order: live_counts_sql.BOOKINGS_PER_ITEM_BY_OFFSET,
    live_counts.handoff_log_export: live_counts_sql.HANDOFF_BOOKINGS,
    live_counts.deliveries_per_item_unnamed: item_counts_sql.BOOKINGS_PER_ITEM,
    live_counts.deliveries_per_item_live_topics: item_counts_sql.BOOKINGS_PER_ITEM,
    live_counts.deliveries_per_item_fixed_table_stream: live_counts_sql.BOOKINGS_PER_FINAL_ITEM,
    live_counts.enrich_bookings_stream: lookups_sql.ENRICHED_AS_OF,
    live_counts.staged_item_counts_stream: live_counts_sql.STAGED_COUNTS,
    upgrades.deliveries_resume_after_edit: upgrades_sql.COUNTS_AROUND_EDIT,
    upgrades.deliveries_resume_after_failure: upgrades_sql.COUNTS_WITH_QUARANTINED,
    upgrades.deliveries_state_handover: upgrades_sql.COUNTS_AROUND_HANDOVER,
    upgrades.regroup_by_destination_stream: upgrades_sql.BOOKINGS_PER_DESTINATION,
    saved_state.state_store_export: saved_state_sql.STORE_CONTENTS,
    saved_state.state_change_history: saved_state_sql.STORE_CHANGES,
    saved_state.reprocess_history_to_commits: saved_state_sql.STORE_CONTENTS_AT_COMMITS,
    saved_state.deliveries_resume_from_commits: saved_state_sql.COUNTS_AROUND_COMMITS,
    saved_state.backfill_then_stream: saved_state_sql.COUNTS_AROUND_BACKFILL,
    takeovers.unnamed_jobs_to_named_state: takeovers_sql.STATE_AROUND_NAMING,
    changelogs.changelog_migrate: changelogs_sql.MIGRATED_CHANGELOG,
    changelogs.changelog_repartition: changelogs_sql.REPARTITIONED_CHANGELOG,
    changelogs.changelog_rebuild: changelogs_sql.REBUILT_STORES,
    changelogs.changelog_rebuild_to_cut: changelogs_sql.STORES_AT_CUTOFF,
    changelogs.changelog_compact: changelogs_sql.COMPACTED_CHANGELOG,
    changelogs.store_restore_from_backup: changelogs_sql.RESTORED_STORES,
    changelogs.state_reconcile: changelogs_sql.BACKUP_DIFFERENCES,
    changelogs.store_inventory: changelogs_sql.STORE_INVENTORY,
    changelogs.store_lineage: changelogs_sql.STORE_LINEAGE,
    changelogs.recover_lost_counts: changelogs_sql.RECOVERED_COUNTS,
    migration.migrate_deliveries_to_named_state: migration_sql.MIGRATED_COUNTS,
    migration.state_loss_impact: migration_sql.COLD_START_LOSSES,
    migration.handoff_decode: migration_sql.DECODED_HANDOFFS,
    migration.handoff_migrate: migration_sql.MIGRATED_HANDOFFS,
    migration.handoff_drain: migration_sql.DRAINED_COUNTS,
    published_counts.count_log_import: published_counts_sql.CURRENT_COUNTS,
    published_counts.published_counts_reconcile: published_counts_sql.COUNT_DIFFERENCES,
    published_counts.published_count_repair: published_counts_sql.REPAIRED_COUNTS,
    published_counts.count_drop_alerts_stream: published_counts_sql.COUNT_DROPS,
    clicks.click_counts_batch: clicks_sql.CLICK_COUNTS,
    clicks.click_count_updates: clicks_sql.CLICK_COUNT_UPDATES,
    clicks.total_clicks_stream: clicks_sql.TOTAL_CLICKS,
    clicks.valid_clicks_stream: clicks_sql.VALID_CLICKS,
    clicks.click_counts_once_stream: clicks_sql.DISTINCT_CLICKS,
    clicks.clicks_resume_with_filter: clicks_sql.CLICKS_AROUND_EDIT,
    clicks.click_counts_from_old_state: clicks_sql.CLICKS_WITH_CARRYOVER,
    log_health.consumer_backlog: log_health_sql.BACKLOG,
    log_health.log_order_audit: log_health_sql.ORDER_AUDIT,
    events.custom_enrich_count_events: events_sql.EVENTS_PER_SIGNUP,
    predictions.item_count_forecast: predictions_sql.WEEK_AHEAD_FORECAST,
}
ESTIMATES = {
    lookups.reference_wait_quantiles,
    live_counts.distinct_deliveries_per_item_stream,
    log_health.state_key_estimate,
    log_health.hot_keys_estimate,
    predictions.dropped_booking_item_guess,
}
# These queries omit trailing columns whose values are implementation-defined.
PARTIAL_STATEMENTS = {
    takeovers.deliveries_restore_from_own_changelog: takeovers_sql.OWN_CHANGELOG_VALUES,
}

# The low threshold makes nearly every key in the edge-case tables a hot key.
HOT_KEY_ROWS = {"small_tables": "50000", "awkward_tables": "2"}


def run_alone(spark, job, tables, hot_key_rows):
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, hot_key_rows)
    result = job(session, tables).toArrow()
    assert not session.streams.active
    return result


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected jobs concurrently, since one job on small tables leaves most cores idle."""
    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, tables): pool.submit(
            run_alone, spark, job, request.getfixturevalue(tables), HOT_KEY_ROWS[tables]
        )
        for job, tables in map(itemgetter("job", "tables"), cases)
    }
    pool.shutdown(cancel_futures=True)


def test_every_job_has_reference_sql_or_is_an_estimate():
    assert set(catalog.JOBS.values()) == {*STATEMENTS, *PARTIAL_STATEMENTS, *ESTIMATES}


@pytest.mark.parametrize("tables", HOT_KEY_ROWS)
@pytest.mark.parametrize(
    "job", STATEMENTS | PARTIAL_STATEMENTS, ids=lambda job: job.__name__
)
def test_job_matches_reference_sql(job, tables, results, request):
    expected = run_duckdb(
        request.getfixturevalue(tables), (STATEMENTS | PARTIAL_STATEMENTS)[job]
    )
    actual = results[job, tables].result()
    if job in PARTIAL_STATEMENTS:
        actual = actual.select(range(expected.num_columns))
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert row_multiset(actual) == row_multiset(expected)
