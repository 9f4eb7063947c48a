"""Registry of all reports, jobs and streams, keyed by name for the CLI."""

from plinth.intake import sheets, staging
from plinth.ledger import allocation, posting, schedules, totals
from plinth.lifecycle import edits, replay
from plinth.maintenance import backfill, buyers, deletion, migration, orphans
from plinth.models import cancellation, forecast, pricing
from plinth.notify import outbox
from plinth.plans import back_office, newer_exports, nightly, publishing
from plinth.quality import constraints, duplicates, links
from plinth.reports import (
    financials,
    inventory,
    kpis,
    receivables,
    restatement,
    sketches,
    trends,
)
from plinth.streaming import (
    deliveries,
    edit_queue,
    entries,
    journal,
    receipts,
    revisions,
)


def _index_by_name(*functions):
    return {function.__name__: function for function in functions}


# Reports are read-only and are called as ``report(spark, source)``.
REPORTS = _index_by_name(
    staging.staged_missing_due_date,
    schedules.validate_templates,
    schedules.generate_schedules,
    schedules.unplanned_bookings,
    allocation.schedule_open_balance,
    posting.complete_paid_bookings,
    replay.replay_booking_states,
    replay.replay_instalments,
    replay.replay_allocations,
    replay.replay_unit_statuses,
    outbox.due_reminders,
    constraints.type_sheet_cells,
    constraints.check_row_rules,
    constraints.check_stored_rules,
    constraints.check_stored_keys,
    constraints.check_amount_match,
    constraints.check_unique_keys,
    links.check_foreign_keys,
    links.check_block_links,
    constraints.check_schedule_pair,
    constraints.check_directed_credit,
    constraints.check_status_consistency,
    duplicates.double_booked_units,
    duplicates.suspected_duplicate_payments,
    duplicates.buyer_identity_clusters,
    financials.unit_financial_summary,
    financials.outstanding_balances,
    financials.unit_financials,
    financials.current_due_schedule,
    financials.unit_dashboard,
    financials.dashboard_master,
    financials.agreement_dashboard,
    financials.received_by_unit,
    financials.demand_vs_received,
    inventory.latest_active_booking,
    inventory.unit_live_status,
    inventory.inventory_status,
    inventory.inventory_categories,
    inventory.inventory_availability,
    inventory.block_floor_board,
    kpis.portfolio_kpis,
    kpis.portfolio_kpis_exact,
    kpis.agreement_summary,
    kpis.dashboard_kpi_cards,
    kpis.agent_performance,
    trends.revenue_summary,
    trends.booking_trends,
    trends.revenue_trend,
    trends.collection_efficiency,
    trends.month_end_outstanding,
    trends.cohort_collection_curve,
    trends.collections_rollup,
    restatement.revenue_restatement,
    receivables.receivables_ageing,
    receivables.booking_statement,
    receivables.ledger_reconciliation,
    receivables.instalment_settlement_delay,
    receivables.refunds_due,
    receivables.top_debtors,
    sketches.approx_paying_buyers,
    sketches.approx_receipt_quantiles,
    forecast.collections_forecast,
)

# ``job(spark, data_dir, warehouse_dir)`` commits to a warehouse and returns a report of its work.
JOBS = _index_by_name(
    sheets.form_submit_dispatch,
    sheets.client_intake,
    sheets.booking_intake,
    sheets.payment_intake,
    sheets.payment_json_intake,
    sheets.template_bulk_upload,
    staging.load_staged_payments,
    staging.load_staged_schedules,
    staging.merge_staged_due_dates,
    schedules.open_new_bookings,
    schedules.overdue_sweep,
    allocation.allocate_fifo,
    totals.refresh_total_paid,
    posting.create_agreements,
    posting.post_payments,
    edits.apply_status_edits,
    edits.cancellation_cascade,
    replay.booking_status_history,
    outbox.daily_payment_reminders,
    outbox.daily_birthday_greetings,
    backfill.backfill_agreement_units,
    migration.migrate_snapshot_schema,
    deletion.cascade_delete_projects,
    deletion.cascade_delete_bookings,
    deletion.cascade_delete_blocks,
    deletion.delete_units_and_buyers,
    orphans.quarantine_orphans,
    buyers.merge_duplicate_buyers,
    deliveries.repair_late_bookings,
    cancellation.cancellation_risk,
    pricing.booking_price_model,
    back_office.intake_and_post,
    back_office.ledger_cycle,
    newer_exports.merge_newer_export,
    newer_exports.settle_export_conflicts,
    newer_exports.repost_corrected_receipts,
    newer_exports.pending_receipts,
    newer_exports.release_quarantined_rows,
    nightly.nightly_close,
    publishing.publish_dashboard_datasets,
    publishing.sheets_to_dashboards,
)

STREAMS = {
    stream.name: stream
    for stream in (
        entries.INTAKE,
        entries.SHEET_FILES,
        entries.LIVE_LEDGER,
        journal.LEDGER,
        journal.STATUS_EDITS,
        edit_queue.EDIT_QUEUE,
        deliveries.LATE_EVENTS,
        deliveries.LEDGER_CORRECTIONS,
        receipts.ALLOCATIONS,
        receipts.REVENUE,
        receipts.BALANCES,
        revisions.REVISED_RECEIPTS,
    )
}
