"""Registry of the jobs the CLI can run on a directory of input tables, keyed by name."""

from smeltery.plans import (
    changes,
    deliveries,
    districts,
    estimates,
    exports,
    gates,
    history,
    incremental,
    maintenance,
    matching,
    monitoring,
    names,
    predictions,
    quality,
    refresh,
    renames,
    salvage,
    schemas,
    serving,
    steps,
)
from smeltery.streaming import changes as change_streams
from smeltery.streaming import layers as layer_streams

JOBS = {
    job.__name__: job
    for job in (
        refresh.bronze_ingest,
        refresh.silver_clean,
        refresh.gold_by_state,
        refresh.refresh_feed_to_gold,
        refresh.districts_refresh,
        incremental.refresh_new_loads,
        serving.classify_by_rules,
        serving.export_sorted_silver,
        serving.gold_region_rollup,
        serving.gold_backfill_by_load,
        history.silver_latest_records,
        history.load_diff,
        history.load_version_history,
        maintenance.reload_one_date,
        maintenance.rollback_load,
        gates.silver_strict,
        gates.quality_gate_publish,
        deliveries.quarantine_malformed_lines,
        salvage.salvage_malformed_lines,
        deliveries.feed_schema_check,
        deliveries.detect_feed_delimiters,
        deliveries.delivery_reconciliation,
        deliveries.resent_files,
        quality.silver_quarantine,
        quality.quality_report_by_load,
        quality.column_profile,
        quality.conversion_losses,
        quality.conflicting_ids,
        quality.layer_reconciliation,
        quality.audit_sample_by_state,
        monitoring.distribution_drift_by_load,
        monitoring.change_log_reconciliation,
        monitoring.export_agreement_by_sender,
        changes.cdc_merge_silver,
        changes.cdc_update_gold,
        changes.cdc_version_history,
        changes.cdc_gold_at_month_ends,
        changes.cdc_sequence_audit,
        changes.resolve_successor_ids,
        schemas.ingest_headed_exports,
        schemas.evolve_bronze_schema,
        schemas.schema_drift_report,
        schemas.infer_column_types,
        exports.consolidate_exports,
        renames.match_renamed_columns,
        renames.ingest_renamed_exports,
        districts.gold_districts_by_state,
        districts.orphan_districts,
        districts.reparent_districts,
        names.repair_names,
        names.repair_states,
        names.shared_names,
        names.recover_missing_ids,
        names.near_duplicate_names,
        names.duplicate_clusters,
        estimates.approx_distinct_ids,
        estimates.approx_frequent_names,
        estimates.approx_change_delays,
        matching.learn_duplicate_match,
        predictions.predict_missing_state,
        predictions.score_suspect_names,
        predictions.forecast_load_volume,
        layer_streams.stream_bronze_ingest,
        layer_streams.stream_layers_to_gold,
        change_streams.stream_change_log,
        change_streams.stream_cdc_upsert,
        change_streams.stream_daily_change_counts,
        steps.scan_delimited,
        steps.scan_table,
        steps.sink_create,
        steps.sink_replace,
        steps.project_columns,
        steps.require_not_null,
        steps.classify_region,
        steps.trim_columns,
        steps.standardize_text,
        steps.cast_lenient,
        steps.stamp_ingestion_date,
        steps.count_by_group,
        steps.latest_by_group,
        steps.sort_summary,
        steps.rows_written,
    )
}
