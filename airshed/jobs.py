"""Job registry. Each job takes a SparkSession and the input directory, and returns a DataFrame."""

from airshed.plans.archive import backfill, redrive, topics
from airshed.plans.audit import delivery, feeds, lateness, registry
from airshed.plans.geography import comparisons, network, regions
from airshed.plans.ingest import catalog, cycle
from airshed.plans.models import mixtures, patterns, regressions
from airshed.plans.quality import coverage, faults, repairs
from airshed.plans.reports import air_quality, summaries
from airshed.plans.serving import extracts, merges
from airshed.plans.sketches import estimates
from airshed.streaming import topic_jobs, view_jobs

_ALL_JOBS = (
    catalog.discover_sensors,
    catalog.parameter_catalog,
    catalog.sensor_registry,
    catalog.discover_all_scopes,
    catalog.scope_parameter_codes,
    catalog.scope_locations,
    cycle.ingest_cycle,
    cycle.ingest_crash_recovery,
    cycle.normalize_measurements,
    cycle.incremental_readings,
    cycle.advance_cursors,
    cycle.sensor_poll_progress,
    cycle.ingest_stats,
    topic_jobs.stream_clean_records,
    topic_jobs.stream_minute_revisions,
    topic_jobs.stream_serving_upsert,
    topic_jobs.stream_three_sinks_restart,
    topic_jobs.pages_to_serving,
    topic_jobs.stream_dead_letters,
    topic_jobs.stream_late_data,
    topic_jobs.stream_clock_guard,
    redrive.redrive_dead_letters,
    view_jobs.stream_page_ingest,
    view_jobs.stream_latest_readings,
    view_jobs.stream_sliding_averages,
    view_jobs.stream_reporting_sessions,
    view_jobs.stream_threshold_alerts,
    view_jobs.stream_fine_coarse_pairs,
    view_jobs.stream_country_hourly,
    backfill.backfill_clean_readings,
    backfill.backfill_minute_averages,
    backfill.restate_corrected_windows,
    topics.parse_raw_messages,
    topics.fold_window_revisions,
    merges.replay_revisions_into_serving,
    merges.backfill_serving_merge,
    extracts.export_sparse_items,
    extracts.serving_key_collisions,
    extracts.serving_rollups,
    delivery.message_funnel,
    delivery.lost_deliveries,
    delivery.rewind_cursors,
    feeds.payload_field_drift,
    feeds.refetched_measurements,
    lateness.lateness_what_if,
    lateness.delivery_lag_by_sensor,
    registry.cursor_health,
    registry.registry_mismatches,
    repairs.repair_default_coordinates,
    repairs.harmonize_units,
    repairs.pm25_with_humidity,
    coverage.sensor_history,
    coverage.reporting_gaps,
    coverage.daily_completeness,
    coverage.fill_hourly_gaps,
    faults.flatline_runs,
    faults.spike_readings,
    faults.clipped_baselines,
    air_quality.rolling_hourly_means,
    air_quality.exceedance_episodes,
    air_quality.worst_locations_daily,
    air_quality.hourly_air_quality_bands,
    summaries.network_coverage_cube,
    summaries.local_day_summary,
    summaries.chart_downsample,
    summaries.location_hour_matrix,
    network.nearest_monitors,
    network.colocated_sites,
    network.calibration_hops,
    comparisons.neighbour_agreement,
    comparisons.sensor_drift_trends,
    regions.pm25_daily_map,
    regions.regional_pollution_events,
    estimates.approx_value_quantiles,
    estimates.approx_active_sensors,
    estimates.approx_chatty_sensors,
    estimates.approx_already_sent,
    regressions.calibrate_low_cost_sensors,
    regressions.forecast_next_hour,
    regressions.estimate_missing_pm10,
    patterns.cluster_daily_shapes,
    patterns.classify_faulty_days,
    mixtures.unusual_location_hours,
    mixtures.pollution_source_factors,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
