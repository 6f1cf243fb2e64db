"""Each job against the plain-SQL statement of its result, on the smallest tables and the odd copy."""

import os

import pytest

from conftest import assert_same_rows, data_dir, duck
from tidewatch.plans import access, capacity, demand, eda, forecast_features, monitor, traffic
from tidewatch.streaming import live

CASES = {
    "replicas_proactive": (capacity.replicas_proactive, capacity.REPLICAS_PROACTIVE_SQL),
    "replicas_reactive": (capacity.replicas_reactive, capacity.REPLICAS_REACTIVE_SQL),
    "forecast_deviation": (capacity.forecast_deviation, capacity.FORECAST_DEVIATION_SQL),
    "replicas_desired": (capacity.replicas_desired, capacity.REPLICAS_DESIRED_SQL),
    "scaling_decisions": (capacity.scaling_decisions, capacity.SCALING_DECISIONS_SQL),
    "cluster_health": (capacity.cluster_health, capacity.CLUSTER_HEALTH_SQL),
    "replicas_ratio": (capacity.replicas_ratio, capacity.REPLICAS_RATIO_SQL),
    "endpoint_replica_plan": (traffic.endpoint_replica_plan, traffic.ENDPOINT_REPLICA_PLAN_SQL),
    "host_traffic_share": (traffic.host_traffic_share, traffic.HOST_TRAFFIC_SHARE_SQL),
    "status_mix_hourly": (traffic.status_mix_hourly, traffic.STATUS_MIX_HOURLY_SQL),
    "daily_capacity_review": (capacity.daily_capacity_review, capacity.DAILY_CAPACITY_REVIEW_SQL),
    "deployment_tick_quality": (capacity.deployment_tick_quality, capacity.DEPLOYMENT_TICK_QUALITY_SQL),
    "client_sessions": (demand.client_sessions, demand.CLIENT_SESSIONS_SQL),
    "outage_detection": (demand.outage_detection, demand.OUTAGE_DETECTION_SQL),
    "access_log_scan": (access.access_log_scan, access.ACCESS_LOG_SCAN_SQL),
    "table_profile": (access.table_profile, access.TABLE_PROFILE_SQL),
    "value_domain": (access.value_domain, access.VALUE_DOMAIN_SQL),
    "request_split": (access.request_split, access.REQUEST_SPLIT_SQL),
    "time_range_filter": (access.time_range_filter, access.TIME_RANGE_FILTER_SQL),
    "series_tail": (access.series_tail, access.SERIES_TAIL_SQL),
    "chronological_split": (access.chronological_split, access.CHRONOLOGICAL_SPLIT_SQL),
    "request_rate": (traffic.request_rate, traffic.REQUEST_RATE_SQL),
    "gap_fill": (traffic.gap_fill, traffic.GAP_FILL_SQL),
    "traffic_rollup": (traffic.traffic_rollup, traffic.TRAFFIC_ROLLUP_SQL),
    "outage_flag": (traffic.outage_flag, traffic.OUTAGE_FLAG_SQL),
    "regime_label": (traffic.regime_label, traffic.REGIME_LABEL_SQL_FULL),
    "regime_counts": (traffic.regime_counts, traffic.REGIME_COUNTS_SQL),
    "calendar_features": (traffic.calendar_features, traffic.CALENDAR_FEATURES_SQL),
    "outage_split": (eda.outage_split, eda.OUTAGE_SPLIT_SQL),
    "inter_arrival": (eda.inter_arrival, eda.INTER_ARRIVAL_SQL),
    "iat_band_share": (eda.iat_band_share, eda.IAT_BAND_SHARE_SQL),
    "burst_profile": (eda.burst_profile, eda.BURST_PROFILE_SQL),
    "cv_multi_window": (eda.cv_multi_window, eda.CV_MULTI_WINDOW_SQL_FULL),
    "cv_summary": (eda.cv_summary, eda.CV_SUMMARY_SQL),
    "segment_compare": (eda.segment_compare, eda.SEGMENT_COMPARE_SQL),
    "error_rate": (eda.error_rate, eda.ERROR_RATE_SQL),
    "rolling_stats": (forecast_features.rolling_stats, forecast_features.ROLLING_STATS_SQL),
    "burst_dynamics": (forecast_features.burst_dynamics, forecast_features.BURST_DYNAMICS_SQL),
    "ewma": (forecast_features.ewma, forecast_features.EWMA_SQL_FULL),
    "baseline_residual": (forecast_features.baseline_residual, forecast_features.BASELINE_RESIDUAL_SQL),
    "residual_features": (forecast_features.residual_features, forecast_features.RESIDUAL_FEATURES_SQL),
    "direct_features": (forecast_features.direct_features, forecast_features.DIRECT_FEATURES_SQL),
    "forecast_naive": (forecast_features.forecast_naive, forecast_features.FORECAST_NAIVE_SQL),
    "regression_metrics": (forecast_features.regression_metrics, forecast_features.REGRESSION_METRICS_SQL),
    "residual_spikes": (forecast_features.residual_spikes, forecast_features.RESIDUAL_SPIKES_SQL),
    "jump_spikes": (forecast_features.jump_spikes, forecast_features.JUMP_SPIKES_SQL),
    "interval_breach": (forecast_features.interval_breach, forecast_features.INTERVAL_BREACH_SQL),
    "event_normalize": (monitor.event_normalize, monitor.EVENT_NORMALIZE_SQL),
    "point_upsert": (monitor.point_upsert, monitor.POINT_UPSERT_SQL),
    "request_classify": (monitor.request_classify, monitor.REQUEST_CLASSIFY_SQL),
    "field_pivot": (monitor.field_pivot, monitor.FIELD_PIVOT_SQL),
    "log_render": (monitor.log_render, monitor.LOG_RENDER_SQL),
    "live_window_metrics": (monitor.live_window_metrics, monitor.LIVE_WINDOW_METRICS_SQL),
    "live_error_rate": (monitor.live_error_rate, monitor.LIVE_ERROR_RATE_SQL),
    "metrics_history": (monitor.metrics_history, monitor.METRICS_HISTORY_SQL),
    "live_snapshot": (monitor.live_snapshot, monitor.LIVE_SNAPSHOT_SQL),
    "latest_per_series": (monitor.latest_per_series, monitor.LATEST_PER_SERIES_SQL),
    "slo_breach": (monitor.slo_breach, monitor.SLO_BREACH_SQL),
    "capacity_estimate": (monitor.capacity_estimate, monitor.CAPACITY_ESTIMATE_SQL),
    "endpoint_latency_profile": (monitor.endpoint_latency_profile, monitor.ENDPOINT_LATENCY_PROFILE_SQL),
    "stream_ingest": (live.stream_ingest, monitor.STREAM_INGEST_SQL),
    "stream_tumbling_metrics": (live.stream_tumbling_metrics, monitor.STREAM_TUMBLING_METRICS_SQL),
    "stream_sliding_load": (live.stream_sliding_load, monitor.STREAM_SLIDING_LOAD_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    tables = os.path.join(data_dir(), folder)
    job, sql = CASES[name]
    df = job(spark, tables)
    got = df.collect()
    res = duck(tables).execute(sql)
    assert [d[0] for d in res.description] == df.columns
    assert_same_rows(got, res.fetchall())
