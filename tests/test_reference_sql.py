"""Each job with reference SQL returns exactly the rows the SQL states."""

import pytest

from compare import compare
from shardline.plans import queries as q
from shardline.plans.reference_sql import BY_NAME

JOBS = {
    "redelivery_dedup": q.redelivery_dedup_query,
    "stream_scan": q.stream_scan_query,
    "shard_parallel_scan": q.shard_parallel_scan_query,
    "payload_size_profile": q.payload_size_profile,
    "shard_minute_traffic": q.shard_minute_traffic,
    "shard_peak_second": q.shard_peak_second,
    "hot_partition_keys": q.hot_partition_keys,
    "payload_format_sniffing": q.payload_format_sniffing,
    "duplicate_upload_groups": q.duplicate_upload_groups,
    "producer_retry_duplicates": q.producer_retry_duplicates,
    "latest_checkpoint_per_lease": q.latest_checkpoint_per_lease,
    "checkpoint_regressions": q.checkpoint_regressions,
    "consumer_lag_by_app": q.consumer_lag_by_app,
    "resume_from_saved_positions": q.resume_from_saved_positions,
    "validate_run_settings": q.validate_run_settings,
    "inline_credential_configs": q.inline_credential_configs,
    "shard_ancestry_closure": q.shard_ancestry_closure,
    "decode_csv": q.decode_csv,
    "purchase_stream_ingest": q.purchase_stream_ingest,
    "purchase_revenue_by_item": q.purchase_revenue_by_item,
    "purchase_units_by_user_day": q.purchase_units_by_user_day,
    "decode_grok": q.decode_grok,
    "applog_value_stats_by_type": q.applog_value_stats_by_type,
    "order_state_upsert": q.order_state_upsert,
    "customer_order_totals": q.customer_order_totals,
    "order_late_updates": q.order_late_updates,
    "order_status_daily_counts": q.order_status_daily_counts,
    "order_event_compaction": q.order_event_compaction,
    "decode_tsv": q.decode_tsv,
    "decode_syslog": q.decode_syslog,
    "syslog_ingest": q.syslog_ingest,
    "syslog_severity_daily": q.syslog_severity_daily,
    "ssh_failed_logins_by_source": q.ssh_failed_logins_by_source,
    "decode_clf": q.decode_clf,
    "access_log_ingest": q.access_log_ingest,
    "access_status_by_window": q.access_status_by_window,
    "access_error_rate_hourly": q.access_error_rate_hourly,
    "access_top_paths_daily": q.access_top_paths_daily,
    "access_sessions": q.access_sessions,
    "decode_text": q.decode_text,
    "decode_binary": q.decode_binary,
    "decode_raw": q.decode_raw,
    "decode_payload": q.decode_payload,
    "upload_raw_ingest": q.upload_raw_ingest,
    "upload_text_ingest": q.upload_text_ingest,
    "upload_text_profile": q.upload_text_profile,
    "applog_ingest": q.applog_ingest,
    "normalize_field_names": q.normalize_field_names,
    "project_to_schema": q.project_to_schema,
    "ingest_lineage": q.ingest_lineage,
    "shard_routing_audit": q.shard_routing_audit,
    "ingest_to_table": q.ingest_to_table,
    "click_to_purchase_attribution": q.click_to_purchase_attribution,
    "validate_payloads": q.validate_payloads,
    "failure_reason_summary": q.failure_reason_summary,
    "validate_source_configs": q.validate_source_configs,
}


def test_every_sql_has_a_job():
    assert set(BY_NAME) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, name):
    ok, message = compare(JOBS[name](spark, sf001), sf001, BY_NAME[name])
    assert ok, message


ZONE_SENSITIVE = ["purchase_units_by_user_day", "access_status_by_window", "syslog_ingest",
                  "order_status_daily_counts", "order_event_compaction", "shard_minute_traffic",
                  "access_top_paths_daily", "failure_reason_summary"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_days_and_hours_stay_utc_in_any_session_zone(spark, sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ok, message = compare(JOBS[name](spark, sf001), sf001, BY_NAME[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ok, message
