"""Reference SQL of every job that has an exact answer, by job name.

Each statement runs on DuckDB with the input tables registered as views under their
table names. Jobs whose answer is an estimate within a tolerance, or a trained model,
have no statement here; their tests check the tolerance or held-out accuracy.
"""

from loom.plans import audit, keywords, series, sessions, tagging, videos

ORACLES = {
    "record_values": audit.RECORD_VALUES_SQL,
    "failed_login_lines": audit.FAILED_LOGIN_LINES_SQL,
    "failed_login_accounts": audit.FAILED_LOGIN_ACCOUNTS_SQL,
    "sliding_failure_counts": audit.SLIDING_FAILURE_COUNTS_SQL,
    "anomalous_account_windows": audit.ANOMALOUS_ACCOUNT_WINDOWS_SQL,
    "login_alert_tuning": audit.LOGIN_ALERT_TUNING_SQL,
    "alert_messages": audit.ALERT_MESSAGES_SQL,
    "login_anomaly_backfill": audit.LOGIN_ANOMALIES_SQL,
    "login_anomalies_audit_time": audit.LOGIN_ANOMALIES_AUDIT_TIME_SQL,
    "failed_login_bursts": audit.FAILED_LOGIN_BURSTS_SQL,
    "audit_record_parse": audit.AUDIT_RECORD_PARSE_SQL,
    "audit_type_hourly_counts": audit.AUDIT_TYPE_HOURLY_COUNTS_SQL,
    "failed_logins_by_address": audit.FAILED_LOGINS_BY_ADDRESS_SQL,
    "top_failed_accounts": audit.TOP_FAILED_ACCOUNTS_SQL,
    "failed_login_daily_counts": audit.FAILED_LOGIN_DAILY_COUNTS_SQL,
    "failed_login_sources": audit.FAILED_LOGIN_SOURCES_SQL,
    "logins_after_failures": audit.LOGINS_AFTER_FAILURES_SQL,
    "failed_login_address_spread": audit.FAILED_LOGIN_ADDRESS_SPREAD_SQL,
    "topic_partition_summary": audit.TOPIC_PARTITION_SUMMARY_SQL,
    "host_failed_login_counts": audit.HOST_FAILED_LOGIN_COUNTS_SQL,
    "log_file_inventory": audit.LOG_FILE_INVENTORY_SQL,
    "attack_source_groups": audit.ATTACK_SOURCE_GROUPS_SQL,
    "incident_timelines": audit.INCIDENT_TIMELINES_SQL,
    "shared_account_periods": sessions.SHARED_ACCOUNT_PERIODS_SQL,
    "audit_session_lengths": sessions.AUDIT_SESSION_LENGTHS_SQL,
    "session_command_trail": sessions.SESSION_COMMAND_TRAIL_SQL,
    "missing_audit_serials": sessions.MISSING_AUDIT_SERIALS_SQL,
    "new_address_logins": sessions.NEW_ADDRESS_LOGINS_SQL,
    "word_tokens": keywords.WORD_TOKENS_SQL,
    "distinct_tokens": keywords.DISTINCT_TOKENS_SQL,
    "pos_tags": keywords.POS_TAGS_SQL,
    "tag_runs": keywords.TAG_RUNS_SQL,
    "content_word_tokens": keywords.CONTENT_WORD_TOKENS_SQL,
    "important_words": keywords.IMPORTANT_WORDS_SQL,
    "important_word_doc_freq": keywords.IMPORTANT_WORD_DOC_FREQ_SQL,
    "pos_tag_distribution": keywords.POS_TAG_DISTRIBUTION_SQL,
    "lexicon_misses": keywords.LEXICON_MISSES_SQL,
    "ranked_important_words": keywords.RANKED_IMPORTANT_WORDS_SQL,
    "word_collocations": keywords.WORD_COLLOCATIONS_SQL,
    "tagger_accuracy": tagging.TAGGER_ACCURACY_SQL,
    "tagger_confusion": tagging.TAGGER_CONFUSION_SQL,
    "video_csv_field_check": videos.VIDEO_CSV_FIELD_CHECK_SQL,
    "video_csv_scan": videos.VIDEO_CSV_SCAN_SQL,
    "category_leaders": videos.CATEGORY_LEADERS_SQL,
    "category_order": videos.CATEGORY_ORDER_SQL,
    "report_blocks": videos.REPORT_BLOCKS_SQL,
    "report_sink": videos.REPORT_LINES_SQL,
    "category_report": videos.REPORT_LINES_SQL,
    "category_leaders_titled": videos.CATEGORY_LEADERS_TITLED_SQL,
    "category_leaders_daily": videos.CATEGORY_LEADERS_DAILY_SQL,
    "video_trending_days": videos.VIDEO_TRENDING_DAYS_SQL,
    "video_category_daily_totals": videos.VIDEO_CATEGORY_DAILY_TOTALS_SQL,
    "video_tag_suggestions": videos.VIDEO_TAG_SUGGESTIONS_SQL,
    "video_daily_gains": videos.VIDEO_DAILY_GAINS_SQL,
    "video_latest_stats_upsert": videos.VIDEO_LATEST_STATS_UPSERT_SQL,
    "yearly_series_scan": series.YEARLY_SERIES_SCAN_SQL,
    "yearly_monthly_readings": series.YEARLY_MONTHLY_READINGS_SQL,
}
