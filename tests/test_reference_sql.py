"""Every job with a reference statement returns exactly its rows, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from topictally.plans import batch, streams, topics
from topictally.plans import batch_sql as S

BATCH_CASES = {
    "decode_records": (batch.decode_records, S.DECODED_RECORDS_SQL),
    "split_words": (batch.split_words, S.SPACE_TOKENS_SQL),
    "normalized_tokens": (batch.normalized_tokens, S.NORMALIZED_TOKENS_SQL),
    "send_receipts": (batch.send_receipts, S.SEND_RECEIPT_LINES_SQL),
    "batch_word_counts": (batch.batch_word_counts, S.WINDOW_WORD_COUNTS_SQL),
    "batch_preview": (batch.batch_preview, S.WINDOW_PREVIEW_LINES_SQL),
    "cumulative_window_counts": (batch.cumulative_window_counts, S.CUMULATIVE_WINDOW_COUNTS_SQL),
    "distinct_tokens_per_window": (batch.distinct_tokens_per_window, S.WINDOW_DISTINCT_TOKENS_SQL),
    "message_totals": (batch.message_totals, S.MESSAGE_TOTALS_SQL),
    "token_totals": (batch.token_totals, S.TOKEN_TOTALS_SQL),
    "window_token_counts": (batch.window_token_counts, S.HOURLY_TOKEN_COUNTS_SQL),
    "hourly_top_tokens": (batch.hourly_top_tokens, S.HOURLY_TOP_TOKENS_SQL),
    "top_messages": (batch.top_messages, S.TOP_MESSAGES_SQL),
    "message_first_last_seen": (batch.message_first_last_seen, S.MESSAGE_FIRST_LAST_SEEN_SQL),
    "hourly_message_volume": (batch.hourly_message_volume, S.HOURLY_MESSAGE_VOLUME_SQL),
    "message_length_stats": (batch.message_length_stats, S.MESSAGE_LENGTH_STATS_SQL),
    "running_message_counts": (batch.running_message_counts, S.RUNNING_MESSAGE_COUNTS_SQL),
    "running_token_counts": (batch.running_token_counts, S.RUNNING_TOKEN_COUNTS_SQL),
    "count_log_lines": (batch.count_log_lines, S.COUNT_LOG_LINES_SQL),
    "keyed_list_append": (batch.keyed_list_append, S.KEYED_LIST_ENTRIES_SQL),
    "list_lengths": (batch.list_lengths, S.LIST_LENGTHS_SQL),
    "list_snapshot_check": (batch.list_snapshot_check, S.LIST_PROBLEMS_SQL),
    "committed_positions": (batch.committed_positions, S.COMMITTED_POSITIONS_SQL),
    "consumer_lag": (batch.consumer_lag, S.CONSUMER_LAG_SQL),
    "unconsumed_records": (batch.unconsumed_records, S.UNCONSUMED_RECORDS_SQL),
    "commit_regressions": (batch.commit_regressions, S.COMMIT_REGRESSIONS_SQL),
    "commit_time_lag": (batch.commit_time_lag, S.COMMIT_TIME_LAG_SQL),
    "member_activity": (batch.member_activity, S.MEMBER_ACTIVITY_SQL),
    "group_restarts": (batch.group_restarts, S.GROUP_RESTARTS_SQL),
    "consumer_progress_hourly": (batch.consumer_progress_hourly, S.HOURLY_CONSUMER_PROGRESS_SQL),
    "uncommitted_partitions": (batch.uncommitted_partitions, S.UNCOMMITTED_PARTITIONS_SQL),
    "migrate_topic": (topics.migrate_topic, S.MOVED_POSITIONS_SQL),
    "counter_disagreements": (topics.counter_disagreements, S.COUNTER_DISAGREEMENTS_SQL),
    "late_window_corrections": (topics.late_window_corrections, S.LATE_WINDOW_CORRECTIONS_SQL),
    "replay_from_time": (streams.replay_from_time, S.REPLAY_FROM_TIME_SQL),
    "resume_message_counter": (batch.resume_message_counter, S.RESUMED_MESSAGE_COUNTS_SQL),
    "merge_message_totals": (batch.merge_message_totals, S.MERGED_MESSAGE_TOTALS_SQL),
    "snapshot_check": (batch.snapshot_check, S.SNAPSHOT_MISMATCHES_SQL),
    "resume_list_sink": (batch.resume_list_sink, S.RESUMED_LIST_ENTRIES_SQL),
    "dedupe_records": (batch.dedupe_records, S.DISTINCT_RECORDS_SQL),
    "quarantine_bad_records": (batch.quarantine_bad_records, S.QUARANTINE_REASONS_SQL),
    "producer_retries": (batch.producer_retries, S.PRODUCER_RETRIES_SQL),
    "late_records": (batch.late_records, S.LATE_RECORDS_SQL),
    "offset_gaps": (batch.offset_gaps, S.OFFSET_GAPS_SQL),
    "partition_stats": (batch.partition_stats, S.PARTITION_STATS_SQL),
    "partition_skew": (batch.partition_skew, S.PARTITION_SKEW_SQL),
    "commit_intervals": (batch.commit_intervals, S.COMMIT_INTERVALS_SQL),
    "trending_tokens": (batch.trending_tokens, S.DAILY_RISERS_SQL),
    "processing_delay_hourly": (batch.processing_delay_hourly, S.HOURLY_DELAYS_SQL),
    "rebuild_counter_state": (batch.rebuild_counter_state, S.REBUILT_COUNTER_STATE_SQL),
    "daily_word_report": (batch.daily_word_report, S.DAILY_WORD_REPORT_SQL),
    "key_reuse": (batch.key_reuse, S.KEY_REUSE_SQL),
    "vocabulary_coverage": (batch.vocabulary_coverage, S.VOCABULARY_COVERAGE_SQL),
    "out_of_vocabulary_messages": (batch.out_of_vocabulary_messages, S.OUT_OF_VOCABULARY_SQL),
}

STREAM_CASES = {
    "message_count_consumer": (streams.message_count_consumer, S.MESSAGE_COUNT_LINES_SQL),
    "token_count_consumer": (streams.token_count_consumer, S.TOKEN_COUNT_LINES_SQL),
    "batch_word_count_consumer": (streams.batch_word_count_consumer, S.WINDOW_WORD_COUNTS_SQL),
    "broker_word_count_consumer": (streams.broker_word_count_consumer, S.RESUMED_WINDOW_COUNTS_SQL),
    "list_sink_consumer": (streams.list_sink_consumer, S.LIST_STORE_AFTER_APPEND_SQL),
    "consumer_fanout": (streams.consumer_fanout, S.FANOUT_COUNTS_SQL),
    "message_totals_stream": (streams.message_totals_stream, S.MESSAGE_TOTALS_SQL),
    "token_totals_stream": (streams.token_totals_stream, S.TOKEN_TOTALS_SQL),
    "archive_topic_records": (streams.archive_topic_records, S.ARCHIVED_RECORDS_SQL),
    "topic_roundtrip": (streams.topic_roundtrip, S.ROUNDTRIP_RECORDS_SQL),
    "daily_cumulative_token_totals": (streams.daily_cumulative_token_totals, S.DAILY_TOKEN_TOTALS_SQL),
    "daily_incremental_message_counts": (streams.daily_incremental_message_counts, S.DAILY_RUN_MESSAGE_COUNTS_SQL),
    "resume_message_counter": (streams.resume_message_counter, S.RESUMED_MESSAGE_COUNTS_SQL),
    "resume_list_sink": (streams.resume_list_sink, S.RESUMED_LIST_ENTRIES_SQL),
}


@pytest.mark.parametrize("name", sorted(BATCH_CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_batch_job_matches_reference(spark, request, tables, name):
    d = request.getfixturevalue(tables)
    job, sql = BATCH_CASES[name]
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_job_matches_reference(spark, request, tables, name):
    d = request.getfixturevalue(tables)
    job, sql = STREAM_CASES[name]
    assert_same(job(spark, d), duck(d), sql)
