"""Batch jobs over whole topic tables: tokens, counts, lists, positions and data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictally.functions.text import count_line, decode_utf8, receipt_line
from topictally.functions.time import epoch_millis, hour_start
from topictally.operators import commits as C
from topictally.operators import counts, delays, lists, quality, sketches, snapshots, word_report
from topictally.operators.tokens import normalized_tokens as _normalized_tokens
from topictally.operators.tokens import split_words as _split_words
from topictally.sources.records import RECORD_ID, decode, distinct_records, messages, read_records, read_table
from topictally.streaming.folders import kept, kept_lines, new_run_folder
from topictally.streaming.jobs import write_preview
from topictally.streaming.upserts import add_to_totals, admit_records, record_tables, totals_tables

WORDS = "words"


def _msgs(spark: SparkSession, d: str, topic: str | None = None) -> DataFrame:
    return messages(read_records(spark, d), topic)


def _distinct(spark: SparkSession, d: str, *columns: Column | str) -> DataFrame:
    """Distinct records with their identity and ``columns`` only, so no other column is read or shuffled."""
    return distinct_records(read_records(spark, d).select(*RECORD_ID, *columns))


# Decoding, tokenizing and rendering


def decode_records(spark: SparkSession, d: str) -> DataFrame:
    """Every delivered row with key and value decoded as UTF-8 (repeats kept)."""
    return decode(read_records(spark, d)).select("topic", "partition", "offset", "key", "value", "timestamp")


def split_words(spark: SparkSession, d: str) -> DataFrame:
    """Space-split tokens of every distinct record, positioned from 0."""
    return _split_words(_msgs(spark, d)).select("topic", "partition", "offset", "pos", "word")


def normalized_tokens(spark: SparkSession, d: str) -> DataFrame:
    """Lower-cased ASCII word tokens of every distinct record, positioned from 0."""
    return _normalized_tokens(_msgs(spark, d)).select("topic", "partition", "offset", "pos", "word")


def send_receipts(spark: SparkSession, d: str) -> DataFrame:
    """The producer's receipt line per distinct record."""
    r = decode(_distinct(spark, d, "key", "value", "timestamp"))
    line = receipt_line("key", "value", "topic", epoch_millis("timestamp"))
    return kept_lines(r.select("topic", "partition", "offset", line.alias("line")), "send-receipts")


# Windowed and total counts


def batch_word_counts(spark: SparkSession, d: str) -> DataFrame:
    """Space-split tokens per 5 s window of record time, topics together."""
    return counts.window_counts(_split_words(_msgs(spark, d)), 5)


def batch_preview(spark: SparkSession, d: str) -> DataFrame:
    """Per 5 s window, the ten most frequent space-split tokens as '(word,cnt)' lines.

    They are also printed as text, each window's lines under a header with its time.
    """
    lines = kept(counts.preview_lines(batch_word_counts(spark, d), 10), "preview-lines")
    write_preview(lines, new_run_folder(spark, "preview"))
    return lines


def cumulative_window_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per token and 5 s window: the window count and the token's total through that window."""
    return counts.cumulative_window_counts(batch_word_counts(spark, d)).select("window_start", "word", "cnt", "total")


def distinct_tokens_per_window(spark: SparkSession, d: str) -> DataFrame:
    """Tokens and distinct tokens per 5 s window."""
    return batch_word_counts(spark, d).groupBy("window_start").agg(
        F.sum("cnt").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )


def message_totals(spark: SparkSession, d: str) -> DataFrame:
    """Records per (topic, whole message)."""
    return counts.message_totals(_msgs(spark, d))


def token_totals(spark: SparkSession, d: str) -> DataFrame:
    """Normalized token occurrences per topic."""
    return counts.token_totals(_normalized_tokens(_msgs(spark, d)))


def window_token_counts(spark: SparkSession, d: str) -> DataFrame:
    """Normalized token counts per topic and one-hour window."""
    return counts.window_counts(_normalized_tokens(_msgs(spark, d)), 3600, by=["topic"])


def hourly_top_tokens(spark: SparkSession, d: str) -> DataFrame:
    """The five most frequent normalized tokens per topic and hour."""
    c = window_token_counts(spark, d).withColumnRenamed("window_start", "hour")
    return counts.top_k(c, ["topic", "hour"], 5).select("topic", "hour", "rank", "word", "cnt")


def top_messages(spark: SparkSession, d: str) -> DataFrame:
    """The ten most frequent whole messages per topic."""
    return counts.top_k(message_totals(spark, d), ["topic"], 10).select("topic", "rank", "word", "cnt")


def message_first_last_seen(spark: SparkSession, d: str) -> DataFrame:
    """Per (topic, message): records, first and last time seen, partitions."""
    return quality.message_first_last_seen(_msgs(spark, d))


def hourly_message_volume(spark: SparkSession, d: str) -> DataFrame:
    """Records, null values and distinct messages per topic and UTC hour."""
    return quality.hourly_volume(_distinct(spark, d, "value", "timestamp"))


def message_length_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per topic: message sizes in bytes and characters, and token counts under both tokenizers."""
    return quality.message_length_stats(_distinct(spark, d, "value"))


def trending_tokens(spark: SparkSession, d: str) -> DataFrame:
    """The ten normalized tokens per topic and day that rose most in use since the day before."""
    return counts.daily_risers(_normalized_tokens(_msgs(spark, d)), 10)


# Running counts


def running_message_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per record, records of its partition so far carrying the same whole message."""
    return counts.running_message_counts(_msgs(spark, d)).select("topic", "partition", "offset", "word", "cnt")


def running_token_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per normalized token, its occurrences so far in its partition."""
    r = counts.running_token_counts(_normalized_tokens(_msgs(spark, d)))
    return r.select("topic", "partition", "offset", "pos", "word", "cnt")


def count_log_lines(spark: SparkSession, d: str) -> DataFrame:
    """The running message counter's '(word, cnt)' line per record of topic words."""
    r = counts.running_message_counts(_msgs(spark, d, WORDS))
    return kept_lines(r.select("topic", "partition", "offset", count_line("word", "cnt").alias("line")), "count-log")


# Keyed lists


def keyed_list_append(spark: SparkSession, d: str) -> DataFrame:
    """Lists built from empty by appending each words message to the list it names."""
    return kept(lists.append_entries(_msgs(spark, d, WORDS)), "keyed-lists")


def list_lengths(spark: SparkSession, d: str) -> DataFrame:
    """Stored, appended and resulting length of every list."""
    return lists.list_lengths(read_table(spark, d, "list_snapshot"), _msgs(spark, d, WORDS))


def list_snapshot_check(spark: SparkSession, d: str) -> DataFrame:
    """Problems in the stored lists: bad positions and foreign elements."""
    return lists.check_lists(read_table(spark, d, "list_snapshot"))


# Consumer positions


def _commits(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "consumer_commits")


def committed_positions(spark: SparkSession, d: str) -> DataFrame:
    """Latest commit per (group, topic, partition)."""
    return C.latest_commits(_commits(spark, d))


def consumer_lag(spark: SparkSession, d: str) -> DataFrame:
    """Offset lag and records behind per committed (group, topic, partition)."""
    recs = _distinct(spark, d, "timestamp")
    return C.consumer_lag(recs, _commits(spark, d))


def unconsumed_records(spark: SparkSession, d: str) -> DataFrame:
    """Per group, the records at or past its latest committed position."""
    recs = _distinct(spark, d, "value", "timestamp").withColumn("value", decode_utf8("value"))
    u = C.unconsumed(recs, _commits(spark, d))
    return u.select("group_id", "topic", "partition", "offset", "value", "timestamp")


def commit_regressions(spark: SparkSession, d: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return C.commit_regressions(_commits(spark, d))


def commit_time_lag(spark: SparkSession, d: str) -> DataFrame:
    """Per commit, commit time minus the newest record time it had passed."""
    recs = _distinct(spark, d, "timestamp")
    return C.commit_time_lag(recs, _commits(spark, d))


def commit_intervals(spark: SparkSession, d: str) -> DataFrame:
    """Commits and the mean and longest time between consecutive commits per group and partition."""
    return C.commit_intervals(_commits(spark, d))


def member_activity(spark: SparkSession, d: str) -> DataFrame:
    """Commits, partitions and time range per group member."""
    return C.member_activity(_commits(spark, d))


def group_restarts(spark: SparkSession, d: str) -> DataFrame:
    """Member changes per (group, topic, partition)."""
    return C.group_restarts(_commits(spark, d))


def consumer_progress_hourly(spark: SparkSession, d: str) -> DataFrame:
    """Commits and high-water advance per group, partition and hour."""
    return C.progress_hourly(_commits(spark, d))


def uncommitted_partitions(spark: SparkSession, d: str) -> DataFrame:
    """Subscribed partitions that a group never committed."""
    recs = _distinct(spark, d)
    return C.uncommitted_partitions(recs, _commits(spark, d), C.subscriptions_frame(spark))


def processing_delay_hourly(spark: SparkSession, d: str) -> DataFrame:
    """Per topic and hour, how long records waited for their trigger and how large triggers grew."""
    recs = _distinct(spark, d, "timestamp").where(F.unix_micros("timestamp") >= 0)
    return delays.hourly_delays(delays.taken_records(recs, read_table(spark, d, "trigger_offsets")))


# Saved state


def _snapshot(spark: SparkSession, d: str, group: str = "tally") -> DataFrame:
    return read_table(spark, d, "count_snapshot").where(F.col("group_id") == group)


def resume_message_counter(spark: SparkSession, d: str) -> DataFrame:
    """The tally group's running counter continued from its saved state."""
    return snapshots.resume_counter(_msgs(spark, d, WORDS), _snapshot(spark, d))


def rebuild_counter_state(spark: SparkSession, d: str) -> DataFrame:
    """The tally group's counts made anew from the topic up to its committed positions, written as a snapshot."""
    latest = C.latest_commits(_commits(spark, d).where(F.col("group_id") == "tally"))
    return kept(snapshots.rebuild_snapshot(_msgs(spark, d, WORDS), latest), "counter-state")


def merge_message_totals(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Saved totals plus records past the saved position, per word, updated in place.

    ``root`` is the folder of the totals and their positions. The first run starts them
    from the tally group's snapshot; later ones count only records that came since.
    """
    tables = totals_tables(root or new_run_folder(spark, "message-totals"))
    if tables.latest(spark) is None:
        snapshot = _snapshot(spark, d)
        positions = snapshot.groupBy("topic", "partition").agg(F.max("through_offset").alias("next_offset"))
        tables.publish(spark, 0, {"totals": snapshot.groupBy("word").agg(F.sum("cnt").alias("cnt")), "positions": positions})
    return add_to_totals(read_records(spark, d).where(F.col("topic") == WORDS), tables)


def snapshot_check(spark: SparkSession, d: str) -> DataFrame:
    """Saved counts that disagree with a recount of the records they cover."""
    return snapshots.check_snapshot(_msgs(spark, d, WORDS), _snapshot(spark, d))


def resume_list_sink(spark: SparkSession, d: str) -> DataFrame:
    """List entries appended from the lister group's committed positions onward."""
    pos = C.positions(_commits(spark, d), "lister").select(
        "topic", "partition", F.col("committed_offset").alias("start_offset")
    )
    new = snapshots.past_position(_msgs(spark, d, WORDS), pos)
    return lists.append_entries(new, read_table(spark, d, "list_snapshot"))


# Data quality


def dedupe_records(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """One row per record identity, bytes unchanged, in a table below ``root`` that later runs add new records to."""
    tables = record_tables(root or new_run_folder(spark, "records"))
    return admit_records(read_records(spark, d).select(*RECORD_ID, "key", "value", "timestamp"), tables)


def quarantine_bad_records(spark: SparkSession, d: str) -> DataFrame:
    """Distinct records unfit for counting, each with its first reason."""
    judged = quality.quarantine_reasons(_distinct(spark, d, "key", "value", "timestamp"))
    bad = kept(judged.where(F.col("reason").isNotNull()), "quarantined-records")
    kept(judged.where(F.col("reason").isNull()).drop("reason"), "clean-records")
    return bad.select(*RECORD_ID, "reason")


def producer_retries(spark: SparkSession, d: str) -> DataFrame:
    """Records a producer retry wrote again, with the original offset."""
    return quality.producer_retries(_distinct(spark, d, "key", "value", "timestamp"))


def late_records(spark: SparkSession, d: str) -> DataFrame:
    """Records stamped earlier than an earlier-offset record of their partition."""
    return quality.late_records(_distinct(spark, d, "timestamp"))


def offset_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Missing offset ranges inside each partition."""
    return quality.offset_gaps(_distinct(spark, d))


def partition_skew(spark: SparkSession, d: str) -> DataFrame:
    """Distinct records per partition, its share of the topic and its size against the topic's mean."""
    return quality.partition_skew(_distinct(spark, d))


def partition_stats(spark: SparkSession, d: str) -> DataFrame:
    """Volume and quality figures per topic partition."""
    return quality.partition_stats(read_records(spark, d))


def key_reuse(spark: SparkSession, d: str) -> DataFrame:
    """Producer keys carried by more than one record."""
    return quality.key_reuse(_distinct(spark, d, "key", "value", "timestamp"))


def _words_totals(spark: SparkSession, d: str) -> DataFrame:
    return counts.message_totals(_msgs(spark, d, WORDS), by=())


def vocabulary_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Exact matches and share of each vocabulary word on topic words."""
    return quality.vocabulary_coverage(_words_totals(spark, d), read_table(spark, d, "vocabulary"))


def out_of_vocabulary_messages(spark: SparkSession, d: str) -> DataFrame:
    """Messages on topic words that are not exactly a vocabulary word."""
    return quality.out_of_vocabulary(_words_totals(spark, d), read_table(spark, d, "vocabulary"))


def daily_word_report(spark: SparkSession, d: str) -> DataFrame:
    """How often each vocabulary word was sent per day: as it is, and after repair of case and white space.

    The report is written by date, and the records that can't be counted as a table of
    their own, each with its reason.
    """
    judged = word_report.unusable_reason(word_report.without_retries(read_records(spark, d).where(F.col("topic") == WORDS)))
    kept(judged.where(F.col("reason").isNotNull()), "unreported-records")
    daily = kept(word_report.daily_messages(judged.where(F.col("reason").isNull())), "daily-messages")
    return kept(word_report.word_report(daily, read_table(spark, d, "vocabulary")), "word-report", by=["dt"])


# Approximate


def approx_distinct_messages_per_hour(spark: SparkSession, d: str) -> DataFrame:
    """HyperLogLog estimate of distinct messages per topic and hour."""
    m = _msgs(spark, d).withColumn("hour", hour_start("timestamp"))
    return sketches.approx_distinct(m, ["topic", "hour"], "value", "approx_distinct")


def approx_distinct_keys_per_partition(spark: SparkSession, d: str) -> DataFrame:
    """Exact keyed records and estimated distinct keys per topic partition."""
    k = _distinct(spark, d, "key").where(F.col("key").isNotNull())
    return k.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("key", sketches.DISTINCT_RSD).alias("approx_keys"),
    )


def approx_message_length_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate p50, p90 and p99 of message bytes per topic."""
    m = _distinct(spark, d, F.octet_length("value").alias("b")).where(F.col("b").isNotNull())
    return sketches.approx_quantiles(m, ["topic"], "b", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_token_totals(spark: SparkSession, d: str) -> DataFrame:
    """Count-min estimates of normalized token counts per topic."""
    return sketches.count_min_totals(_normalized_tokens(_msgs(spark, d)), ["topic"])


def heavy_hitter_tokens(spark: SparkSession, d: str) -> DataFrame:
    """Normalized tokens making up at least 1% of their topic."""
    return sketches.heavy_hitters(_normalized_tokens(_msgs(spark, d)), ["topic"], 0.01)


# Producer stand-ins


def generate_words(spark: SparkSession, d: str, seed: int = 42) -> DataFrame:
    """As many keyed word records as the topic table has rows: seq, key, value."""
    from topictally.operators.generate import generate_words as _generate, vocabulary_words

    n = read_records(spark, d).count()
    return _generate(spark, n, vocabulary_words(read_table(spark, d, "vocabulary")), seed)


def word_producer(spark: SparkSession, d: str, seed: int = 42) -> DataFrame:
    """Producer records for topic words_out, one per topic table row, with receipt lines.

    The topic table has key and value as UTF-8 bytes; they are read back as text.
    """
    from topictally.operators.generate import produce_words, vocabulary_words

    n = read_records(spark, d).count()
    out = produce_words(spark, n, vocabulary_words(read_table(spark, d, "vocabulary")), seed)
    as_text = ["topic", "partition", "offset", "key", "value", "timestamp", "receipt"]
    sent = kept_lines(out.withColumns({c: F.col(c).cast("binary") for c in ("key", "value")}), "produced-words", line="receipt")
    return sent.withColumns({c: F.col(c).cast("string") for c in ("key", "value")}).select(as_text)
