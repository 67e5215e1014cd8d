"""Reference SQL (DuckDB dialect) for the jobs of this package, used as an independent check.

Each constant is one statement over views named after the tables
(``topic_records``, ``consumer_commits``, ``count_snapshot``, ``list_snapshot``,
``vocabulary``) and returns exactly what the job of the same purpose returns.
The tests run these in DuckDB and compare row for row with the Spark jobs.
"""

from __future__ import annotations


def _decoded(c: str) -> str:
    """UTF-8 text of a blob; each stray byte 0x80, 0xFE or 0xFF of invalid input becomes U+FFFD."""
    return (
        f"CASE WHEN {c} IS NULL THEN NULL ELSE coalesce(try(decode({c})), decode(unhex(replace("
        f"regexp_replace(regexp_replace(hex({c}), '(..)', ' \\1', 'g'), ' (80|FE|FF)', ' EFBFBD', 'g'),"
        f" ' ', '')))) END"
    )


# Java's root-locale lower case maps capital dotted I to 'i' + combining dot above (U+0307).
_LOWER = "lower(replace(v, 'İ', 'i' || chr(775)))"
_SPACE_SPLIT = (
    "CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(v, ' '), ' ') END"
)
_WORD_SPLIT = f"regexp_extract_all({_LOWER}, '[a-z0-9_]+')"


def _floor_ts(ts: str, micros: int) -> str:
    us = f"epoch_us({ts})"
    return f"to_timestamp((({us}) - ((({us}) % {micros}) + {micros}) % {micros}) / 1000000)"


# Shared views: distinct records, decoded messages, both token lists, distinct commits.
PRELUDE = f"""
WITH rec AS (SELECT DISTINCT key, value, topic, partition, "offset", timestamp FROM topic_records),
msg AS (SELECT topic, partition, "offset", timestamp AS ts, {_decoded('value')} AS v FROM rec WHERE value IS NOT NULL),
sp AS (SELECT topic, partition, "offset", ts, generate_subscripts(a, 1) - 1 AS pos, unnest(a) AS word
       FROM (SELECT *, {_SPACE_SPLIT} AS a FROM msg)),
nt AS (SELECT topic, partition, "offset", ts, generate_subscripts(a, 1) - 1 AS pos, unnest(a) AS word
       FROM (SELECT *, {_WORD_SPLIT} AS a FROM msg)),
bc AS (SELECT {_floor_ts('ts', 5_000_000)} AS window_start, word, count(*) AS cnt FROM sp GROUP BY ALL),
cm AS (SELECT group_id, topic, partition, commit_ts, committed_offset, max(member_id) AS member_id
       FROM consumer_commits GROUP BY ALL),
pos AS (SELECT * FROM cm QUALIFY row_number() OVER (
          PARTITION BY group_id, topic, partition ORDER BY commit_ts DESC, committed_offset DESC) = 1),
run AS (SELECT topic, partition, "offset", v AS word,
               row_number() OVER (PARTITION BY topic, partition, v ORDER BY "offset") AS cnt FROM msg),
snap AS (SELECT topic, partition, max(through_offset) AS start_offset FROM count_snapshot
         WHERE group_id = 'tally' GROUP BY ALL)
"""

DECODED_RECORDS_SQL = f"""
SELECT topic, partition, "offset", {_decoded('key')} AS key, {_decoded('value')} AS value, timestamp FROM topic_records
"""

SPACE_TOKENS_SQL = PRELUDE + 'SELECT topic, partition, "offset", pos, word FROM sp'

NORMALIZED_TOKENS_SQL = PRELUDE + 'SELECT topic, partition, "offset", pos, word FROM nt'

SEND_RECEIPT_LINES_SQL = PRELUDE + f"""
SELECT topic, partition, "offset",
       'Sent (' || coalesce({_decoded('key')}, 'null') || ', ' || coalesce({_decoded('value')}, 'null')
       || ') to topic ' || topic || ' @ ' || epoch_ms(timestamp) || '.' AS line
FROM rec
"""

WINDOW_WORD_COUNTS_SQL = PRELUDE + "SELECT window_start, word, cnt FROM bc"

WINDOW_PREVIEW_LINES_SQL = PRELUDE + """
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word) AS INTEGER) AS rank,
       '(' || word || ',' || cnt || ')' AS line
FROM bc QUALIFY rank <= 10
"""

CUMULATIVE_WINDOW_COUNTS_SQL = PRELUDE + """
SELECT window_start, word, cnt, sum(cnt) OVER (PARTITION BY word ORDER BY window_start) AS total FROM bc
"""

WINDOW_DISTINCT_TOKENS_SQL = PRELUDE + """
SELECT window_start, sum(cnt)::BIGINT AS tokens, count(*) AS distinct_words FROM bc GROUP BY ALL
"""

MESSAGE_TOTALS_SQL = PRELUDE + "SELECT topic, v AS word, count(*) AS cnt FROM msg GROUP BY ALL"

TOKEN_TOTALS_SQL = PRELUDE + "SELECT topic, word, count(*) AS cnt FROM nt GROUP BY ALL"

HOURLY_TOKEN_COUNTS_SQL = PRELUDE + f"""
SELECT topic, {_floor_ts('ts', 3_600_000_000)} AS window_start, word, count(*) AS cnt FROM nt GROUP BY ALL
"""

HOURLY_TOP_TOKENS_SQL = PRELUDE + f"""
SELECT topic, hour, CAST(row_number() OVER (PARTITION BY topic, hour ORDER BY cnt DESC, word) AS INTEGER) AS rank,
       word, cnt
FROM (SELECT topic, {_floor_ts('ts', 3_600_000_000)} AS hour, word, count(*) AS cnt FROM nt GROUP BY ALL)
QUALIFY rank <= 5
"""

TOP_MESSAGES_SQL = PRELUDE + """
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM (SELECT topic, v AS word, count(*) AS cnt FROM msg GROUP BY ALL) QUALIFY rank <= 10
"""

MESSAGE_FIRST_LAST_SEEN_SQL = PRELUDE + """
SELECT topic, v AS word, count(*) AS cnt, min(ts) AS first_seen, max(ts) AS last_seen,
       count(DISTINCT partition) AS partitions
FROM msg GROUP BY ALL
"""

HOURLY_MESSAGE_VOLUME_SQL = PRELUDE + f"""
SELECT topic, {_floor_ts('timestamp', 3_600_000_000)} AS hour, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT {_decoded('value')}) AS distinct_messages
FROM rec GROUP BY ALL
"""

MESSAGE_LENGTH_STATS_SQL = PRELUDE + f"""
SELECT topic, count(*) AS messages, sum(octet_length(value))::BIGINT AS total_bytes,
       max(octet_length(value))::BIGINT AS max_bytes, sum(length(v))::BIGINT AS total_chars,
       sum(len({_SPACE_SPLIT}))::BIGINT AS space_tokens, sum(len({_WORD_SPLIT}))::BIGINT AS word_tokens,
       sum(octet_length(value)) / count(*) AS avg_bytes
FROM (SELECT value, topic, {_decoded('value')} AS v FROM rec WHERE value IS NOT NULL) GROUP BY ALL
"""

RUNNING_MESSAGE_COUNTS_SQL = PRELUDE + 'SELECT topic, partition, "offset", word, cnt FROM run'

RUNNING_TOKEN_COUNTS_SQL = PRELUDE + """
SELECT topic, partition, "offset", pos, word,
       row_number() OVER (PARTITION BY topic, partition, word ORDER BY "offset", pos) AS cnt FROM nt
"""

COUNT_LOG_LINES_SQL = PRELUDE + """
SELECT topic, partition, "offset", '(' || word || ', ' || cnt || ')' AS line FROM run WHERE topic = 'words'
"""

KEYED_LIST_ENTRIES_SQL = PRELUDE + """
SELECT v AS list_key, row_number() OVER (PARTITION BY v ORDER BY topic, partition, "offset") - 1 AS idx, v AS element
FROM msg WHERE topic = 'words'
"""

LIST_LENGTHS_SQL = PRELUDE + """
SELECT list_key, coalesce(s.n, 0) AS stored, coalesce(a.n, 0) AS appended, coalesce(s.n, 0) + coalesce(a.n, 0) AS length
FROM (SELECT list_key, count(*) AS n FROM list_snapshot GROUP BY ALL) s
FULL JOIN (SELECT v AS list_key, count(*) AS n FROM msg WHERE topic = 'words' GROUP BY ALL) a USING (list_key)
"""

LIST_PROBLEMS_SQL = """
SELECT list_key, 'bad_positions' AS problem, NULL::BIGINT AS idx, NULL::VARCHAR AS element
FROM list_snapshot GROUP BY list_key
HAVING min(idx) <> 0 OR max(idx) <> count(*) - 1 OR count(DISTINCT idx) <> count(*)
UNION ALL
SELECT list_key, 'foreign_element', idx, element FROM list_snapshot WHERE element IS DISTINCT FROM list_key
"""

COMMITTED_POSITIONS_SQL = PRELUDE + """
SELECT group_id, topic, partition, committed_offset, commit_ts, member_id FROM pos
"""

CONSUMER_LAG_SQL = PRELUDE + """
SELECT p.group_id, p.topic, p.partition, p.committed_offset, coalesce(e.end_offset, 0) AS end_offset,
       greatest(coalesce(e.end_offset, 0) - p.committed_offset, 0) AS offset_lag,
       (SELECT count(*) FROM rec r WHERE r.topic = p.topic AND r.partition = p.partition
          AND r."offset" >= p.committed_offset) AS records_behind
FROM pos p LEFT JOIN (SELECT topic, partition, max("offset") + 1 AS end_offset FROM rec GROUP BY ALL) e
  USING (topic, partition)
"""

UNCONSUMED_RECORDS_SQL = PRELUDE + f"""
SELECT p.group_id, r.topic, r.partition, r."offset", {_decoded('r.value')} AS value, r.timestamp
FROM pos p JOIN rec r ON r.topic = p.topic AND r.partition = p.partition AND r."offset" >= p.committed_offset
"""

COMMIT_REGRESSIONS_SQL = PRELUDE + """
SELECT group_id, topic, partition, commit_ts, committed_offset, previous_max FROM (
  SELECT *, max(committed_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY commit_ts, committed_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max FROM cm)
WHERE committed_offset < previous_max
"""

COMMIT_TIME_LAG_SQL = PRELUDE + """
SELECT c.group_id, c.topic, c.partition, c.commit_ts, c.committed_offset, max(r.timestamp) AS newest_ts,
       epoch_ms(c.commit_ts) - epoch_ms(max(r.timestamp)) AS lag_ms
FROM cm c LEFT JOIN rec r ON r.topic = c.topic AND r.partition = c.partition AND r."offset" < c.committed_offset
GROUP BY c.group_id, c.topic, c.partition, c.commit_ts, c.committed_offset
"""

MEMBER_ACTIVITY_SQL = PRELUDE + """
SELECT group_id, member_id, sum(n)::BIGINT AS commits, count(*) AS partitions, min(f) AS first_commit,
       max(l) AS last_commit, max(span) AS max_offset_span
FROM (SELECT group_id, member_id, topic, partition, count(*) AS n, min(commit_ts) AS f, max(commit_ts) AS l,
             max(committed_offset) - min(committed_offset) AS span
      FROM cm WHERE member_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

GROUP_RESTARTS_SQL = PRELUDE + """
SELECT group_id, topic, partition, count(DISTINCT member_id) AS members,
       sum(CASE WHEN prev IS NOT NULL AND prev <> member_id THEN 1 ELSE 0 END)::BIGINT AS restarts
FROM (SELECT *, lag(member_id) OVER (PARTITION BY group_id, topic, partition ORDER BY commit_ts, committed_offset) AS prev
      FROM cm WHERE member_id IS NOT NULL)
GROUP BY ALL
"""

HOURLY_CONSUMER_PROGRESS_SQL = PRELUDE + f"""
SELECT group_id, topic, partition, hour, commits, high_water,
       high_water - lag(high_water) OVER (PARTITION BY group_id, topic, partition ORDER BY hour) AS advanced
FROM (SELECT *, max(hmax) OVER (PARTITION BY group_id, topic, partition ORDER BY hour) AS high_water
      FROM (SELECT group_id, topic, partition, {_floor_ts('commit_ts', 3_600_000_000)} AS hour, count(*) AS commits,
                   max(committed_offset) AS hmax FROM cm GROUP BY ALL))
"""

UNCOMMITTED_PARTITIONS_SQL = PRELUDE + """
SELECT s.group_id, p.topic, p.partition, p.records
FROM (VALUES ('tally', 'words'), ('batcher', 'words'), ('batcher', 'notes'), ('lister', 'words')) s(group_id, topic)
JOIN (SELECT topic, partition, count(*) AS records FROM rec GROUP BY ALL) p USING (topic)
WHERE NOT EXISTS (SELECT 1 FROM consumer_commits c
                  WHERE c.group_id = s.group_id AND c.topic = p.topic AND c.partition = p.partition)
"""

REPLAY_FROM_TIME_SQL = PRELUDE + f"""
SELECT r.topic, r.partition, r."offset", {_decoded('r.value')} AS value, r.timestamp
FROM rec r JOIN (SELECT topic, partition, min("offset") AS start_offset FROM rec
                 WHERE timestamp >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY ALL) s USING (topic, partition)
WHERE r."offset" >= s.start_offset
"""

RESUMED_MESSAGE_COUNTS_SQL = PRELUDE + """
SELECT topic, partition, "offset", word, cnt, '(' || word || ', ' || cnt || ')' AS line FROM (
  SELECT m.topic, m.partition, m."offset", m.v AS word,
         coalesce(s.saved, 0) + row_number() OVER (PARTITION BY m.topic, m.partition, m.v ORDER BY m."offset") AS cnt
  FROM msg m LEFT JOIN snap p USING (topic, partition)
  LEFT JOIN (SELECT topic, partition, word, sum(cnt) AS saved FROM count_snapshot WHERE group_id = 'tally' GROUP BY ALL) s
    ON s.topic = m.topic AND s.partition = m.partition AND s.word = m.v
  WHERE m.topic = 'words' AND (p.start_offset IS NULL OR m."offset" >= p.start_offset))
"""

MERGED_MESSAGE_TOTALS_SQL = PRELUDE + """
SELECT word, coalesce(s.saved, 0) AS saved, coalesce(a.added, 0) AS added, coalesce(s.saved, 0) + coalesce(a.added, 0) AS cnt
FROM (SELECT word, sum(cnt)::BIGINT AS saved FROM count_snapshot WHERE group_id = 'tally' GROUP BY ALL) s
FULL JOIN (SELECT m.v AS word, count(*) AS added FROM msg m LEFT JOIN snap p USING (topic, partition)
           WHERE m.topic = 'words' AND (p.start_offset IS NULL OR m."offset" >= p.start_offset) GROUP BY ALL) a
  USING (word)
"""

SNAPSHOT_MISMATCHES_SQL = PRELUDE + """
SELECT partition, word, coalesce(s.saved, 0) AS saved, coalesce(r.recounted, 0) AS recounted
FROM (SELECT topic, partition, word, sum(cnt)::BIGINT AS saved FROM count_snapshot WHERE group_id = 'tally' GROUP BY ALL) s
FULL JOIN (SELECT m.topic, m.partition, m.v AS word, count(*) AS recounted FROM msg m JOIN snap p USING (topic, partition)
           WHERE m.topic = 'words' AND m."offset" < p.start_offset GROUP BY ALL) r
  USING (topic, partition, word)
WHERE coalesce(s.saved, 0) <> coalesce(r.recounted, 0)
"""

RESUMED_LIST_ENTRIES_SQL = PRELUDE + """
SELECT m.v AS list_key,
       coalesce(t.m, -1) + row_number() OVER (PARTITION BY m.v ORDER BY m.topic, m.partition, m."offset") AS idx,
       m.v AS element
FROM msg m
LEFT JOIN (SELECT topic, partition, committed_offset FROM pos WHERE group_id = 'lister') p USING (topic, partition)
LEFT JOIN (SELECT list_key, max(idx) AS m FROM list_snapshot GROUP BY ALL) t ON t.list_key = m.v
WHERE m.topic = 'words' AND (p.committed_offset IS NULL OR m."offset" >= p.committed_offset)
"""

DISTINCT_RECORDS_SQL = PRELUDE + 'SELECT topic, partition, "offset", key, value, timestamp FROM rec'

QUARANTINE_REASONS_SQL = PRELUDE + f"""
SELECT topic, partition, "offset", reason FROM (
  SELECT topic, partition, "offset",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
              WHEN regexp_full_match({_decoded('value')}, '[ \\t\\r\\n]*') THEN 'blank'
              WHEN epoch_us(timestamp) < 0 THEN 'no_timestamp' END AS reason
  FROM rec) WHERE reason IS NOT NULL
"""

PRODUCER_RETRIES_SQL = PRELUDE + """
SELECT a.topic, a.partition, a."offset", min(b."offset") AS original_offset
FROM rec a JOIN rec b ON a.topic = b.topic AND a.partition = b.partition AND a.key = b.key
  AND a.value IS NOT DISTINCT FROM b.value AND b."offset" < a."offset"
WHERE a.key IS NOT NULL GROUP BY ALL
"""

LATE_RECORDS_SQL = PRELUDE + """
SELECT topic, partition, "offset", timestamp, epoch_ms(prev_max) - epoch_ms(timestamp) AS lateness_ms FROM (
  SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM rec)
WHERE timestamp < prev_max
"""

OFFSET_GAPS_SQL = PRELUDE + """
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing FROM (
  SELECT topic, partition, "offset", lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM rec)
WHERE "offset" > prev + 1
"""

PARTITION_STATS_SQL = PRELUDE + """
SELECT topic, partition, d.rows, count(*) AS records, d.rows - count(*) AS repeated_rows,
       min("offset") AS first_offset, max("offset") AS last_offset, min(timestamp) AS min_ts, max(timestamp) AS max_ts,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM rec JOIN (SELECT topic, partition, count(*) AS rows FROM topic_records GROUP BY ALL) d USING (topic, partition)
GROUP BY topic, partition, d.rows
"""

KEY_REUSE_SQL = PRELUDE + f"""
SELECT topic, k AS key, count(*) AS records, count(DISTINCT partition) AS partitions,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values
FROM (SELECT *, {_decoded('key')} AS k FROM rec WHERE key IS NOT NULL) GROUP BY ALL HAVING count(*) >= 2
"""

VOCABULARY_COVERAGE_SQL = PRELUDE + """
SELECT word_id, word, coalesce(c.cnt, 0) AS cnt, coalesce(c.cnt, 0) / (SELECT count(*) FROM msg WHERE topic = 'words') AS share
FROM vocabulary LEFT JOIN (SELECT v AS word, count(*) AS cnt FROM msg WHERE topic = 'words' GROUP BY ALL) c USING (word)
"""

OUT_OF_VOCABULARY_SQL = PRELUDE + """
SELECT word, cnt, trimmed_lower, trimmed_lower IN (SELECT word FROM vocabulary) AS in_vocab_after_fix FROM (
  SELECT v AS word, count(*) AS cnt,
         translate(regexp_replace(v, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS trimmed_lower
  FROM msg WHERE topic = 'words' AND v NOT IN (SELECT word FROM vocabulary) GROUP BY v)
"""

PARTITION_SKEW_SQL = PRELUDE + """
SELECT topic, partition, records, records / sum(records) OVER (PARTITION BY topic) AS share,
       records / avg(records) OVER (PARTITION BY topic) AS vs_mean
FROM (SELECT topic, partition, count(*) AS records FROM rec GROUP BY ALL)
"""

COMMIT_INTERVALS_SQL = PRELUDE + """
SELECT group_id, topic, partition, count(*) AS commits, avg(gap) AS avg_interval_ms, max(gap) AS max_interval_ms
FROM (SELECT *, epoch_ms(commit_ts) - epoch_ms(lag(commit_ts) OVER (
        PARTITION BY group_id, topic, partition ORDER BY commit_ts, committed_offset)) AS gap FROM cm)
GROUP BY ALL
"""

# For each token: its count on the day and on the calendar date before.
DAILY_RISERS_SQL = PRELUDE + """,
dc AS (SELECT topic, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*) AS cnt FROM nt GROUP BY ALL)
SELECT topic, day, CAST(row_number() OVER (PARTITION BY topic, day ORDER BY rise DESC, word) AS INTEGER) AS rank,
       word, cnt, previous, rise
FROM (SELECT a.topic, a.day, a.word, a.cnt, coalesce(b.cnt, 0) AS previous, a.cnt - coalesce(b.cnt, 0) AS rise
      FROM dc a LEFT JOIN dc b ON b.topic = a.topic AND b.day = a.day - 1 AND b.word = a.word
      WHERE EXISTS (SELECT 1 FROM dc e WHERE e.topic = a.topic AND e.day = a.day - 1))
WHERE rise > 0 QUALIFY rank <= 10
"""

HOURLY_DELAYS_SQL = PRELUDE + f""",
taken AS (
  SELECT r.topic, t.trigger_ts, {_floor_ts('t.trigger_ts', 3_600_000_000)} AS hour,
         CAST(floor((epoch_us(t.trigger_ts) - epoch_us(r.timestamp)) / 1000) AS BIGINT) AS delay
  FROM rec r JOIN (SELECT DISTINCT * FROM trigger_offsets) t
    ON t.topic = r.topic AND t.partition = r.partition AND r."offset" >= t.from_offset AND r."offset" < t.until_offset
  WHERE epoch_us(r.timestamp) >= 0)
SELECT topic, hour, count(DISTINCT trigger_ts) AS triggers, count(*) AS records, max(size) AS max_records,
       quantile_disc(delay, 0.5) AS p50_ms, quantile_disc(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM (SELECT *, count(*) OVER (PARTITION BY topic, trigger_ts) AS size FROM taken) GROUP BY topic, hour
"""

REBUILT_COUNTER_STATE_SQL = PRELUDE + """
SELECT p.group_id, m.topic, m.partition, m.v AS word, count(*) AS cnt, p.committed_offset AS through_offset, p.commit_ts AS saved_at
FROM msg m JOIN pos p ON p.topic = m.topic AND p.partition = m.partition AND m."offset" < p.committed_offset
WHERE p.group_id = 'tally' AND m.topic = 'words' GROUP BY ALL
"""

DAILY_WORD_REPORT_SQL = PRELUDE + """,
good AS (
  SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS dt, decode(value) AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY partition, key, value ORDER BY "offset") AS copy FROM rec WHERE topic = 'words')
  WHERE (key IS NULL OR copy = 1) AND value IS NOT NULL AND try(decode(value)) IS NOT NULL AND epoch_us(timestamp) >= 0),
fixed AS (
  SELECT dt, v, translate(regexp_replace(v, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS f FROM good)
SELECT d.dt, w.word_id, w.word, count(*) FILTER (WHERE g.v = w.word) AS exact,
       count(*) FILTER (WHERE g.v <> w.word AND g.f = w.word) AS repaired, count(*) FILTER (WHERE g.v = w.word OR g.f = w.word) AS total
FROM (SELECT DISTINCT dt FROM good) d CROSS JOIN vocabulary w LEFT JOIN fixed g ON g.dt = d.dt AND (g.v = w.word OR g.f = w.word)
GROUP BY ALL
"""

RESUMED_WINDOW_COUNTS_SQL = PRELUDE + f"""
SELECT {_floor_ts('s.ts', 5_000_000)} AS window_start, s.word, count(*) AS cnt
FROM sp s LEFT JOIN pos p ON p.group_id = 'batcher' AND p.topic = s.topic AND p.partition = s.partition
WHERE p.committed_offset IS NULL OR s."offset" >= p.committed_offset GROUP BY ALL
"""

# Streaming jobs: their final output equals a batch statement over the whole table.

MESSAGE_COUNT_LINES_SQL = PRELUDE + """
SELECT topic, partition, "offset", word, cnt, '(' || word || ', ' || cnt || ')' AS line FROM run WHERE topic = 'words'
"""

TOKEN_COUNT_LINES_SQL = PRELUDE + """
SELECT topic, partition, "offset", pos, word, cnt, '(' || word || ', ' || cnt || ')' AS line FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, word ORDER BY "offset", pos) AS cnt FROM nt)
"""

LIST_STORE_AFTER_APPEND_SQL = PRELUDE + """
SELECT list_key, idx, element FROM list_snapshot
UNION ALL
SELECT m.v, coalesce(t.m, -1) + row_number() OVER (PARTITION BY m.v ORDER BY m.topic, m.partition, m."offset"), m.v
FROM msg m LEFT JOIN (SELECT list_key, max(idx) AS m FROM list_snapshot GROUP BY ALL) t ON t.list_key = m.v
WHERE m.topic = 'words'
"""

FANOUT_COUNTS_SQL = PRELUDE + f"""
SELECT 'running' AS consumer, count(*) AS cnt FROM msg WHERE topic = 'words'
UNION ALL SELECT 'batch', coalesce(sum(len({_SPACE_SPLIT})), 0)::BIGINT FROM msg WHERE topic = 'words'
UNION ALL SELECT 'list', count(*) FROM msg WHERE topic = 'words'
"""

ARCHIVED_RECORDS_SQL = PRELUDE + f"""
SELECT topic, partition, "offset", {_decoded('key')} AS key, {_decoded('value')} AS value, timestamp,
       CAST({_floor_ts('timestamp', 86_400_000_000)} AS DATE) AS dt
FROM rec
"""

ROUNDTRIP_RECORDS_SQL = PRELUDE + f"""
SELECT topic, partition, "offset", {_decoded('key')} AS key, {_decoded('value')} AS value, epoch_ms(timestamp) AS ts_ms
FROM rec
"""

DAILY_TOKEN_TOTALS_SQL = PRELUDE + """
SELECT d.day, topic, word, count(*) AS cnt
FROM (SELECT *, greatest(least(CAST(ts AT TIME ZONE 'UTC' AS DATE), DATE '2026-03-08'), DATE '2026-03-02') AS tok_day FROM nt) t
JOIN (SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-03-02', DATE '2026-03-09', INTERVAL 1 DAY)) d
  ON t.tok_day <= d.day
GROUP BY ALL
"""

# Run k of the daily counter ends at the first offset of each partition stamped on or after
# midnight of 2026-03-(k+2); a record's run is 1 + the number of such cuts at or below its offset.
DAILY_RUN_MESSAGE_COUNTS_SQL = PRELUDE + """
SELECT r.topic, r.partition, r."offset", CAST(1 + count(c.cut) AS INTEGER) AS run, r.word, r.cnt
FROM run r
LEFT JOIN (
  SELECT x.topic, x.partition, m.mid,
         coalesce(min(x."offset") FILTER (WHERE x.timestamp >= m.mid), max(x."offset") + 1) AS cut
  FROM rec x CROSS JOIN (SELECT unnest([TIMESTAMPTZ '2026-03-03 00:00:00+00', TIMESTAMPTZ '2026-03-04 00:00:00+00', TIMESTAMPTZ '2026-03-05 00:00:00+00', TIMESTAMPTZ '2026-03-06 00:00:00+00', TIMESTAMPTZ '2026-03-07 00:00:00+00', TIMESTAMPTZ '2026-03-08 00:00:00+00']) AS mid) m
  WHERE x.topic = 'words' GROUP BY ALL
) c ON c.topic = r.topic AND c.partition = r.partition AND r."offset" >= c.cut
WHERE r.topic = 'words'
GROUP BY r.topic, r.partition, r."offset", r.word, r.cnt
"""

MOVED_POSITIONS_SQL = PRELUDE + """
SELECT p.group_id, p.topic, p.partition, p.committed_offset AS old_position,
       count(r."offset") FILTER (WHERE r."offset" < p.committed_offset) AS new_position,
       count(r."offset") FILTER (WHERE r."offset" >= p.committed_offset) AS remaining
FROM pos p LEFT JOIN rec r USING (topic, partition) GROUP BY ALL
"""

COUNTER_DISAGREEMENTS_SQL = PRELUDE + """
SELECT word, (count(*) FILTER (WHERE kind = 1)) AS messages, (count(*) FILTER (WHERE kind = 2)) AS split_tokens,
       (count(*) FILTER (WHERE kind = 3)) AS normalized_tokens
FROM (SELECT v AS word, 1 AS kind FROM msg WHERE topic = 'words' UNION ALL SELECT word, 2 FROM sp WHERE topic = 'words'
      UNION ALL SELECT word, 3 FROM nt WHERE topic = 'words')
GROUP BY word HAVING NOT (messages = split_tokens AND split_tokens = normalized_tokens)
"""

LATE_WINDOW_CORRECTIONS_SQL = PRELUDE + f"""
, seen AS (SELECT topic, partition, "offset", max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM rec),
judged AS (SELECT {_floor_ts('sp.ts', 5_000_000)} AS window_start, word, newest,
                  coalesce(window_start + INTERVAL 15 SECOND <= newest, false) AS dropped
           FROM sp JOIN seen USING (topic, partition, "offset"))
SELECT window_start, word, count(*) FILTER (WHERE NOT dropped) AS counted, count(*) FILTER (WHERE dropped) AS missed, count(*) AS cnt
FROM judged GROUP BY ALL HAVING missed > 0
"""
