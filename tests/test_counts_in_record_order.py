"""Words counted in record order, chunk by chunk, without sorting or moving them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from records_fixture import record_rows, records_df
from topictally.functions.text import word_tokens
from topictally.operators import counts
from topictally.operators.record_order import count_in_order, in_record_order
from topictally.operators.tokens import normalized_tokens
from topictally.sources.records import messages
from topictally.streaming import consumers as K
from topictally.streaming import folders

COLUMNS = ["topic", "partition", "offset", "pos", "word", "cnt"]


@pytest.mark.parametrize("width", [1, 7, 1 << 14])
def test_counts_carry_on_from_chunk_to_chunk(spark, width):
    m = messages(records_df(spark))
    want = counts.running_token_counts(normalized_tokens(m))
    got = [tuple(r) for r in count_in_order(in_record_order(m, word_tokens, width=width), word_tokens).collect()]
    assert got == sorted(got) and got == sorted(tuple(r) for r in want.select(*COLUMNS).collect())


def test_log_is_in_record_order_and_words_are_not_shuffled_for_it(spark):
    run = folders.new_run_folder(spark, "test-log-order")
    c = K.Consumer(K.token_count_step, f"{run}/state", f"{run}/out", text_dir=f"{run}/lines")
    c(records_df(spark, record_rows()), 0)
    rows = c.output(spark).orderBy("topic", "partition", "offset", "pos").select("line").collect()
    files = sorted(spark.read.text(f"{run}/lines/batch_id=0").inputFiles())
    assert [r[0] for f in files for r in spark.read.text(f).collect()] == [r[0] for r in rows]

    out, _ = K.token_count_step(records_df(spark).distinct(), None)
    plan = out.select(F.col("line"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]
