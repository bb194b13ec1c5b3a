import datetime as dt
import os
import tempfile

from filmgrid.streaming.responses import stream_model_daily_stats, stream_validate_responses

SCHEMA = ("response_id bigint, question_id string, model string, version int, request_error string, "
          "content string, prompt_eval_count bigint, eval_count bigint, total_duration bigint, "
          "load_duration bigint, prompt_eval_duration bigint, eval_duration bigint, created_at timestamp")


def _rows():
    # made-up model answers for the test, with a late row and a repeated delivery
    t = dt.datetime(2026, 1, 5, 23, 0, tzinfo=dt.timezone.utc)
    ok = "SELECT a FROM t LIMIT 1"
    return [
        [(1, "q1", "m", 1, None, ok, 10, 20, 10**9, 0, 0, 2 * 10**9, t),
         (2, "q1", "m", 1, "timeout", None, None, None, None, None, None, None, t)],
        [(3, "q2", "m", 1, None, "DROP TABLE t", 5, 5, 10**9, 0, 0, 10**9, t + dt.timedelta(hours=2)),
         (1, "q1", "m", 1, None, ok, 10, 20, 10**9, 0, 0, 2 * 10**9, t)],
        [(4, "q3", "m", 1, None, "select 1", 1, 3, 10**9, 0, 0, 10**9, t - dt.timedelta(days=1))],
    ]


def test_streams_resume_without_loss_or_doubles(spark):
    base = tempfile.mkdtemp(prefix="filmgrid-stream-")
    src = os.path.join(base, "arrivals")
    schema = spark.createDataFrame([], SCHEMA).schema
    batches = _rows()
    spark.createDataFrame(batches[0], SCHEMA).coalesce(1).write.mode("append").parquet(src)
    v = stream_validate_responses(spark, src, os.path.join(base, "v"), os.path.join(base, "vck"), schema)
    assert sorted(r.response_id for r in v.collect()) == [1]
    for b in batches[1:]:
        spark.createDataFrame(b, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    # a restart picks up only the new files
    v = stream_validate_responses(spark, src, os.path.join(base, "v"), os.path.join(base, "vck"), schema)
    got = {r.response_id: (r.error, r.is_valid) for r in v.collect()}
    assert sorted(got) == [1, 3, 4] and len(v.collect()) == 3
    assert got[3] == ("Only SELECT queries are allowed", False)
    assert got[4] == (None, True)
    d = stream_model_daily_stats(spark, src, os.path.join(base, "d"), os.path.join(base, "dck"), schema)
    stats = {str(r.day): (r.responses, r.failed_requests, r.rejected, r.avg_tokens_per_second) for r in d.collect()}
    assert stats == {"2026-01-05": (2, 1, 0, 10.0), "2026-01-06": (1, 0, 1, 5.0), "2026-01-04": (1, 0, 0, 3.0)}
