"""Loads, change-feed merges and streams are idempotent and resume without double counting."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clientlens.sources import changes, ingest
from clientlens.sources.schemas import ACTIVITIES, ORDER_LINES, PROFILE_CHANGES
from clientlens.sources.tables import SchemaMismatch, read_typed, table_path
from clientlens.streaming import engagement, revenue, rollup
from tests.compare import assert_same, duck


def test_ingest_twice_adds_nothing(spark, odd):
    table = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "order_lines")
    first = ingest.load_into(spark, table_path(odd, "order_lines"), table, ORDER_LINES, ["order_id", "line_number"], "order_lines").count()
    second = ingest.load_into(spark, table_path(odd, "order_lines"), table, ORDER_LINES, ["order_id", "line_number"], "order_lines").count()
    keys = spark.read.parquet(table_path(odd, "order_lines")).select("order_id", "line_number").distinct().count()
    assert first == second == keys


def test_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="bad-")
    path = os.path.join(folder, "order_lines.parquet")
    # a made-up export that lacks the quantity column
    spark.createDataFrame([("o1", 1)], "order_id string, line_number int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_typed(spark, path, ORDER_LINES, "order_lines")


def test_profile_feed_applied_twice_is_stable(spark, odd):
    table = os.path.join(tempfile.mkdtemp(prefix="profiles-"), "table")
    once = changes.profile_upsert(spark, odd, table)
    rows_once = sorted(map(tuple, once.collect()), key=str)
    feed = read_typed(spark, table_path(odd, "profile_changes"), PROFILE_CHANGES, "profile_changes")
    twice = changes.merge_changes_in_place(spark, table, feed)
    assert sorted(map(tuple, twice.collect()), key=str) == rows_once


def _split_exports(src: str, column: str, parts: int) -> str:
    """Write the export as several files in arrival order of ``column``, as exports land."""
    folder = tempfile.mkdtemp(prefix="exports-")
    table = pq.read_table(src)
    order = pc.sort_indices(table, sort_keys=[(column, "ascending")])
    table = table.take(order)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_incremental_rollup_resumes_and_matches_batch(spark, odd):
    exports = _split_exports(table_path(odd, "order_lines"), "exported_at", 4)
    files = sorted(os.listdir(exports))
    root = tempfile.mkdtemp(prefix="rollup-")
    staged = os.path.join(root, "incoming")
    os.makedirs(staged)
    state, ckpt = os.path.join(root, "state"), os.path.join(root, "ckpt")
    for f in files[:2]:
        os.link(os.path.join(exports, f), os.path.join(staged, f))
    rollup.run_incremental_rollup(spark, staged, state, ckpt)
    # a stop, then more exports arrive (one of them again, as a replayed copy)
    for f in files[2:]:
        os.link(os.path.join(exports, f), os.path.join(staged, f))
    os.link(os.path.join(exports, files[0]), os.path.join(staged, "replay-" + files[0]))
    final = rollup.run_incremental_rollup(spark, staged, state, ckpt)
    expected = rollup.batch_totals(spark.read.schema(ORDER_LINES).parquet(table_path(odd, "order_lines")))
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_activity_stream_matches_batch(spark, odd):
    exports = _split_exports(table_path(odd, "activities"), "loaded_at", 3)
    root = tempfile.mkdtemp(prefix="acts-")
    out = engagement.run_activity_stream(spark, exports, os.path.join(root, "r"), os.path.join(root, "c"))
    batch = engagement.engagement_totals(spark.read.schema(ACTIVITIES).parquet(table_path(odd, "activities")))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_revenue_stream_late_lines_update_their_day(spark, odd):
    exports = _split_exports(table_path(odd, "order_lines"), "exported_at", 3)
    root = tempfile.mkdtemp(prefix="rev-")
    out = revenue.run_revenue_stream(spark, exports, os.path.join(root, "r"), os.path.join(root, "c"))
    from clientlens.plans.reference_sql import DAILY_CHANNEL_REVENUE_STREAM

    assert_same(out, duck(odd), DAILY_CHANNEL_REVENUE_STREAM)
    assert out.where(F.col("channel").isNull()).count() > 0


def _write_export(folder, name, table, time):
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    os.utime(path, (time, time))


def test_replaced_exports_are_built_anew(spark, odd):
    folder = tempfile.mkdtemp(prefix="replaced-")
    lines, acts = (pq.read_table(table_path(odd, name)) for name in ("order_lines", "activities"))
    jobs = {
        "ingest_order_lines": ingest.ingest_order_lines,
        "ingest_activities": ingest.ingest_activities,
        "incremental_transaction_rollup": rollup.incremental_transaction_rollup,
        "activity_stream_engagement": engagement.activity_stream_engagement,
        "daily_channel_revenue_stream": revenue.daily_channel_revenue_stream,
    }
    from clientlens.plans.reference_sql import REFERENCE_SQL

    for time, part in ((1_700_000_000, slice(0, 300)), (1_700_000_900, slice(200, 650))):
        _write_export(folder, "order_lines", lines.slice(part.start, part.stop - part.start), time)
        _write_export(folder, "activities", acts.slice(part.start, part.stop - part.start), time)
        for _ in range(2):  # the second call finds nothing new
            for name, job in jobs.items():
                assert_same(job(spark, folder), duck(folder), REFERENCE_SQL[name])


def test_late_and_replayed_changes_do_not_undo_newer_ones(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="late-"), "table")
    profiles = [("a", "old", "x"), ("b", "old", "y"), ("c", "old", "z")]
    known = spark.createDataFrame(profiles, "customer_id string, city string, region string")
    others = [f for f in changes.PROFILES.fields if f.name not in known.columns]
    known = known.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in others])
    changes.write_version(known.select(*[f.name for f in changes.PROFILES.fields]), table, 0)

    def merge(*rows):
        feed = spark.createDataFrame(rows, "change_id long, customer_id string, changed_at string, op string, city string")
        feed = feed.withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz"))
        missing = [f for f in PROFILE_CHANGES.fields if f.name not in feed.columns]
        feed = feed.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
        found = changes.merge_changes_in_place(spark, table, feed)
        return {r["customer_id"]: (r["city"], r["region"]) for r in found.collect()}

    early = [(1, "a", "2025-01-01", "upsert", "first"), (2, "b", "2025-01-01", "upsert", "first")]
    merge(*early)
    now = merge((3, "a", "2025-01-03", "upsert", "second"), (4, "b", "2025-01-03", "delete", None))
    assert now == {"a": ("second", "x"), "c": ("old", "z")}
    assert merge(*early, (5, "b", "2025-01-02", "upsert", "late")) == now
    # an account that comes back has its other fields again
    assert merge((6, "b", "2025-01-04", "upsert", "back")) == now | {"b": ("back", "y")}


def test_null_profile_reports_undeclared_columns(spark, odd):
    from clientlens.plans import quality

    folder = tempfile.mkdtemp(prefix="wider-")
    for name in quality.SOURCE_NAMES:
        table = pq.read_table(table_path(odd, name)).slice(0, 50)
        pq.write_table(table.append_column("added", [[None] * 20 + [1] * 30]), os.path.join(folder, f"{name}.parquet"))
    found = {(r["source"], r["column_name"]): r for r in quality.null_profile(spark, folder).collect()}
    assert found["profiles", "added"]["nulls"] == 20
    assert found["profiles", "added"]["columns"] == 15
    assert quality.validate_sources(spark, folder).where("source = 'profiles' AND columns = 15").count() == 1


def test_a_backlog_of_small_exports_is_one_batch(spark, odd):
    import glob

    folder, output = tempfile.mkdtemp(prefix="backlog-"), tempfile.mkdtemp(prefix="backlog-out-")
    before = spark.conf.get("spark.clientlens.output.dir")
    for name, column in (("order_lines", "exported_at"), ("activities", "loaded_at")):
        os.rename(_split_exports(table_path(odd, name), column, 5), os.path.join(folder, f"{name}.parquet"))
    jobs = {
        "incremental_transaction_rollup": (rollup.incremental_transaction_rollup, "state/totals"),
        "activity_stream_engagement": (engagement.activity_stream_engagement, "results"),
        "daily_channel_revenue_stream": (revenue.daily_channel_revenue_stream, "results"),
    }
    from clientlens.plans.reference_sql import REFERENCE_SQL

    spark.conf.set("spark.clientlens.output.dir", output)
    try:
        for name, (job, results) in jobs.items():
            assert_same(job(spark, folder), duck(odd), REFERENCE_SQL[name])
            assert len(glob.glob(f"{output}/*/run-0/{results}/v=*")) == 1, name
            output = tempfile.mkdtemp(prefix="backlog-out-")
            spark.conf.set("spark.clientlens.output.dir", output)
    finally:
        spark.conf.set("spark.clientlens.output.dir", before)
