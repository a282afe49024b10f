"""Stream merges: NULL keys, minimum merge, replayed batches, redelivery across batches."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from growthlens.streaming import incremental, jobs
from growthlens.streaming.incremental import merge_partitions, read_result
from tests.rows import SCHEMAS, ts

COUNTS = "day date, campaign bigint, events bigint, month date"


def _read(spark, path, schema):
    return sorted((tuple(r) for r in read_result(spark, path, schema, schema.split()[-2]).collect()), key=repr)


def test_replace_merge_treats_null_as_a_key_and_replays_cleanly(spark):
    root = tempfile.mkdtemp(prefix="merge-replace-")
    result = os.path.join(root, "result")
    d1, d2 = ts("2024-05-01 00:00:00").date(), ts("2024-05-02 00:00:00").date()
    month = d1.replace(day=1)
    first = spark.createDataFrame([(d1, None, 3, month), (d1, 7, 1, month), (d2, 7, 2, month)], COUNTS)
    merge_partitions(first, 0, result, "month", ["day", "campaign"])
    second = spark.createDataFrame([(d1, None, 5, month)], COUNTS)
    merge_partitions(second, 1, result, "month", ["day", "campaign"])
    merge_partitions(second, 1, result, "month", ["day", "campaign"])  # a replayed batch
    assert _read(spark, result, COUNTS) == sorted(
        [(d1, None, 5, month), (d1, 7, 1, month), (d2, 7, 2, month)], key=repr)


def test_min_merge_keeps_earliest_value(spark):
    root = tempfile.mkdtemp(prefix="merge-min-")
    result = os.path.join(root, "result")
    schema = "customer_id string, first_at timestamp_ntz, bucket int"
    a, b, c = ts("2024-05-03 10:00:00"), ts("2024-05-01 09:00:00"), ts("2024-05-04 08:00:00")
    merge_partitions(spark.createDataFrame([("u1", a, 0), (None, a, 1)], schema), 0, result,
                     "bucket", ["bucket", "customer_id"], merge={"first_at": F.min})
    # A late, earlier view of u1 replaces the stored one; a later one for the NULL group does not.
    later = spark.createDataFrame([("u1", b, 0), (None, c, 1), ("u2", c, 1)], schema)
    for batch_id in (1, 2):
        merge_partitions(later, batch_id, result, "bucket", ["bucket", "customer_id"], merge={"first_at": F.min})
    assert _read(spark, result, schema) == sorted([("u1", b, 0), (None, a, 1), ("u2", c, 1)], key=repr)


def test_email_stream_counts_redelivered_event_once(spark):
    """Copies of one event in two landing files count once; NULL campaigns form their own group."""
    root = tempfile.mkdtemp(prefix="email-stream-")
    landing = os.path.join(root, "landing")
    # Made-up events: e1 is redelivered a day later, e3 has no campaign.
    batches = [
        [("e1", "m1", "a@x", 5, "emailSend", ts("2024-05-01 10:00:00"), ts("2024-05-01 10:05:00"), None),
         ("e2", "m2", "b@x", 5, "emailSend", ts("2024-05-01 11:00:00"), ts("2024-05-01 11:01:00"), None)],
        [("e1", "m1", "a@x", 5, "emailSend", ts("2024-05-01 10:00:00"), ts("2024-05-02 09:00:00"), None),
         ("e3", "m3", "c@x", None, "emailOpen", ts("2024-05-01 12:00:00"), ts("2024-05-02 09:30:00"), None)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["email_events"]).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
        os.utime(os.path.join(landing, f"part{i}"), (1_700_000_000 + i, 1_700_000_000 + i))
    stream = (spark.readStream.schema(SCHEMAS["email_events"]).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(landing))
    query = jobs.email_events_daily_stream(stream, os.path.join(root, "result"), os.path.join(root, "checkpoint"))
    query.awaitTermination()
    got = (jobs.read_report(spark, "email_events_daily", os.path.join(root, "result"))
           .select("event_date", "campaign_id", "event_name", "events").collect())
    day = ts("2024-05-01 00:00:00").date()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(
        [(day, 5, "emailSend", 2), (day, None, "emailOpen", 1)], key=repr)


@pytest.mark.parametrize("moment", ["before the write", "between the write and the commit"])
def test_a_batch_that_stops_halfway_changes_nothing_and_can_be_repeated(spark, monkeypatch, moment):
    """Three batches touch one partition; the second and the third fail once each before they succeed."""
    root = tempfile.mkdtemp(prefix="halfway-")
    schema = "customer_id string, first_at timestamp_ntz, bucket int"
    days = [ts(f"2024-05-0{d} 10:00") for d in (1, 2, 3)]
    batches = [[("a", days[1], 0), ("z", days[1], 1)], [("b", days[2], 0)], [("a", days[0], 0), ("b", days[2], 0)]]

    def handle(number):
        rows = spark.createDataFrame(batches[number], schema)
        merge_partitions(rows, number, root, "bucket", ["bucket", "customer_id"], merge={"first_at": F.min})

    def stop(*_):
        raise InterruptedError

    want = [[("a", days[1], 0), ("z", days[1], 1)], [("a", days[1], 0), ("b", days[2], 0), ("z", days[1], 1)],
            [("a", days[0], 0), ("b", days[2], 0), ("z", days[1], 1)]]
    handle(0)
    for number in (1, 2):
        with monkeypatch.context() as broken:
            broken.setattr(incremental, "_publish" if moment == "before the write" else "_commit", stop)
            with pytest.raises(InterruptedError):
                handle(number)
        assert _read(spark, root, schema) == want[number - 1]
        handle(number)
        handle(number)  # committed before: skipped
        assert _read(spark, root, schema) == want[number]


def test_a_small_batch_reads_and_writes_its_own_partitions_only(spark, tmp_path):
    """The files of the 19 other partitions are filled with garbage, so reading one of them would fail."""
    schema, root = "customer_id string, first_at timestamp_ntz, bucket int", str(tmp_path / "table")
    rows = [(f"u{i}", ts("2024-05-03 10:00"), i % 20) for i in range(200)]
    merge_partitions(spark.createDataFrame(rows, schema), 0, root, "bucket", ["bucket", "customer_id"], merge={"first_at": F.min})
    others = [f for f in (tmp_path / "table" / "rows").rglob("*.parquet") if f.parent.name != "bucket=7"]
    assert len(others) >= 19
    for file in others:
        file.write_bytes(b"garbage")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    merge_partitions(spark.createDataFrame([("u7", ts("2024-05-01 00:00"), 7)], schema), 1, root, "bucket",
                     ["bucket", "customer_id"], merge={"first_at": F.min})
    assert all(file.read_bytes() == b"garbage" for file in others)
    new = [f for f in (tmp_path / "table" / "rows").rglob("*.parquet") if f not in others and "slot=1" in str(f)]
    assert {f.parent.name for f in new} == {"bucket=7"}
    assert sum(spark.read.parquet(str(f)).count() for f in new) == 10


def stream_of(spark, folder, schema, batches):
    """A stream that delivers each list of rows as one micro-batch."""
    for i, rows in enumerate(batches):
        path = folder / f"part{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(path))
        for file in path.glob("*.parquet"):
            os.utime(file, (1_700_000_000 + i, 1_700_000_000 + i))
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(folder)))


def test_a_late_first_decision_moves_the_visitor(spark, tmp_path):
    """Made-up decisions: v1's first one arrives last, v2 has the same decision twice, v3 a tie."""
    one, two = "2025-03-01", "2025-03-02"
    batches = [[("v1", "x", "b", ts(f"{two} 10:00")), ("v2", "x", "a", ts(f"{two} 11:00"))],
               [("v2", "x", "a", ts(f"{two} 11:00")), ("v3", "x", "b", ts(f"{one} 09:00")), ("v3", "x", "a", ts(f"{one} 09:00"))],
               [("v1", "x", "a", ts(f"{one} 23:59")), ("v1", "y", "a", ts(f"{two} 10:00"))]]
    stream = stream_of(spark, tmp_path / "landing", SCHEMAS["decisions"], batches)
    jobs.experiment_monitor_stream(stream, str(tmp_path / "result"), str(tmp_path / "checkpoint")).awaitTermination()
    got = jobs.read_report(spark, "experiment_monitor", str(tmp_path / "result")).collect()
    assert {(r.experiment_id, r.variation_id, str(r.decided_date)): (r.visitors, r.first_time_visitors) for r in got} == {
        ("x", "a", one): (2, 2), ("x", "b", one): (1, 0), ("x", "a", two): (1, 1), ("x", "b", two): (1, 0), ("y", "a", two): (1, 1)}


def test_the_earliest_delivery_counts_whatever_its_place_in_a_batch(spark, tmp_path):
    """Made-up views: an event id is used for two customers, and the later delivery comes first in the file."""
    seen = ts("2025-04-01 10:00")
    batches = [[("e1", "web", "customer:2", "Property Detail", None, seen, ts("2025-04-01 12:00")),
                ("e1", "web", "customer:1", "Property Detail", None, seen, ts("2025-04-01 11:00"))],
               [("e1", "web", "customer:3", "Property Detail", None, seen, ts("2025-04-02 11:00"))]]
    stream = stream_of(spark, tmp_path / "landing", SCHEMAS["page_views"], batches)
    users, accounts = (spark.createDataFrame([], SCHEMAS[t]) for t in ("app_users", "web_accounts"))
    jobs.first_listing_view_stream(stream, users, accounts, "2025-03-10", str(tmp_path / "result"), str(tmp_path / "checkpoint")).awaitTermination()
    got = jobs.read_report(spark, "first_listing_view", str(tmp_path / "result")).collect()
    assert [(r.customer_id, r.first_view_at) for r in got] == [("1", seen)]


def test_a_small_batch_of_a_stream_writes_one_file_to_each_month(spark, tmp_path):
    """Made-up typing events; the second batch repeats one event and adds a tag to each month."""
    def typed(event, tag, at):
        return (event, f"visitor of {event}", tag, "/", ts(at))

    batches = [[typed(f"e{i}", f"tag {i % 20}", f"2024-0{1 + i % 2}-1{i % 3} 10:00") for i in range(60)],
               [typed("e0", "tag 0", "2024-01-10 10:00"), typed("e60", None, "2024-01-10 10:00"), typed("e61", "tag 0", "2024-02-10 10:00")]]
    stream = stream_of(spark, tmp_path / "landing", SCHEMAS["address_typing"], batches)
    jobs.entry_typing_counts_stream(stream, str(tmp_path / "result"), str(tmp_path / "checkpoint")).awaitTermination()
    files = [str(f.parent) for f in (tmp_path / "result" / "rows").rglob("*.parquet")]
    assert len(files) == len(set(files)) == 4  # two versions of two months
    got = {(str(r.typed_date), r.value): (r.events, r.visitors) for r in jobs.read_report(spark, "entry_typing_counts", str(tmp_path / "result")).collect()}
    want = {}
    for _, _, tag, _, at in {row[0]: row for rows in batches for row in rows}.values():
        want[str(at.date()), tag] = want.get((str(at.date()), tag), 0) + 1
    assert got == {key: (n, n) for key, n in want.items()}


def test_a_partition_without_a_name_is_merged_like_the_others(spark, tmp_path):
    schema, day = "customer_id string, first_at timestamp_ntz, bucket int", ts("2024-05-01 10:00")
    for number, rows in enumerate([[("a", day, None), ("b", day, 1)], [("c", day, None)], [("d", day, None), ("e", day, 1)]]):
        merge_partitions(spark.createDataFrame(rows, schema), number, str(tmp_path), "bucket", ["bucket", "customer_id"], merge={"first_at": F.min})
    assert _read(spark, str(tmp_path), schema) == [("a", day, None), ("b", day, 1), ("c", day, None), ("d", day, None), ("e", day, 1)]


def test_the_view_stream_keeps_its_state_once(spark, tmp_path):
    """Made-up views of three feeds; a late batch brings an earlier view, and one row has no known reference."""
    def view(event, feed, ref, seen):
        return (event, feed, ref, "Property Detail", None, ts(seen), ts("2025-04-03 10:00"))

    batches = [[view("e1", "ios", "1", "2025-04-02 10:00"), view("e2", "web_legacy", "7", "2025-04-02 09:00"), view("e3", "ios", "none", "2025-04-01 10:00"),
                view("e4", "web", "customer:12", "2025-04-02 08:00"), view("e5", "android", "2", "2025-04-02 10:00")],
               [view("e6", "web", "customer:11", "2025-04-01 10:00"), view("e1", "ios", "1", "2025-03-20 10:00")]]
    stream = stream_of(spark, tmp_path / "landing", SCHEMAS["page_views"], batches)
    users = spark.createDataFrame([(1, 11, "x", ts("2025-01-01")), (2, None, "x", ts("2025-01-01"))], SCHEMAS["app_users"])
    accounts = spark.createDataFrame([(7, 1, ts("2025-01-01"))], SCHEMAS["web_accounts"])
    query = jobs.first_listing_view_stream(stream, users, accounts, "2025-03-10", str(tmp_path / "result"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert len(query.lastProgress["stateOperators"]) == 1
    got = jobs.read_report(spark, "first_listing_view", str(tmp_path / "result")).collect()
    assert {r.customer_id: r.first_view_at for r in got} == {"11": ts("2025-04-01 10:00"), "12": ts("2025-04-02 08:00"), None: ts("2025-04-02 10:00")}


def test_the_monitor_equals_a_full_count_after_late_decisions_and_a_stop(spark, tmp_path, monkeypatch):
    """Random made-up decisions in no order, some repeated; the second batch stops between its two tables once."""
    draw = random.Random(5)
    rows = [(f"v{draw.randrange(30)}", f"x{draw.randrange(2)}", draw.choice("ab"), ts(f"2025-03-{draw.randrange(1, 29):02d} 1{draw.randrange(3)}:00"))
            for _ in range(240)]
    batches = [rows[:80], rows[60:160], rows[160:], rows[:5]]
    stream = stream_of(spark, tmp_path / "landing", SCHEMAS["decisions"], batches)
    where = [str(tmp_path / "result"), str(tmp_path / "checkpoint")]

    def stopped(updates, batch_id, result_dir, *args, **more):
        if batch_id == 1 and result_dir.endswith("firsts"):
            raise InterruptedError
        merge_partitions(updates, batch_id, result_dir, *args, **more)

    with monkeypatch.context() as broken:
        broken.setattr(jobs, "merge_partitions", stopped)
        with pytest.raises(StreamingQueryException):
            jobs.experiment_monitor_stream(stream, *where).awaitTermination()
    query = jobs.experiment_monitor_stream(stream, *where)
    query.awaitTermination()
    assert not any("Pandas" in state["operatorName"] or "flatMapGroups" in state["operatorName"] for state in query.lastProgress["stateOperators"])
    visitors, firsts = {}, {}
    for visitor, experiment, variation, at in rows:
        visitors.setdefault((experiment, variation, at.date()), set()).add(visitor)
        firsts[experiment, visitor] = min(firsts.get((experiment, visitor), (at, variation)), (at, variation))
    new = [(experiment, variation, at.date()) for (experiment, _), (at, variation) in firsts.items()]
    got = jobs.read_report(spark, "experiment_monitor", where[0]).collect()
    assert {(r.experiment_id, r.variation_id, r.decided_date): (r.visitors, r.first_time_visitors) for r in got} == {
        place: (len(who), new.count(place)) for place, who in visitors.items()}
