"""Streamed tables equal their batch queries whatever the batch split, and a
restart from the checkpoint neither loses nor repeats rows."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from kerbside.operators import gate
from kerbside.plans import transactions
from kerbside.streaming import jobs
from tests.conftest import data_dir
from tests.oracle import rows_of_spark
from collections import Counter


def split_table(src_root: str, name: str, dest: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in arrival (file) order, oldest first; returns their paths."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def stage(names, parts=4):
    """Split tables into a staging folder; returns (staging folder, live folder the stream reads)."""
    staging = tempfile.mkdtemp(prefix="kerbside-stage-")
    live = tempfile.mkdtemp(prefix="kerbside-live-")
    files = {name: split_table(data_dir("sf0.01"), name, staging, parts) for name in names}
    return files, live


def release(files, live, upto):
    for paths in files.values():
        for p in paths[:upto]:
            target = os.path.join(live, os.path.basename(p))
            if not os.path.exists(target):
                shutil.copy2(p, target)


def same(a, b):
    assert Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


def test_transaction_stream_equals_batch_with_late_events(spark):
    names = ["car_bookings", "valet_tickets", "gate_movements"]
    files, live = stage(names)
    globs = {n: f"{n}-*.parquet" for n in names}
    release(files, live, 1)
    jobs.maintain_transactions(spark, live, globs=globs, max_files=1, partitions=8)
    release(files, live, 4)
    out = jobs.maintain_transactions(spark, live, globs=globs, max_files=1, partitions=8)
    same(out, transactions.unified_transactions(spark, data_dir("sf0.01")))


def test_stay_stream_equals_batch(spark):
    files, live = stage(["gate_movements"])
    release(files, live, 3)
    jobs.stream_stays(spark, live, glob="gate_movements-*.parquet", max_files=2, partitions=8)
    release(files, live, 4)
    out = jobs.stream_stays(spark, live, glob="gate_movements-*.parquet", max_files=2, partitions=8)
    same(out, transactions.match_stays(spark, data_dir("sf0.01")))


def test_a_late_fact_touches_only_its_month_and_keys(spark):
    import glob

    from kerbside.session import stream_state_path

    files, live = stage(["fact_parking"], parts=2)
    shutil.copy2(os.path.join(data_dir("sf0.01"), "dim_lot.parquet"), live)
    release(files, live, 2)
    pattern = "fact_parking-*.parquet"
    before = jobs.stream_snapshot_kpis(spark, live, glob=pattern).collect()
    state = stream_state_path(spark, "snapshot_kpis", live, pattern).removeprefix("file:")
    written = lambda: {os.path.basename(os.path.dirname(p)): p for p in glob.glob(f"{state}/totals/_part=*/*.parquet")}
    parts = written()
    # The same transaction once more, as a late row: it adds revenue, but no new plate or customer.
    table = pq.read_table(files["fact_parking"][0])
    lots = {r[0] for r in spark.read.parquet(f"{live}/dim_lot.parquet").filter("carparklocation = 'Terminal 1 Parking Plaza'").collect()}
    rows = table.to_pylist()
    at = next(i for i, r in enumerate(rows) if r["errorcode"] == "" and r["plateno"] and r["fk_parkingcustomer"] and r["revenue"] and r["fk_parkingattributes"] in lots and r["fk_exitdate"])
    pq.write_table(table.slice(at, 1), os.path.join(live, "fact_parking-900.parquet"))
    after = jobs.stream_snapshot_kpis(spark, live, glob=pattern).collect()
    month = f"{rows[at]['fk_exitdate']}"[:4] + "-" + f"{rows[at]['fk_exitdate']}"[4:6]
    changed = {part for part, path in written().items() if parts.get(part) != path}
    assert len(changed) == 2 and all(month in part for part in changed)
    old, new = ({str(r.snapshot_month): r for r in x}[f"{month}-01"] for x in (before, after))
    assert new.total_revenue == old.total_revenue + rows[at]["revenue"] and new.t1_plaza_txn_count == old.t1_plaza_txn_count + 1
    assert [new[c] for c in new.__fields__ if "distinct" in c] == [old[c] for c in old.__fields__ if "distinct" in c]


def _write_rows(spark, folder, name, rows, schema, stamp):
    """Write rows as one Parquet file typed like the table, with a given arrival time."""
    import pyarrow as pa

    path = os.path.join(folder, name)
    model = pq.read_schema(os.path.join(data_dir("sf0.01"), name.split("-")[0] + ".parquet"))
    columns = list(zip(*rows)) if rows else [[] for _ in model.names]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, model)], schema=model)
    pq.write_table(table, path)
    os.utime(path, (stamp, stamp))


def test_only_plates_with_new_events_are_rewritten(spark):
    import datetime as dt
    from decimal import Decimal

    from kerbside.session import stream_state_path
    from kerbside.sources.tables import SCHEMAS

    live, schema = tempfile.mkdtemp(prefix="kerbside-touched-"), SCHEMAS["gate_movements"]
    # Made-up stays of three plates that share one bucket; then one of them comes back.
    event = lambda i, plate, kind, hour, day=5: (i, "Lot A", plate, Decimal("9.00"), kind, dt.datetime(2024, 3, day, hour))
    first = [event(2 * i + j, p, kind, 10 + j) for i, p in enumerate(["AB1", "CD2", None]) for j, kind in enumerate(["Entry", "Transaction"])]
    _write_rows(spark, live, "gate_movements-000.parquet", first, schema, 1_700_000_000)
    for name in ("car_bookings", "valet_tickets"):
        _write_rows(spark, live, f"{name}-000.parquet", [], SCHEMAS[name], 1_700_000_000)
    globs = {n: f"{n}-*.parquet" for n in ("car_bookings", "valet_tickets", "gate_movements")}
    assert jobs.maintain_transactions(spark, live, globs=globs, partitions=1).count() == 3
    again = [event(90, "CD2", "Entry", 8, day=9), event(91, "CD2", "Transaction", 9, day=9)]
    _write_rows(spark, live, "gate_movements-001.parquet", again, schema, 1_700_000_001)
    out = jobs.maintain_transactions(spark, live, globs=globs, partitions=1).collect()
    assert Counter(r.license_plate_number for r in out) == {"AB1": 1, "CD2": 2, None: 1}
    state = stream_state_path(spark, "parking_transaction", live, "|".join(f"{k}={v}" for k, v in sorted(globs.items())))
    written = spark.read.parquet(f"{state}/gate/results").groupBy("_batch", "license_plate_number").count().collect()
    assert {r.license_plate_number for r in written if r._batch == 0} == {"AB1", "CD2", None}
    assert {r.license_plate_number for r in written if r._batch == 1} == {"CD2"}


def test_late_entry_replaces_the_pair_it_changes(spark):
    import datetime as dt
    from decimal import Decimal

    from kerbside.sources.tables import SCHEMAS

    live = tempfile.mkdtemp(prefix="kerbside-late-")
    # Made-up gate events for one plate: Entry 10:00 and payment 12:00, then a late Entry 11:00.
    day = dt.datetime(2024, 3, 5)
    gate_schema = SCHEMAS["gate_movements"]
    _write_rows(spark, live, "car_bookings-000.parquet", [], SCHEMAS["car_bookings"], 1_700_000_000)
    _write_rows(spark, live, "valet_tickets-000.parquet", [], SCHEMAS["valet_tickets"], 1_700_000_000)
    first = [
        (1, "Lot A", "AB123", Decimal("0.00"), "Entry", day.replace(hour=10)),
        (3, "Lot A", "AB123", Decimal("20.00"), "Transaction", day.replace(hour=12)),
    ]
    _write_rows(spark, live, "gate_movements-000.parquet", first, gate_schema, 1_700_000_001)
    globs = {n: f"{n}-*.parquet" for n in ("car_bookings", "valet_tickets", "gate_movements")}
    out = jobs.maintain_transactions(spark, live, globs=globs, partitions=4)
    assert [(r.entry_date.hour, r.exit_date.hour) for r in out.collect()] == [(10, 12)]
    late = [(2, "Lot B", "AB123", Decimal("0.00"), "Entry", day.replace(hour=11))]
    _write_rows(spark, live, "gate_movements-001.parquet", late, gate_schema, 1_700_000_002)
    out = jobs.maintain_transactions(spark, live, globs=globs, partitions=4)
    assert [(r.entry_date.hour, r.exit_date.hour, r.parking_lot_location) for r in out.collect()] == [(11, 12, "Lot B")]


def test_events_without_time_and_of_equal_time_keep_their_place(spark):
    import datetime as dt
    from decimal import Decimal

    from kerbside.sources.tables import SCHEMAS

    live = tempfile.mkdtemp(prefix="kerbside-order-")
    # Made-up gate events: Entries without time, and an exit at the time of an Entry, that later files complete.
    at = lambda month, hour=10: dt.datetime(2024, month, 5, hour)
    event = lambda i, plate, kind, time: (i, "Lot A", plate, Decimal("9.00"), kind, time)
    batches = [
        [event(1, "AB1", "Entry", None), event(2, "CD2", "Entry", at(1)), event(3, "CD2", "Entry", at(3)), event(4, "EF3", "Entry", at(2))],
        [event(5, "AB1", "Transaction", at(4)), event(6, "CD2", "Exit", at(3)), event(7, "EF3", "Exit", None)],
        [event(8, "CD2", "Exit", at(2)), event(9, "EF3", "Transaction", at(5)), event(10, "AB1", "Exit", at(4, 11))],
    ]
    for i, rows in enumerate(batches):
        _write_rows(spark, live, f"gate_movements-{i:03d}.parquet", rows, SCHEMAS["gate_movements"], 1_700_000_000 + i)
        got = jobs.stream_stays(spark, live, glob="gate_movements-*.parquet", partitions=2)
        every = spark.read.schema(SCHEMAS["gate_movements"]).parquet(live)
        same(got, gate.match_stays(every))
    assert got.count() == 4


def test_a_busy_plate_is_never_joined_as_a_whole(spark, tmp_path):
    import io
    from contextlib import redirect_stdout

    from pyspark.sql import functions as F

    from kerbside.sources.tables import SCHEMAS
    from kerbside.streaming.suffix import SuffixRecompute

    plans = []

    def recompute(events):
        out = io.StringIO()
        with redirect_stdout(out):
            events.explain(mode="formatted")
        plans.append(out.getvalue())
        return gate.match_stays(events)

    events = spark.read.schema(SCHEMAS["gate_movements"]).parquet(f"{data_dir('sf0.001')}/gate_movements.parquet")
    handler = SuffixRecompute(
        state=str(tmp_path), schema=events.schema, key="PlateNo", time="Time", is_anchor=F.col("MovementTypeDesig") == "Entry",
        recompute=recompute, result_key="license_plate_number", result_time="entry_time", partitions=4,
    )
    late = F.col("movement_id") % 10 == 0
    handler(events.filter(~late), 0)
    handler(events.filter(late), 1)
    assert "Join" not in plans[0]  # new events need no lookup
    keys = [line for line in plans[1].splitlines() if line.startswith("Left keys")]
    assert any("_month" in line for line in keys)
    same(handler.read(spark, gate.match_stays(events).schema), gate.match_stays(events))


def test_large_batches_are_dealt_into_more_tasks(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    from kerbside.sources.tables import SCHEMAS
    from kerbside.streaming import suffix

    monkeypatch.setattr(suffix, "EVENTS_A_TASK", 100, raising=False)
    seen = []

    def recompute(events):
        seen.append(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return gate.match_stays(events)

    events = spark.read.schema(SCHEMAS["gate_movements"]).parquet(f"{data_dir('sf0.001')}/gate_movements.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    suffix.SuffixRecompute(
        state=str(tmp_path), schema=events.schema, key="PlateNo", time="Time", is_anchor=F.col("MovementTypeDesig") == "Entry",
        recompute=recompute, result_key="license_plate_number", result_time="entry_time", partitions=4,
    )(events, 0)
    assert seen == [events.count() // 100] and seen[0] > int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_stored_events_are_only_read_again_for_results(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    from kerbside.sources.tables import SCHEMAS
    from kerbside.streaming import suffix

    read, write = {}, suffix._overwrite

    def watched(df, path, *partitions):
        found = {name for f in df.inputFiles() for name in ("events", "months") if f"{tmp_path}/{name}/" in f}
        read.setdefault(os.path.basename(path), []).append(found)
        write(df, path, *partitions)

    monkeypatch.setattr(suffix, "_overwrite", watched)
    events = spark.read.schema(SCHEMAS["gate_movements"]).parquet(f"{data_dir('sf0.001')}/gate_movements.parquet")
    handler = suffix.SuffixRecompute(
        state=str(tmp_path), schema=events.schema, key="PlateNo", time="Time", is_anchor=F.col("MovementTypeDesig") == "Entry",
        recompute=gate.match_stays, result_key="license_plate_number", result_time="entry_time", partitions=4,
    )
    late = F.col("movement_id") % 10 == 0
    handler(events.filter(~late), 0)
    handler(events.filter(late), 1)
    assert read["coverage"] == [{"months"}, {"months"}]
    assert read["results"] == [{"events"}, {"events", "months"}]
    handler(events.filter("movement_id < 0"), 2)
    handler(spark.createDataFrame([], events.schema), 3)
    same(handler.read(spark, gate.match_stays(events).schema), gate.match_stays(events))


def test_events_that_no_pair_depends_on_cause_no_work(spark):
    import datetime as dt
    from decimal import Decimal

    from kerbside.session import stream_state_path
    from kerbside.sources.tables import SCHEMAS

    live, schema = tempfile.mkdtemp(prefix="kerbside-pairs-"), SCHEMAS["gate_movements"]
    # Made-up events of two plates, one of them unknown; then a file with nothing but an exit and an event without type.
    event = lambda i, plate, kind, hour: (i, "Lot A", plate, Decimal("9.00"), kind, dt.datetime(2024, 3, 5, hour))
    kinds = ["Entry", "Rejection", None, "Transaction", "Exit"]
    first = [event(5 * i + j, plate, kind, 10 + j) for i, plate in enumerate(["AB1", None]) for j, kind in enumerate(kinds)]
    _write_rows(spark, live, "gate_movements-000.parquet", first, schema, 1_700_000_000)
    for name in ("car_bookings", "valet_tickets"):
        _write_rows(spark, live, f"{name}-000.parquet", [], SCHEMAS[name], 1_700_000_000)
    globs = {n: f"{n}-*.parquet" for n in ("car_bookings", "valet_tickets", "gate_movements")}
    before = jobs.maintain_transactions(spark, live, globs=globs, partitions=2).collect()
    assert {(r.license_plate_number, r.entry_date.hour, r.exit_date.hour) for r in before} == {("AB1", 10, 13), (None, 10, 13)}
    _write_rows(spark, live, "gate_movements-001.parquet", [event(90, "AB1", "Exit", 12), event(91, None, None, 11)], schema, 1_700_000_001)
    assert Counter(jobs.maintain_transactions(spark, live, globs=globs, partitions=2).collect()) == Counter(before)
    state = stream_state_path(spark, "parking_transaction", live, "|".join(f"{k}={v}" for k, v in sorted(globs.items())))
    stored = spark.read.parquet(f"{state}/gate/events")
    assert {r[0] for r in stored.select("MovementTypeDesig").distinct().collect()} == {"Entry", "Transaction"}
    assert [r[0] for r in spark.read.parquet(f"{state}/gate/coverage").select("_batch").distinct().collect()] == [0]
