"""Structured Streaming jobs that keep the published tables current.

Every job reads its input folder as a file stream (each file once, tracked in
the checkpoint), runs until the available files are processed
(``availableNow``) and returns a batch read of the table it maintains.  Rerun
over the same inputs, a job resumes from its checkpoint: files already
processed are not read again and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from kerbside.operators import feeds, gate, reporting, vehicles
from kerbside.operators.photos import READS_SCHEMA
from kerbside.session import stream_state_path
from kerbside.sources.csv_reads import bind_by_header, line_reader, with_row_place
from kerbside.sources.sinks import read_or_empty
from kerbside.sources.tables import SCHEMAS, read_table, read_table_stream
from kerbside import constants as C
from kerbside.streaming.incremental import PartitionedRecompute, read_result
from kerbside.streaming.suffix import SuffixRecompute


def _schema(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def maintain_vehicle_value(
    spark: SparkSession, root: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep the vehicle value table current as ledger files arrive.

    Existing ledger files are loaded when the job is first started.  Rows are
    normalized as in the batch table and de-duplicated with streaming state
    over all nine columns, whose size is bounded by the value table itself.
    The file sink commits each batch exactly once.
    """
    state = stream_state_path(spark, "vehicle_value", root, glob or "")
    ledger = read_table_stream(spark, root, "plate_lookups", glob, max_files)
    values = vehicles.vehicle_values(ledger)
    writer = values.writeStream.format("parquet").option("path", f"{state}/table").outputMode("append")
    _run(writer, f"{state}/checkpoint")
    schema = vehicles.vehicle_values(spark.createDataFrame([], SCHEMAS["plate_lookups"])).schema
    return read_or_empty(spark, f"{state}/table", schema)


def _append_stream(df: DataFrame, state: str, name: str) -> None:
    writer = df.writeStream.format("parquet").option("path", f"{state}/{name}").outputMode("append")
    _run(writer, f"{state}/checkpoint_{name}")


def maintain_transactions(
    spark: SparkSession,
    root: str,
    globs: dict[str, str] | None = None,
    max_files: int | None = None,
    partitions: int = 64,
) -> DataFrame:
    """Keep the parking transaction table current as feed files arrive.

    Booking and valet rows are conformed and appended.  Gate Entries and
    payments, the only events that pairs depend on, are stored by plate bucket
    and batch; every batch re-pairs its plates only from the previous
    Entry-or-payment before their earliest new event, so a late event replaces
    the pairs it changes and none is ever dropped for being late.
    """
    globs = globs or {}
    key = "|".join(f"{k}={v}" for k, v in sorted(globs.items()))
    state = stream_state_path(spark, "parking_transaction", root, key)
    bookings = read_table_stream(spark, root, "car_bookings", globs.get("car_bookings"), max_files)
    valet = read_table_stream(spark, root, "valet_tickets", globs.get("valet_tickets"), max_files)
    events = read_table_stream(spark, root, "gate_movements", globs.get("gate_movements"), max_files)
    _append_stream(feeds.conform_bookings(bookings), state, "bookings")
    _append_stream(feeds.conform_valet(valet), state, "valet")
    handler = SuffixRecompute(
        state=f"{state}/gate",
        schema=_schema(SCHEMAS["gate_movements"]),
        key="PlateNo",
        time="Time",
        is_anchor=F.col("MovementTypeDesig").isin(C.ENTRY, C.TRANSACTION),
        recompute=gate.pair_entry_payment,
        result_key="license_plate_number",
        result_time="entry_date",
        partitions=partitions,
    )
    _run(gate.entry_and_payment(events).writeStream.foreachBatch(handler), f"{state}/checkpoint_gate")
    out_schema = feeds.conform_bookings(spark.createDataFrame([], SCHEMAS["car_bookings"])).schema
    parts = [
        read_or_empty(spark, f"{state}/bookings", out_schema),
        read_or_empty(spark, f"{state}/valet", out_schema),
        handler.read(spark, out_schema),
    ]
    return feeds.union_feeds(*parts).select(*gate.TRANSACTION_COLUMNS)


def stream_stays(
    spark: SparkSession, root: str, glob: str | None = None, max_files: int | None = None, partitions: int = 64
) -> DataFrame:
    """Keep matched gate stays current as events arrive, late events included.

    Events are stored by plate bucket and day, and every batch re-matches its
    buckets only from the previous Entry before its earliest new event of each
    plate.
    """
    state = stream_state_path(spark, "stays", root, glob or "")
    events = read_table_stream(spark, root, "gate_movements", glob, max_files)
    handler = SuffixRecompute(
        state=f"{state}/gate",
        schema=_schema(SCHEMAS["gate_movements"]),
        key="PlateNo",
        time="Time",
        is_anchor=F.col("MovementTypeDesig") == C.ENTRY,
        recompute=gate.match_stays,
        result_key="license_plate_number",
        result_time="entry_time",
        partitions=partitions,
    )
    _run(events.writeStream.foreachBatch(handler), f"{state}/checkpoint")
    empty = spark.createDataFrame([], SCHEMAS["gate_movements"])
    return handler.read(spark, gate.match_stays(empty).schema)


def stream_snapshot_kpis(
    spark: SparkSession, root: str, glob: str | None = None, max_files: int | None = None, buckets: int = 4
) -> DataFrame:
    """Keep the monthly lot KPIs current as fact files arrive; distinct counts stay exact.

    Each batch is summed to one row per month and plate or customer, and only
    these are stored, dealt into ``buckets`` by key.  Then the totals of the
    months and buckets that the batch touched are merged anew; no transaction
    is read twice.  More buckets suit small, frequent batches over many keys.
    """
    state = stream_state_path(spark, "snapshot_kpis", root, glob or "")
    facts = read_table_stream(spark, root, "fact_parking", glob, max_files)
    dim_lot = read_table(spark, root, "dim_lot")
    groups = ["snapshot_month", "of", "bucket"]
    part = F.concat_ws("-", F.coalesce(F.date_format("snapshot_month", "yyyy-MM"), F.lit("none")), "of", "bucket")

    def partials(batch: DataFrame) -> DataFrame:
        found = reporting.kpi_partials(reporting.kpi_rows(batch, dim_lot))
        return found.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int"))

    row_schema = partials(spark.createDataFrame([], SCHEMAS["fact_parking"])).schema
    handler = PartitionedRecompute(
        rows_path=f"{state}/partials",
        result_path=f"{state}/totals",
        row_schema=row_schema,
        part_of_row=part,
        part_of_result=part,
        recompute=lambda stored: reporting.merged_totals(stored, *groups),
        prepare=partials,
    )
    _run(facts.writeStream.foreachBatch(handler), f"{state}/checkpoint")
    totals = reporting.merged_totals(spark.createDataFrame([], row_schema), *groups).schema
    return reporting.kpis_of_totals(read_result(spark, f"{state}/totals", totals, "string"))


class _BindReads:
    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        bound = bind_by_header(with_row_place(batch), READS_SCHEMA).withColumn(
            "_batch", F.lit(batch_id).cast("long")
        )
        bound.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(self.path)


def ingest_reads(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Load plate-read CSV files from ``folder`` as they arrive, each file once.

    Columns are bound by header name ignoring case; missing columns are NULL and
    extra ones ignored.  Each batch is written under its batch id, so a replayed
    batch replaces its own rows.
    """
    state = stream_state_path(spark, "plate_reads", folder)
    reader = line_reader(spark, stream=True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    raw = reader.load(folder).select("*", "_metadata")
    _run(raw.writeStream.foreachBatch(_BindReads(f"{state}/table")), f"{state}/checkpoint")
    schema = _schema(READS_SCHEMA + ", _batch BIGINT")
    return read_or_empty(spark, f"{state}/table", schema).drop("_batch")


def _snapshot_kpis_sql() -> str:
    from kerbside.plans.reports import MONTHLY_SNAPSHOT_SQL

    return f"SELECT {', '.join(reporting.WIDE_KPI_COLUMNS)} FROM ({MONTHLY_SNAPSHOT_SQL}) s"


STREAM_SNAPSHOT_KPIS_SQL = _snapshot_kpis_sql()
