"""Declared schemas of the input tables and their readers.

Every input is read with its declared schema, never inferred, so a file with a
drifted column type fails loudly instead of changing results.  Feed columns
keep their source spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "gate_movements": (
        "movement_id BIGINT, CarparkDesig STRING, PlateNo STRING, Amount DECIMAL(18,2), "
        "MovementTypeDesig STRING, Time TIMESTAMP_NTZ"
    ),
    "car_bookings": (
        "bookingref STRING, bookingdate TIMESTAMP_NTZ, paymenttotal DECIMAL(18,2), "
        "startdate TIMESTAMP_NTZ, enddate TIMESTAMP_NTZ, carreg STRING, carpark_desc STRING"
    ),
    "valet_tickets": (
        "TicketNo STRING, Arrival TIMESTAMP_NTZ, Departure TIMESTAMP_NTZ, Amount DECIMAL(18,2), "
        "License STRING, ArrivalKiosk STRING"
    ),
    "fact_parking": (
        "transaction_id BIGINT, fk_parkingattributes BIGINT, fk_parkingcustomer BIGINT, "
        "fk_entrydate INT, fk_exitdate INT, plateno STRING, revenue DECIMAL(18,2), errorcode STRING"
    ),
    "dim_lot": "pk_parkingattributes BIGINT, carparklocation STRING, datasourcename STRING",
    "dim_customer": "pk_parkingcustomer BIGINT, customerltv DECIMAL(18,2)",
    "bridge_customer_plate": "fk_parkingcustomer BIGINT, fk_parkingplatedata BIGINT",
    "dim_plate": "pk_parkingplatedata BIGINT, plateno STRING, platestate STRING",
    "plate_lookups": (
        "plate STRING, state STRING, vin STRING, year BIGINT, make STRING, model STRING, "
        "trim STRING, clean_market_value BIGINT, error STRING, import_date DATE"
    ),
    "decode_responses": "plate STRING, state STRING, status INT, body STRING",
    "market_responses": "vin STRING, body STRING, transport_error STRING, status INT",
    "photo_detections": (
        "path STRING, height INT, width INT, status STRING, error STRING, "
        "boxes ARRAY<STRUCT<x1: DOUBLE, y1: DOUBLE, x2: DOUBLE, y2: DOUBLE, score: DOUBLE, "
        "class_id: INT, class_name: STRING, candidates: ARRAY<STRING>>>"
    ),
}

# The ledger the enrichment job appends to has the lookup table's layout.
LEDGER_SCHEMA = SCHEMAS["plate_lookups"]


def table_file(root: str, name: str) -> str:
    """Path of table ``name`` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_file(root, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; raises if nothing is there.  Works on every file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def read_table_stream(
    spark: SparkSession, folder: str, name: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream the files of table ``name`` that land in ``folder``.

    ``glob`` selects the table's files inside the folder.  Without it, the table
    is ``<name>.parquet``, one file or a folder of part files; it must exist.  Files are picked up once each, oldest first;
    ``max_files`` bounds the files per micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if glob is None and _is_folder(spark, table_file(folder, name)):
        folder = table_file(folder, name)
    else:
        reader = reader.option("pathGlobFilter", glob or f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
