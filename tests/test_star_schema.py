"""Facts keep every transaction, and dimensions gain each missing member once, also over several runs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbside.plans import transactions, warehouse
from tests.conftest import data_dir


def collapse(text):
    return "".join((text or "").split()).upper()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_and_rerun(spark, scale):
    root = data_dir(scale)
    facts = warehouse.star_schema_load(spark, root)
    first = facts.collect()
    rows = transactions.unified_transactions(spark, root).collect()
    kept = transactions.unified_transactions(spark, root).columns
    assert Counter(tuple(r[c] for c in kept) for r in first) == Counter(map(tuple, rows))
    assert len({r.transaction_id for r in first}) == len(first) and all(r.transaction_id is not None for r in first)

    tables = {t: spark.read.parquet(warehouse.star_path(spark, root, t)).collect() for t in ("dim_lot", "dim_plate")}
    lots, plates = {}, {}
    for r in tables["dim_lot"]:
        lots.setdefault(((r.carparklocation or "").strip().upper(), (r.datasourcename or "").strip().upper()), []).append(r[0])
    for r in tables["dim_plate"]:
        plates.setdefault(collapse(r.plateno), []).append(r[0])
    for r in first:
        lot = (r.parking_lot_location or "").strip().upper()
        assert r.fk_parkingattributes == (min(lots[lot, r.source_system_name]) if lot else -1)
        plate = collapse(r.license_plate_number)
        assert r.fk_parkingplatedata == (min(plates[plate]) if plate else -1)
        assert r.fk_entrydate == (r.entry_date and int(f"{r.entry_date:%Y%m%d}"))
        assert r.fk_exitdate == (r.exit_date and int(f"{r.exit_date:%Y%m%d}"))

    old = {t: spark.read.parquet(f"{root}/{t}.parquet").count() for t in tables}
    for t, table in tables.items():
        assert len({r[0] for r in table}) == len(table) > old[t]
    new = Counter(collapse(r.plateno) for r in tables["dim_plate"])
    known = Counter(collapse(r.plateno) for r in spark.read.parquet(f"{root}/dim_plate.parquet").collect())
    assert max((new - known).values()) == 1

    columns = [c for c in facts.columns if c != "transaction_id"]
    again = warehouse.star_schema_load(spark, root).select(*columns).collect()
    assert Counter(again) == Counter(tuple(r[c] for c in columns) for r in first)
    for t, table in tables.items():
        assert Counter(spark.read.parquet(warehouse.star_path(spark, root, t)).collect()) == Counter(table)
