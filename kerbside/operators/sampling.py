"""Reproducible stratified samples of fact transactions.

Rows are ranked inside each stratum by the MD5 of a seeded row key, so a sample
depends only on the data, the seed and the quotas, never on partitioning or
file order.  The rank filter carries a literal bound (the largest quota), which
lets Spark keep only the top rows of each stratum in every task before the
shuffle, so a stratum of any size moves at most ``tasks x quota`` rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside import constants as C
from kerbside.functions.columns import date_from_key, date_key
from kerbside.operators.reporting import LOT, attach_lot
from kerbside.session import bounded_broadcast

SAMPLE_COLUMNS = (
    "transaction_id",
    "fk_parkingattributes",
    "fk_parkingcustomer",
    "fk_entrydate",
    "fk_exitdate",
    "plateno",
    "revenue",
    "errorcode",
    LOT,
    "datasourcename",
    "import_date",
)
SAMPLE_SCHEMA = (
    "transaction_id BIGINT, fk_parkingattributes BIGINT, fk_parkingcustomer BIGINT, fk_entrydate INT, "
    "fk_exitdate INT, plateno STRING, revenue DECIMAL(18,2), errorcode STRING, carparklocation STRING, "
    "datasourcename STRING, import_date DATE"
)


def month_floor(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + (d.month - 1) + n
    return dt.date(m // 12, m % 12 + 1, 1)


def entry_key_between(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows whose entry key falls in [start, end), compared on the raw key so the scan skips row groups.

    The key is also parsed, so a key that is no valid date never qualifies.
    """
    k = F.col("fk_entrydate")
    return fact.filter((k >= date_key(start)) & (k < date_key(end)) & date_from_key(k).isNotNull())


def sample_eligible(rows: DataFrame) -> DataFrame:
    """Positive revenue and a plate other than the text 'None' (NULL fails both);
    valet lots also need the booking data source."""
    valet_ok = ~F.col(LOT).isin(*C.VALET_LOTS) | (F.col("datasourcename") == C.BOOKING_DATASOURCE)
    return rows.filter((F.col("revenue") > 0) & (F.col("plateno") != "None") & valet_ok)


def seeded_rank_key(seed: int | str, *parts: Column) -> Column:
    """Lower-case hex MD5 of the seed and the parts joined by ':'."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts]))


def quota_sample(
    df: DataFrame,
    stratum: Column,
    quotas: dict[str, int],
    rank_key: Column | list[Column],
    within: list[Column] | None = None,
) -> DataFrame:
    """First ``quotas[s]`` rows of each stratum ``s`` by ``rank_key``; a short stratum keeps all.

    ``rank_key`` may be a list, later columns breaking ties of earlier ones.

    Rows of strata without a quota are dropped.  ``within`` adds partition
    columns, so one pass samples many periods at once.
    """
    quota = None
    for s, q in quotas.items():
        quota = F.when(stratum == s, F.lit(q)) if quota is None else quota.when(stratum == s, F.lit(q))
    staged = df.withColumn("_stratum", stratum).withColumn("_quota", quota).filter(F.col("_quota").isNotNull())
    order = rank_key if isinstance(rank_key, list) else [rank_key]
    w = Window.partitionBy(*(within or []), "_stratum").orderBy(*order)
    ranked = staged.withColumn("_rank", F.row_number().over(w))
    bound = max(quotas.values())
    return ranked.filter((F.col("_rank") <= bound) & (F.col("_rank") <= F.col("_quota"))).drop(
        "_stratum", "_quota", "_rank"
    )


def sample_history(
    fact: DataFrame,
    dim_lot: DataFrame,
    first_as_of: dt.date,
    last_as_of: dt.date,
    seed: int = 0,
    quotas: dict[str, int] | None = None,
) -> DataFrame:
    """The monthly samples of every run date from ``first_as_of`` to ``last_as_of``, in one pass.

    A run on date ``d`` samples the eligible transactions that entered in the
    month before ``d`` and stamps them with ``import_date = d``; run dates are
    firsts of months.  All months are ranked in one window partitioned by entry
    month and lot.
    """
    quotas = quotas or C.MONTHLY_QUOTAS
    start = add_months(month_floor(first_as_of), -1)
    end = month_floor(last_as_of)
    lots = bounded_broadcast(dim_lot.select("pk_parkingattributes", LOT, "datasourcename"))
    rows = sample_eligible(attach_lot(entry_key_between(fact, start, end), lots))
    month = F.trunc(date_from_key("fk_entrydate"), "month")
    sampled = quota_sample(rows, F.col(LOT), quotas, seeded_rank_key(seed, F.col("transaction_id")), within=[month])
    return sampled.withColumn("import_date", F.add_months(month, 1)).select(*SAMPLE_COLUMNS)


def monthly_sample(
    fact: DataFrame, dim_lot: DataFrame, as_of: dt.date, seed: int = 0, quotas: dict[str, int] | None = None
) -> DataFrame:
    """Last month's sample for a run on ``as_of``: rows entered in the month before, capped per lot.

    ``import_date`` is ``as_of`` itself.
    """
    quotas = quotas or C.MONTHLY_QUOTAS
    start, end = add_months(month_floor(as_of), -1), month_floor(as_of)
    lots = bounded_broadcast(dim_lot.select("pk_parkingattributes", LOT, "datasourcename"))
    rows = sample_eligible(attach_lot(entry_key_between(fact, start, end), lots))
    sampled = quota_sample(rows, F.col(LOT), quotas, seeded_rank_key(seed, F.col("transaction_id")))
    return sampled.withColumn("import_date", F.lit(as_of)).select(*SAMPLE_COLUMNS)


def valet_pooled(lot: Column) -> Column:
    """Stratum of the pooled sample: both valet lots form 'Valet'."""
    return F.when(lot.isin(*C.VALET_LOTS), F.lit("Valet")).otherwise(lot)


def pooled_month_sample(
    fact: DataFrame, dim_lot: DataFrame, as_of: dt.date, seed: int = 0, quotas: dict[str, int] | None = None
) -> DataFrame:
    """The monthly sample with both valet lots in one stratum (caps Valet 333, Plaza 1 333, Plaza 2 334)."""
    quotas = quotas or C.POOLED_QUOTAS
    start, end = add_months(month_floor(as_of), -1), month_floor(as_of)
    lots = bounded_broadcast(dim_lot.select("pk_parkingattributes", LOT, "datasourcename"))
    rows = sample_eligible(attach_lot(entry_key_between(fact, start, end), lots))
    sampled = quota_sample(rows, valet_pooled(F.col(LOT)), quotas, seeded_rank_key(seed, F.col("transaction_id")))
    return sampled.withColumn("import_date", F.lit(as_of)).select(*SAMPLE_COLUMNS)


def load_message(n: int, start: dt.date, end: dt.date) -> str:
    """Report line of one sample load."""
    return f"Inserted {n} rows for [{start.isoformat()},{end.isoformat()})"
