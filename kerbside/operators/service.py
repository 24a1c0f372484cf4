"""Calls to the remote vehicle services, distributed over the cluster.

The caller supplies the transport: ``client_factory()`` is called once per
task and returns a function of a request path giving ``(status, body)``; it
raises on a transport failure.  These jobs add the distribution, bounded
retries, a per-task share of the rate limit and error isolation, and return
every response so it can be stored and parsed natively afterwards.  Calls are
at-least-once: evaluating a result twice pays twice.  :func:`stored_answers`
stores the responses portion by portion and reads them back; keep speculation off.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import constants as C
from kerbside.sources.sinks import read_or_empty

Client = Callable[[str], tuple[int, str]]
DECODE_RESPONSE_SCHEMA = "plate STRING, state STRING, status INT, body STRING, transport_error STRING"
MARKET_RESPONSE_SCHEMA = "vin STRING, body STRING, transport_error STRING, status INT"
RETRY_STATUSES = (429, 500, 502, 503, 504)
RETRY_SECONDS = 1.0  # least wait before the first retry; it doubles from there


def usable_decode(status: int | None, body: str | None) -> bool:
    """The per-request form of the native usability test: HTTP 200 and the four keys present."""
    if status != 200 or body is None:
        return False
    try:
        data = json.loads(body).get("data") or {}
        intro, basic = data.get("intro"), data.get("basic")
    except (ValueError, AttributeError):
        return False
    if not isinstance(intro, dict) or not isinstance(basic, dict):
        return False
    return "vin" in intro and all(k in basic for k in ("make", "model", "year"))


def _call(client: Client, path: str, retries: int, pause: float) -> tuple[int | None, str | None, str | None]:
    """One request with bounded retries of rate limits, server errors and transport failures."""
    status, body, error = None, None, None
    for attempt in range(retries + 1):
        if pause:
            time.sleep(pause)
        try:
            status, body = client(path)
            error = None
        except Exception as exc:
            status, body, error = None, None, str(exc)
        if status is not None and status not in RETRY_STATUSES:
            break
        if attempt < retries:
            time.sleep(min(2.0**attempt * max(pause, RETRY_SECONDS), 30.0))
    return status, body, error


def fetch_decodes(
    plates: DataFrame,
    client_factory: Callable[[], Client],
    states: tuple[str, ...] = C.STATE_PRIORITY,
    tasks: int = 8,
    requests_per_second: float | None = None,
    retries: int = 2,
) -> DataFrame:
    """Ask the plate-to-VIN service state by state, stopping at the first usable answer.

    It also stops at a state that gave no answer after all retries: a later
    state must not win over one that was not reached.  Such a plate's last row
    shows the failure, and the plate can be asked again.
    ``plates`` has a ``plate`` column (white space already removed).  Yields one
    row per request sent.  ``requests_per_second`` is the service's limit,
    divided evenly among the ``tasks`` concurrent tasks.
    """
    pause = (tasks / requests_per_second) if requests_per_second else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            out = []
            for plate in batch["plate"]:
                for state in states:
                    status, body, error = _call(client, f"/{quote(plate, safe='')}/{state}", retries, pause)
                    out.append((plate, state, status, body, error))
                    if usable_decode(status, body) or status is None or status in RETRY_STATUSES:
                        break
            yield pd.DataFrame(out, columns=["plate", "state", "status", "body", "transport_error"]).astype(
                {"status": "Int32"}
            )

    return plates.select("plate").distinct().repartition(tasks).mapInPandas(run, DECODE_RESPONSE_SCHEMA)


def fetch_values(
    vins: DataFrame,
    client_factory: Callable[[], Client],
    tasks: int = 8,
    requests_per_second: float | None = None,
    retries: int = 2,
) -> DataFrame:
    """One VIN-to-value request per distinct VIN; yields the stored-response layout."""
    pause = (tasks / requests_per_second) if requests_per_second else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            out = []
            for vin in batch["vin"]:
                status, body, error = _call(client, f"/{quote(vin, safe='')}", retries, pause)
                out.append((vin, body, error, status))
            yield pd.DataFrame(out, columns=["vin", "body", "transport_error", "status"]).astype({"status": "Int32"})

    wanted = vins.filter(F.col("vin").isNotNull() & (F.col("vin") != "")).select("vin").distinct()
    return wanted.repartition(tasks).mapInPandas(run, MARKET_RESPONSE_SCHEMA)


def stored_answers(
    keys: DataFrame, key: str, fetch: Callable[[DataFrame], DataFrame], schema: str, path: str, portion: int = 2_000
) -> DataFrame:
    """Fetch answers for the keys that the table at ``path`` has none for, and return the whole table.

    ``fetch`` is :func:`fetch_decodes` or :func:`fetch_values` with its client,
    ``schema`` its result's.  About ``portion`` keys are asked and stored at a
    time, so a crash loses the answers of one portion at most.  Keys with a
    request that failed (no answer, rate limit or server error) are asked again
    by the next call; ``run`` tells the attempts apart.
    """
    spark, schema = keys.sparkSession, f"{schema}, run STRING"
    failed = F.col("status").isNull() | F.col("status").isin(*RETRY_STATUSES)
    attempts = read_or_empty(spark, path, schema).groupBy(key, "run").agg(F.max(failed).alias("failed"))
    done = attempts.filter(~F.col("failed")).select(key).distinct()
    asked = keys.select(key).filter(F.col(key) != "").distinct().join(done, on=key, how="left_anti")
    portions = math.ceil(asked.count() / portion)
    for i in range(portions):
        part = asked.filter(F.pmod(F.xxhash64(key), F.lit(portions)) == i)
        fetch(part).withColumn("run", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(path)
    return read_or_empty(spark, path, schema)
