"""Vehicle lookups: the value table, the plate-to-VIN cascade over stored
responses, market value extraction and classification into ledger rows.

The cascade asks states in priority order and stops at the first usable
answer.  Over stored responses that is a per-plate minimum over (priority,
state, VIN) of the usable answers, the priority coming from a broadcast table
of five rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import constants as C
from kerbside.functions.columns import path_segment, strip_whitespace, upper_trim
from kerbside.functions.responses import decode_fields, is_usable_decode, market_fields

VALUE_COLUMNS = (
    "license_plate_number",
    "state",
    "trim_level",
    "vin",
    "year",
    "make",
    "model",
    "clean_market_value",
    "import_date",
)
LEDGER_COLUMNS = ("plate", "state", "vin", "year", "make", "model", "trim", "clean_market_value", "error", "import_date")


def vehicle_values(ledger: DataFrame) -> DataFrame:
    """Priced lookups with trimmed, upper-cased text, distinct after normalizing."""
    return (
        ledger.filter(F.col("clean_market_value").isNotNull())
        .select(
            upper_trim("plate").alias("license_plate_number"),
            upper_trim("state").alias("state"),
            upper_trim("trim").alias("trim_level"),
            upper_trim("vin").alias("vin"),
            F.col("year"),
            upper_trim("make").alias("make"),
            upper_trim("model").alias("model"),
            F.col("clean_market_value"),
            F.col("import_date"),
        )
        .distinct()
    )


def state_priorities(spark: SparkSession, states: tuple[str, ...] = C.STATE_PRIORITY) -> DataFrame:
    """The cascade's states with priority 1 (first asked) to n; a tiny broadcast table."""
    return F.broadcast(spark.createDataFrame([(s, i + 1) for i, s in enumerate(states)], "state STRING, priority INT"))


def decode_extract(responses: DataFrame) -> DataFrame:
    """Each stored decode response with its VIN, make, model and year text and a completeness flag."""
    f = decode_fields("body")
    return responses.withColumn("_f", f).select(
        "plate",
        "state",
        "status",
        F.col("_f")["vin"].alias("vin"),
        F.col("_f")["make"].alias("make"),
        F.col("_f")["model"].alias("model"),
        F.col("_f")["year_text"].alias("year_text"),
        is_usable_decode("status", F.col("_f")).alias("complete"),
    )


def first_usable_state(responses: DataFrame, states: DataFrame) -> DataFrame:
    """Per plate (white space removed): the highest-priority state with a usable answer, or '' and ''.

    If a state has several usable answers, the smallest VIN counts, a missing one last.

    Columns: plate, state, vin, priority (NULL when no state answered).
    """
    parsed = responses.select(strip_whitespace("plate").alias("plate"), "state", "status", decode_fields("body").alias("_f"))
    ranked = parsed.join(states, on="state", how="left")  # other states never win, but their plates stay
    vin = F.col("_f")["vin"]
    usable = F.when(F.col("priority").isNotNull() & is_usable_decode("status", F.col("_f")), F.struct("priority", "state", vin.isNull().alias("no_vin"), vin.alias("vin")))
    best = ranked.groupBy("plate").agg(F.min(usable).alias("best"))
    return best.select(
        "plate",
        F.coalesce(F.col("best")["state"], F.lit("")).alias("state"),
        F.when(F.col("best").isNull(), "").otherwise(F.col("best")["vin"]).alias("vin"),
        F.col("best")["priority"].alias("priority"),
    )


def best_market_response(market: DataFrame) -> DataFrame:
    """One stored market response per VIN, parsed into ``_m`` (see :func:`market_fields`).

    When a VIN has differing stored responses, the most useful one wins: one
    with a clean value, then an HTTP 200, then the smallest body text, a missing
    body last.
    """
    m = market.select("vin", "status", "transport_error", "body").distinct().withColumn("_m", market_fields("body"))
    rank = F.struct(
        F.col("_m.clean_market_value").isNull().alias("unpriced"),
        ~F.coalesce(F.col("status") == 200, F.lit(False)).alias("not_ok"),
        F.col("body").isNull().alias("no_body"),
        F.col("body"),
        F.col("transport_error"),
    )
    best = m.groupBy("vin").agg(F.min_by(F.struct("status", "transport_error", "_m"), rank).alias("r"))
    return best.select("vin", "r.status", "r.transport_error", "r._m")


def market_value_extract(market: DataFrame) -> DataFrame:
    """One row per VIN with the clean dealer retail value and the vehicle fields of its response."""
    return best_market_response(market).select(
        "vin",
        F.col("_m.year").alias("year"),
        F.col("_m.make").alias("make"),
        F.col("_m.model").alias("model"),
        F.col("_m.trim").alias("trim"),
        F.col("_m.clean_market_value").alias("clean_market_value"),
    )


def classify_attempts(decoded: DataFrame, market: DataFrame, as_of: dt.date) -> DataFrame:
    """Ledger rows from each plate's cascade result and the market response of its VIN.

    Outcomes: no state matched (state, vin and error ''); market request failed
    (``market API: <message>``); no clean price (``average dealer retail not
    found``); price without digits (`` unknown Error: ...``); priced (error '').
    Vehicle fields are kept only on priced rows.
    """
    j = decoded.join(best_market_response(market).hint("merge"), on="vin", how="left")
    matched = F.col("state") != ""
    failed = F.col("status").isNull() | F.col("transport_error").isNotNull()
    has_price = F.coalesce(F.col("_m.has_clean_price"), F.lit(False))
    digits = F.regexp_replace(F.col("_m.retail_text"), r"\D", "")
    priced = matched & ~failed & has_price & F.col("_m.clean_market_value").isNotNull()
    error = (
        F.when(~matched, F.lit(""))
        .when(failed, F.concat(F.lit(C.MARKET_API_PREFIX), F.coalesce(F.col("transport_error"), F.lit(""))))
        .when(~has_price, F.lit(C.NO_CLEAN_PRICE))
        .when(
            F.col("_m.clean_market_value").isNull(),
            F.concat(
                F.lit(C.UNKNOWN_ERROR_PREFIX),
                F.lit("invalid literal for int() with base 10: '"),
                F.coalesce(digits, F.lit("")),
                F.lit("'"),
            ),
        )
        .otherwise(F.lit(""))
    )
    return j.select(
        "plate",
        "state",
        "vin",
        F.when(priced, F.col("_m.year")).alias("year"),
        F.when(priced, F.col("_m.make")).alias("make"),
        F.when(priced, F.col("_m.model")).alias("model"),
        F.when(priced, F.col("_m.trim")).alias("trim"),
        F.when(priced, F.col("_m.clean_market_value")).alias("clean_market_value"),
        error.alias("error"),
        F.lit(as_of).alias("import_date"),
    )


def lookup_requests(plates: DataFrame, states: tuple[str, ...] = C.STATE_PRIORITY) -> DataFrame:
    """Every request key the cascade may send: one per plate and state, in priority order."""
    listed = F.posexplode(F.array(*[F.lit(s) for s in states])).alias("_pos", "state")
    return plates.select("plate", listed).select(
        "plate",
        "state",
        (F.col("_pos") + 1).cast("int").alias("priority"),
        F.concat(F.lit("/"), path_segment("plate"), F.lit("/"), F.col("state")).alias("request_path"),
    )


def outcome(ledger: DataFrame) -> DataFrame:
    """Ledger rows with their outcome: priced, no_state, market_api, no_clean_price or other."""
    e = F.col("error")
    o = (
        F.when((e == "") & F.col("clean_market_value").isNotNull(), F.lit("priced"))
        .when((e == "") & (F.col("state") == ""), F.lit("no_state"))
        .when(e.startswith(C.MARKET_API_PREFIX.rstrip()), F.lit("market_api"))
        .when(e == C.NO_CLEAN_PRICE, F.lit("no_clean_price"))
        .otherwise(F.lit("other"))
    )
    return ledger.withColumn("outcome", o)
