"""Small built rows that regular tables don't have: wide files, odd spaces, unlisted states, tables of part files."""

import datetime as dt

from kerbside.functions.columns import strip_whitespace
from kerbside.operators import vehicles


def test_unicode_spaces_are_white_space(spark):
    df = spark.createDataFrame([("A\u00a0B \u2003C",)], "p STRING")
    assert df.select(strip_whitespace("p")).first()[0] == "ABC"


def test_plates_of_unlisted_states_stay(spark):
    rows = [("P1", "ZZ", 200, '{"data":{"intro":{"vin":"V"},"basic":{"make":"M","model":"X","year":"2020"}}}')]
    df = spark.createDataFrame(rows, "plate STRING, state STRING, status INT, body STRING")
    best = vehicles.first_usable_state(df, vehicles.state_priorities(spark)).collect()
    assert [tuple(r) for r in best] == [("P1", "", "", None)]
