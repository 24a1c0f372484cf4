"""Scalar rules on their stated examples."""

import datetime as dt


from kerbside.functions import columns as c


def one(spark, expr, *values, schema):
    return [r[0] for r in spark.createDataFrame([tuple(v) if isinstance(v, tuple) else (v,) for v in values], schema).select(expr).collect()]


def test_minutes_count_boundaries_crossed(spark):
    t = dt.datetime
    rows = [(t(2024, 1, 1, 10, 0, 59), t(2024, 1, 1, 10, 1, 0)), (t(2024, 1, 1, 10, 0, 0), t(2024, 1, 1, 10, 0, 59)),
            (t(2024, 1, 1, 23, 59, 0), t(2024, 1, 2, 0, 1, 0)), (None, t(2024, 1, 1))]
    got = one(spark, c.minutes_crossed("a", "b"), *rows, schema="a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    assert got == [1, 0, 2, None]


def test_dollars_keep_only_digits(spark):
    got = one(spark, c.digits_to_long("v"), "$21,500", "-$5", "N/A", None, schema="v STRING")
    assert got == [21500, 5, None, None]


def test_value_bands_edges(spark):
    got = one(spark, c.value_band("v"), 19999, 20000, 39999, 40000, 69999, 70000, schema="v BIGINT")
    assert got == ["under_20k", "20k_40k", "20k_40k", "40k_70k", "40k_70k", "70k_plus"]


def test_valid_plates_drop_placeholders(spark):
    got = one(spark, c.is_valid_plate("p"), None, "", "#", "0ABC1", "ABC 1", "None", schema="p STRING")
    assert got == [False, False, False, False, True, True]


def test_year_coercion_and_file_names(spark):
    assert one(spark, c.coerce_year("y"), "2019", "2019.0", "", "n/a", schema="y STRING") == [2019, 2019, None, None]
    paths = ["/a b/IMG (1).JPG", "/x/y.tar.gz", "/x/noext"]
    assert one(spark, c.file_stem("p"), *paths, schema="p STRING") == ["IMG (1)", "y.tar", "noext"]
    assert one(spark, c.with_extension("p", ".jpg"), *paths, schema="p STRING") == ["/a b/IMG (1).jpg", "/x/y.tar.jpg", "/x/noext.jpg"]


def test_ocr_text_cleaning(spark):
    got = one(spark, c.clean_ocr_text("g"), (["ab 12"],), ([],), (None,), ([None, "X"],), schema="g ARRAY<STRING>")
    assert got == ["AB12", "", "", ""]
