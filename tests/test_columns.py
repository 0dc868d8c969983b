"""Column expressions on hand-made values, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradelens.functions import columns as c


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_whole_dollars(spark):
    values = ["1.9", "-1.9", "120.0", "x", "", None, " 7 ", "1e3", "-.5", "+3.2", "n/a", "—", "12", "2.5E-1", "1,000"]
    expected = [1, -1, 120, 0, 0, 0, 7, 1000, 0, 3, 0, 0, 12, 0, 0]
    assert _one(spark, c.whole_dollars, values) == expected


def test_month_from_ym(spark):
    assert _one(spark, c.month_from_ym, ["202601", "19912", None]) == ["2026-01", "0199-12", None]


def test_month_index_round_trip(spark):
    df = spark.createDataFrame([("2019-01",), ("2026-12",)], "d string")
    out = df.select(c.month_label(c.month_index("d"))).collect()
    assert [r[0] for r in out] == ["2019-01", "2026-12"]


def test_exponents_of_any_size(spark):
    zeros = "0" * 50
    values = {"1e2147483647": 0, "5e-99999999999": 0, "1e99999999999": 0, "0e99999999999": 0, "-12e0000000000001": -120, "1.25e1": 12, "12e-1": 1,
              "9223372036854775807e0": 2**63 - 1, "9223372036854775808e0": 0, f"0.{zeros}1e52": 10, f"1{zeros}e-49": 10, ".5e1": 5, "5.e1": 50}
    assert _one(spark, c.whole_dollars, list(values)) == list(values.values())


@pytest.mark.parametrize("raw,code", [(" ON ", "ON"), ("", "ZZ"), ("None", "ZZ"), ("NaN", "ZZ"),
                                      (None, "ZZ"), ("on", "on"), ("\tQC", "QC")])
def test_province_code(spark, raw, code):
    assert _one(spark, c.province_code, [raw]) == [code]


def test_province_is_set(spark):
    assert _one(spark, c.province_is_set, ["ON", "", "  ", "None", "none", None]) == [True, False, False, False,
                                                                                      True, False]


def test_capitalized(spark):
    assert _one(spark, c.capitalized, ["EXPORT", "import", "iMPORT"]) == ["Export", "Import", "Import"]


def test_release_year(spark):
    assert _one(spark, c.release_year, ["trade_imp_2025.zip", "readme"]) == [2025, None]


def test_exponents_truncate_exactly(spark):
    cases = {"1.9999999999e0": 1, "-1.9999999999e0": -1, "1.5e3": 1500, "12345e-2": 123, "9e-1": 0, "0e99": 0, "1e99": 0, "1.2345678901234567e16": 12345678901234567}
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select("v", c.whole_dollars("v")).collect()
    assert {r[0]: r[1] for r in rows} == cases
