"""Which months the store holds and which release years a run must fetch."""

from __future__ import annotations

import datetime as dt

from tradelens.operators import coverage
from tradelens.schema import FACTS


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACTS)


def test_years_without_province(spark):
    rows = [
        ("2019-03", "Export", "01", "BR", "Brazil", None, 1),
        ("2019-04", "Export", "01", "BR", "Brazil", "  ", 1),
        ("2019-05", "Import", "01", "BR", "Brazil", "ON", 1),  # imports do not count
        ("2020-01", "Export", "01", "BR", "Brazil", "None", 1),
        ("2020-02", "Export", "01", "BR", "Brazil", "none", 1),  # only exact 'None' is unset
        ("2021-01", "Export", "01", "BR", "Brazil", "ON", 1),
        ("2022-01", "Import", "01", "BR", "Brazil", None, 1),  # no exports at all
    ]
    out = sorted(r.year for r in coverage.years_without_province(_facts(spark, rows)).collect())
    assert out == [2019]


def test_years_to_refresh(spark):
    rows = [(f"{y}-{m:02d}", "Import", "01", "BR", "Brazil", "ON", 1) for y in (2019, 2020, 2021) for m in range(1, 13)
            if not (y == 2020 and m == 4)]
    rows.append(("2021-06", "Export", "01", "BR", "Brazil", None, 1))  # 2021 exports lack provinces
    out = {r.year: (r.missing_months, r.no_province, r.current) for r in
           coverage.years_to_refresh(_facts(spark, rows), 2019, dt.date(2022, 3, 1)).collect()}
    assert out == {2020: (1, False, False), 2021: (0, True, False), 2022: (12, False, True)}
    everything = coverage.years_to_refresh(_facts(spark, rows), 2019, dt.date(2022, 3, 1), reprocess_all=True)
    assert sorted(r.year for r in everything.collect()) == [2019, 2020, 2021, 2022]


def test_months_present_on_empty_store(spark):
    assert coverage.months_present(_facts(spark, [])).count() == 0


def test_store_without_province_column(spark, scratch):
    import os

    from tradelens.plans import jobs

    facts = spark.createDataFrame([("2019-03", "Export", "01", "BR", "Brazil", 1)],
                                  "date string, trade_type string, hs2 string, country_code string, "
                                  "country_name string, value_cad bigint")
    facts.write.parquet(os.path.join(scratch, "fact_store.parquet"))
    assert jobs.years_without_province(spark, scratch).count() == 0
    assert {r.year for r in jobs.years_to_refresh(spark, scratch).collect()} >= {2026}
