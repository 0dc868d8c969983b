"""Residual split, staged facts and reconciliation on small made-up releases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradelens.operators import clean, reconcile
from tradelens.plans.ingest import IncompleteRelease, Release, ingest_release_job, read_staged

MEMBERS = "archive string, position bigint, member string, header string, n_bytes bigint"
LINES = ("archive string, member string, line_no bigint, ym string, hs_code string, country string, "
         "province string, state string, value string")
CONTROL = ("archive string, member string, line_no bigint, ym string, hs2 string, country string, "
           "province string, value string")


def _members(spark, year=2025, domestic=True, control=True):
    rows = [
        (f"trade_imp_{year}.zip", 1, f"TRDF014_{year}12N.csv", "YearMonth,HS10,Country,Province,State,Value", 1),
        (f"trade_imp_{year}.zip", 2, f"TRDF_6_CtyDesc.TXT", None, 1),
        (f"trade_totexp_{year}.zip", 1, f"TRDF017_{year}12N.csv", "YearMonth,HS8,Country,State,Value", 1),
    ]
    if control:
        rows += [(f"trade_imp_{year}.zip", 3, f"TRDF022_{year}12N.csv", "YearMonth,HS2,Value", 1),
                 (f"trade_totexp_{year}.zip", 2, f"TRDF021_{year}12N.csv", "YearMonth,HS2,Value", 1)]
    if domestic:
        rows += [(f"trade_domexp_{year}.zip", 1, f"TRDF020_{year}12N.csv", "YearMonth,HS2,Country,Province,Value", 1)]
    return spark.createDataFrame(rows, MEMBERS)


def _lookup(spark, year=2025):
    return spark.createDataFrame([
        (f"trade_imp_{year}.zip", 1, "BR 351 197001 999912 Brazil    Brésil"),
        (f"trade_imp_{year}.zip", 2, "NA 985 197001 999912 Torsal"),
    ], "archive string, line_no bigint, line string")


def _detail(spark, rows, year=2025):
    archive = {"imp": f"trade_imp_{year}.zip", "tot": f"trade_totexp_{year}.zip", "dom": f"trade_domexp_{year}.zip"}
    member = {"imp": f"TRDF014_{year}12N.csv", "tot": f"TRDF017_{year}12N.csv", "dom": f"TRDF020_{year}12N.csv"}
    out = [(archive[f], member[f], i + 2, ym, code, cc, prov, None, val)
           for i, (f, ym, code, cc, prov, val) in enumerate(rows)]
    return spark.createDataFrame(out, LINES)


def test_residual_cases(spark):
    # Totals of 100 with domestic 70, 100, 120 and none, in chapters 01..04.
    lines = _detail(spark, [
        ("tot", "202501", "1000000", "BR", None, "100"), ("dom", "202501", "1", "BR", "ON", "70"),
        ("tot", "202501", "2000000", "BR", None, "100"), ("dom", "202501", "2", "BR", "ON", "60"),
        ("dom", "202501", "2", "BR", "QC", "40"),
        ("tot", "202501", "3000000", None, None, "100"), ("dom", "202501", "3", None, "ON", "120"),
        ("tot", "202501", "4000000", "BR", None, "100"),
        ("dom", "202501", "5", "BR", "ON", "40"),  # domestic key without a total
    ])
    rel = Release(_members(spark), lines, spark.createDataFrame([], CONTROL), _lookup(spark))
    out = clean.allocate_residual(rel.rollup, rel.members)
    residual = {(r.hs2, r.country_code): r.value_cad for r in out.where("is_residual").collect()}
    assert residual == {("01", "BR"): 30, ("02", "BR"): 0, ("03", None): -20, ("04", "BR"): 100}
    domestic = {(r.hs2, r.province): r.value_cad for r in out.where(~F.col("is_residual")).collect()}
    assert domestic == {("01", "ON"): 70, ("02", "ON"): 60, ("02", "QC"): 40, ("03", "ON"): 120, ("05", "ON"): 40}


def test_staged_facts_sum_shared_keys_and_conserve_value(spark):
    lines = _detail(spark, [
        ("imp", "202501", "123", "BR", "ON", "10"), ("imp", "202501", "124", "BR", "ON", "5"),
        ("imp", "202501", "12345678901", "BR", "ON", "999"),  # too long: dropped
        ("imp", "202501", None, "BR", "ON", "999"),  # no code: dropped
        ("imp", "202501", "125", "NA", "nan", "7"),
        ("tot", "202501", "1000000", "BR", None, "100"),
        ("dom", "202501", "1", "BR", "<NA>", "30"),  # a domestic row without a province
        ("dom", "202501", "1", "BR", "ON", "50"),
    ])
    rel = Release(_members(spark), lines, spark.createDataFrame([], CONTROL), _lookup(spark))
    facts = {(r.trade_type, r.hs2, r.country_code, r.country_name, r.province): r.value_cad
             for r in clean.ingest_facts(rel.rollup, rel.members).collect()}
    assert facts == {
        ("Import", "00", "BR", "Brazil", "ON"): 15,
        ("Import", "00", "NA", "Torsal", None): 7,
        ("Export", "01", "BR", "Brazil", None): 50,  # residual 20 plus the domestic row without province, 30
        ("Export", "01", "BR", "Brazil", "ON"): 50,
    }
    rejected = {r.reason for r in clean.rejected_lines(rel.members, lines).collect()}
    assert rejected == {"too_long", "null_code"}


def test_year_without_domestic_feed_keeps_totals(spark):
    lines = _detail(spark, [("tot", "202401", "1000000", "XX", None, "100")], year=2024)
    rel = Release(_members(spark, 2024, domestic=False), lines, spark.createDataFrame([], CONTROL),
                  _lookup(spark, 2024))
    rows = clean.ingest_facts(rel.rollup, rel.members).collect()
    assert [(r.trade_type, r.country_name, r.province, r.value_cad) for r in rows] == [
        ("Export", "Other (XX)", None, 100)]


def test_reconciliation_cases(spark):
    lines = _detail(spark, [
        ("imp", "202501", "1", "BR", "ON", "90"),
        ("imp", "202502", "1", "BR", "ON", "5"),
    ])
    control = spark.createDataFrame([
        ("trade_imp_2025.zip", "TRDF022_202512N.csv", 2, "202501", "1", None, None, "100"),
        ("trade_imp_2025.zip", "TRDF022_202512N.csv", 3, "202503", "1", None, None, "50"),
        ("trade_imp_2025.zip", "TRDF022_202512N.csv", 4, "202503", "1", None, None, "junk"),
    ], CONTROL)
    rel = Release(_members(spark), lines, control, _lookup(spark))
    got = {(r.trade_type, r.date): (r.detail_total, r.ref_total, r.gap_cad, r.gap_pct)
           for r in rel.reconciliation.collect()}
    assert got == {
        ("Import", "2025-01"): (90, 100, 10, 10.0),
        ("Import", "2025-02"): (5, 0, -5, -500.0),
        ("Import", "2025-03"): (0, 50, 50, 100.0),
    }
    summary = {r.trade_type: (r.detail_total, r.ref_total, r.gap_cad) for r in
               reconcile.reconcile_summary(rel.reconciliation).collect()}
    assert summary == {"Import": (95, 150, 55)}


def test_reconciliation_without_control_member(spark):
    lines = _detail(spark, [("imp", "202501", "1", "BR", "ON", "90")])
    rel = Release(_members(spark, control=False), lines, spark.createDataFrame([], CONTROL), _lookup(spark))
    rows = rel.reconciliation.collect()
    assert [(r.detail_total, r.ref_total, r.gap_cad, r.gap_pct) for r in rows] == [(90, None, None, None)]


def test_ingest_law_on_tables(spark, small_dir):
    """Per release year and flow the staged value equals the kept lines'
    value: imports, and total exports plus domestic-only keys."""
    from tradelens.plans.jobs import _release
    from tradelens.sources.tables import Tables

    rel = _release(Tables(spark, small_dir))
    staged = rel.facts.groupBy("release_year", "trade_type").agg(F.sum("value_cad").alias("v"))
    lines = rel.clean.where(F.col("feed") != "domestic_exports").groupBy("release_year", "feed").agg(
        F.sum("value_cad").alias("v"))
    split = clean.allocate_residual(rel.rollup, rel.members)
    residual_keys = split.where("is_residual").select("release_year", "date", "hs2", "country_code",
                                                      "country_name").distinct()
    keys = ["release_year", "date", "hs2", "country_code", "country_name"]
    d = split.where(~F.col("is_residual")).alias("d")
    k = residual_keys.alias("k")
    same_key = [F.col(f"d.{c}").eqNullSafe(F.col(f"k.{c}")) for c in keys]
    cond = same_key[0]
    for extra in same_key[1:]:
        cond = cond & extra
    dom_only = d.join(k, cond, "left_anti").groupBy("release_year").agg(F.sum("value_cad").alias("extra"))
    expect = {}
    for r in lines.collect():
        key = (r.release_year, "Import" if r.feed == "imports" else "Export")
        expect[key] = expect.get(key, 0) + r.v
    for r in dom_only.collect():
        expect[(r.release_year, "Export")] = expect.get((r.release_year, "Export"), 0) + r.extra
    assert {(r.release_year, r.trade_type): r.v for r in staged.collect()} == expect


def test_chapter_reconciliation_adds_up_to_months(spark, small_dir):
    from tradelens.plans.jobs import _release
    from tradelens.sources.tables import Tables

    t = Tables(spark, small_dir)
    rel = _release(t)
    by_chapter = reconcile.reconcile_chapters(clean.kept_line_values(t.release_members, t.detail_lines),
                                              t.release_members, t.control_lines)
    sums = {(r.release_year, r.trade_type, r.date): (r.d, r.c) for r in by_chapter.groupBy(
        "release_year", "trade_type", "date").agg(F.sum("detail_total").alias("d"), F.sum("ref_total").alias("c")).collect()}
    months = {(r.release_year, r.trade_type, r.date): (r.detail_total, r.ref_total)
              for r in rel.reconciliation.where(F.col("ref_total").isNotNull()).collect()}
    assert sums == months and len(months) > 0


def test_archive_without_detail_member_is_reported(spark, small_dir, scratch):
    from tradelens.plans.ingest import IncompleteRelease, Release, ingest_release_job, read_staged
    from tradelens.sources.tables import Tables

    t = Tables(spark, small_dir)
    members = t.release_members.where("not (archive = 'trade_imp_2025.zip' and member like 'TRDF014_%')")
    with pytest.raises(IncompleteRelease, match="trade_imp_2025.zip"):
        ingest_release_job(Release(members, t.detail_lines, t.control_lines, t.country_lines), f"{scratch}/out")
    batches = {tuple(r) for r in read_staged(spark, f"{scratch}/out/staged").select("release_year", "trade_type").distinct().collect()}
    assert (2025, "Import") not in batches and {(2025, "Export"), (2024, "Import")} <= batches


def _staged(spark, members, lines, out):
    release = Release(members, lines, spark.createDataFrame([], CONTROL), _lookup(spark))
    return {(r.trade_type, r.province): r.value_cad for r in read_staged(spark, ingest_release_job(release, out)["staged"]).collect()}


def test_exports_without_domestic_detail_are_staged_as_totals(spark, scratch):
    """Then a healthy rerun into the same folder replaces them and clears the errors."""
    lines = _detail(spark, [("imp", "202501", "123", "BR", "ON", "10"), ("tot", "202501", "1000000", "BR", None, "100"), ("dom", "202501", "1", "BR", "QC", "70")])
    members = _members(spark)
    renamed = F.when(F.col("member").startswith("TRDF020_"), "TRDF0207_other.csv").otherwise(F.col("member"))
    errors = lambda: [r.archive for r in spark.read.parquet(f"{scratch}/errors").collect()]
    assert _staged(spark, members.withColumn("member", renamed), lines, scratch) == {("Import", "ON"): 10, ("Export", None): 100}
    assert errors() == ["trade_domexp_2025.zip"]
    assert _staged(spark, members, lines, scratch) == {("Import", "ON"): 10, ("Export", "QC"): 70, ("Export", None): 30}
    assert errors() == []


def test_missing_imports_fail_after_the_rest_is_staged(spark, scratch):
    lines = _detail(spark, [("tot", "202501", "1000000", "BR", None, "100")])
    members = _members(spark, domestic=False).where("member not like 'TRDF014_%'")
    for _ in range(2):  # a rerun meets the same folder
        with pytest.raises(IncompleteRelease, match="trade_imp_2025.zip"):
            _staged(spark, members, lines, scratch)
    assert [r.value_cad for r in read_staged(spark, f"{scratch}/staged").collect()] == [100]
