"""Releases as raw text: fields by header, last deliveries, revised months."""

from __future__ import annotations

import csv
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tradelens.operators import clean
from tradelens.plans import deliveries
from tradelens.plans.ingest import ingest_release_job, read_staged
from tradelens.schema import RELEASE_TEXT
from tradelens.sources.release_text import read_release_text
from tradelens.sources.tables import Tables

CODES = {"trade_imp": "TRDF014_", "trade_totexp": "TRDF017_", "trade_domexp": "TRDF020_"}


def meaning(name):
    n = name.lower()
    rules = [("ym", "year" in n or "mois" in n), ("hs_code", n.startswith("hs")), ("country", "country" in n or "pays" in n), ("province", "province" in n),
             ("state", "state" in n or "tat" in n), ("value", "value" in n or "valeur" in n)]
    return next((target for target, fits in rules if fits), None)


def expected_fields(rows):
    """The detail lines by Python's own CSV reader."""
    members = defaultdict(lambda: defaultdict(dict))
    for r in rows:
        members[r.archive, r.delivered_at][r.member][r.line_no] = r.line
    out = []
    for (archive, at), of in members.items():
        names = sorted(m for m in of if m.endswith(".csv") and CODES[archive.rsplit("_", 1)[0]] in m)
        if not names:
            continue
        lines = dict(sorted(of[names[0]].items()))
        header = next(csv.reader([lines.pop(min(lines)).removeprefix("﻿")]))
        for no, line in lines.items():
            if line.strip():
                fields = next(csv.reader([line]))
                row = {}
                for name, field in zip(header, fields):
                    row.setdefault(meaning(name), field or None)
                out.append((archive, at, names[0], no, *(row.get(c) for c in ("ym", "hs_code", "country", "province", "state", "value"))))
    return Counter(out)


def test_fields_follow_each_members_header(spark, small_dir):
    text = Tables(spark, small_dir).release_text
    assert Counter(map(tuple, read_release_text(text).collect())) == expected_fields(text.collect())


IMPORTS, LOOKUP = "TRDF014_202302N.csv", "TRDF_6_CtyDesc.TXT"


def delivered(spark, *rows):
    """Text lines from (archive, delivered_at, member, lines)."""
    return spark.createDataFrame([(a, at, m, i, line) for a, at, m, lines in rows for i, line in enumerate(lines, 1)], RELEASE_TEXT)


def test_quotes_blanks_and_missing_fields(spark):
    text = delivered(spark, ("trade_imp_2023.zip", "2023-03-01T00:00:00Z", IMPORTS, [
        '﻿Note,"Valeur",Pays,"HS, code",AnnéeMois,Value', '"a, ""b""",5,NA,"0,1",202301,9', ",,", "  ", '"",7,"",12,202301,']))
    got = {r.line_no: (r.ym, r.hs_code, r.country, r.province, r.value) for r in read_release_text(text).collect()}
    assert got == {2: ("202301", "0,1", "NA", None, "5"), 3: (None, None, None, None, None), 5: ("202301", "12", None, None, "7")}


@pytest.fixture(scope="module")
def versions(spark):
    """Three deliveries of imports: the second has new columns and order but
    the same content, the third swaps two values and adds a month."""
    first = ["YearMonth,HS10,Country,Province,Value", "202301,01,BR,ON,10", "202301,02,BR,ON,20", "202302,03,BR,ON,5", "202302,03,BR,ON,5"]
    same = ['"Value","Country","YearMonth","HS10","Province"', '5,"BR",202302,3,"ON"', '"20",BR,202301,2,ON', '5,BR,202302,3,ON', '10,BR,202301,1,ON']
    third = ["YearMonth,HS10,Country,Province,Value", "202301,01,BR,ON,20", "202301,02,BR,ON,10", "202302,03,BR,ON,5", "202302,03,BR,ON,5", "202303,1,BR,,7"]
    names = ["AA 1 199001 202301 Old Land   Vieux", "BR 2 199001 202301 Brazil   Brésil", "BR 2 202302 999912 Torsal   Torsal"]
    archive = "trade_imp_2023.zip"
    return [(archive, "2023-03-01T00:00:00Z", IMPORTS, first), (archive, "2023-04-01T00:00:00Z", IMPORTS, same), (archive, "2023-04-02T00:00:00Z", LOOKUP, names),
            (archive, "2023-05-01T00:00:00Z", IMPORTS, third), (archive, "2023-05-01T00:00:00Z", LOOKUP, names)]


REVISED = [("2023-05-01T00:00:00Z", "2023-01", 2, 2, 30, 30), ("2023-05-01T00:00:00Z", "2023-03", 0, 1, 0, 7)]


@pytest.mark.parametrize("runs", [[5], [1, 5], [2, 3, 5, 5]])
def test_revised_months_however_deliveries_are_grouped(spark, versions, scratch, runs):
    found = []
    for n in runs:
        revised = deliveries.revised_months(spark, delivered(spark, *versions[:n]), f"{scratch}/state")
        found += [tuple(r)[1:] for r in revised.collect()]
    assert sorted(found) == REVISED
    assert deliveries.years_to_load_again(revised).count() == (1 if len(runs) < 4 else 0)


def test_partners_have_the_name_of_the_month(spark, versions, scratch):
    release = deliveries.latest_release(delivered(spark, *versions))
    staged = read_staged(spark, ingest_release_job(release, scratch)["staged"])
    assert {(r.date, r.hs2, r.country_name, r.value_cad) for r in staged.collect()} == {
        ("2023-01", "00", "Brazil", 30), ("2023-02", "00", "Torsal", 10), ("2023-03", "00", "Torsal", 7)}


def test_loading_conserves_value_and_ignores_repeated_deliveries(spark, small_dir, scratch):
    text = Tables(spark, small_dir).release_text
    last = text.agg(F.max("delivered_at")).first()[0]
    again = text.where(F.col("delivered_at") == last).withColumn("delivered_at", F.lit("2099-01-01T00:00:00Z"))
    both = [deliveries.latest_release(t) for t in (text, text.union(again))]
    first, second = (Counter(map(tuple, r.facts.collect())) for r in both)
    assert first == second and first
    lines = clean.typed_lines(both[0].members, both[0].detail_lines).where("feed = 'imports'").agg(F.sum("value_cad")).first()[0]
    assert sum(v for (_, _, flow, *_, v), n in first.items() for _ in range(n) if flow == "Import") == lines
    assert len({(y, d, f, h, c, p) for y, d, f, h, c, _, p, _ in first}) == len(first)
