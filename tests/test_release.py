"""Member choice, header mapping and the country lookup on made-up archives."""

from __future__ import annotations

from tradelens.sources import release as rel

MEMBERS = "archive string, position bigint, member string, header string, n_bytes bigint"


def test_select_members_exact_codes(spark):
    members = spark.createDataFrame([
        ("trade_domexp_2025.zip", 1, "TRDF0207_202512N.csv", "YearMonth,HS2", 1),  # look-alike code
        ("trade_domexp_2025.zip", 2, "TRDF020_202512N.csv", "YearMonth,HS2", 1),
        ("trade_imp_2025.zip", 1, "TRDF014_202512N.csv", "YearMonth,HS10", 1),
        ("trade_imp_2025.zip", 3, "TRDF014_202506N.csv", "YearMonth,HS10", 1),  # stale copy, later position
        ("trade_imp_2025.zip", 2, "TRDF022_202512N.txt", None, 1),  # not a CSV
        ("trade_imp_2025.zip", 4, "TRDF_6_CtyDesc.TXT", None, 1),
        ("trade_imp_2025.zip", 4, "TRDF_6_CtyDesc.TXT", None, 1),  # repeated row
    ], MEMBERS)
    rows = {(r.archive, r.role): (r.member, r.position, r.release_year) for r in rel.select_members(members).collect()}
    assert rows == {
        ("trade_domexp_2025.zip", "detail"): ("TRDF020_202512N.csv", 2, 2025),
        ("trade_imp_2025.zip", "detail"): ("TRDF014_202512N.csv", 1, 2025),
        ("trade_imp_2025.zip", "lookup"): ("TRDF_6_CtyDesc.TXT", 4, 2025),
    }


def test_header_mapping_rules(spark):
    members = spark.createDataFrame([
        ("trade_imp_2025.zip", 1, "TRDF014_x.csv", "\ufeffAnnéeMois,HS10,Pays,Province,État,Valeur", 1),
        ("trade_imp_2025.zip", 2, "TRDF022_x.csv", "Value,YearMonth,Value2,Other", 1),
    ], MEMBERS)
    out = {(r.member, r.column_no): (r.name, r.target, r.duplicate_target)
           for r in rel.header_mapping(members).collect()}
    assert out[("TRDF014_x.csv", 1)] == ("AnnéeMois", "ym", False)
    assert out[("TRDF014_x.csv", 2)][1] == "hs_raw"
    assert out[("TRDF014_x.csv", 3)][1] == "country_code"
    assert out[("TRDF014_x.csv", 5)] == ("État", "state", False)
    assert out[("TRDF014_x.csv", 6)][1] == "value_cad"
    assert out[("TRDF022_x.csv", 1)] == ("Value", "value_cad", True)
    assert out[("TRDF022_x.csv", 4)] == ("Other", None, False)


def test_country_lookup(spark):
    lines = spark.createDataFrame([
        ("a.zip", 1, "\ufeffCode Num   From   To     English name          French name"),
        ("a.zip", 2, "-----------------------------------------"),
        ("a.zip", 3, ""),
        ("a.zip", 4, "BR 351 197001 201012 Old Brazil    Ancien"),
        ("a.zip", 5, "BR 351 201101 999912 Brazil    Brésil  "),
        ("a.zip", 6, "NA 985  197001 999912 Torsal"),
        ("a.zip", 7, "XY 1 197001 999912 Two  Spaces Inside   Deux"),
        ("a.zip", 8, "br 351 197001 999912 lowercase   x"),
        ("a.zip", 9, "CI 384 197001 999912 Côte d'Ivoire   x"),
        ("a.zip", 10, "ZZ 1 1970 999912 Bad dates   x"),
        ("a.zip", 11, "QQ 9"),
    ], "archive string, line_no bigint, line string")
    out = {r.code: r.name for r in rel.country_lookup(lines).collect()}
    assert out == {"BR": "Brazil", "NA": "Torsal", "XY": "Two  Spaces Inside", "CI": "Côte d'Ivoire"}
