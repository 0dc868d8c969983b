"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACT_COLUMNS = ["date", "trade_type", "hs2", "country_code", "country_name", "province", "value_cad"]

FACTS = _struct(
    ("date", S), ("trade_type", S), ("hs2", S), ("country_code", S),
    ("country_name", S), ("province", S), ("value_cad", L),
)

STAGED_BATCHES = _struct(
    ("file_name", S), ("row_index", L), ("date", S), ("trade_type", S), ("hs2", S),
    ("country_code", S), ("country_name", S), ("province", S), ("value_cad", S),
)

LEGACY_BATCHES = _struct(
    ("file_name", S), ("row_index", L), ("month", S), ("flow", S), ("partner", S),
    ("value_cad", S), ("row_type", S),
)

RELEASE_MEMBERS = _struct(
    ("archive", S), ("position", L), ("member", S), ("header", S), ("n_bytes", L),
)

DETAIL_LINES = _struct(
    ("archive", S), ("member", S), ("line_no", L), ("ym", S), ("hs_code", S),
    ("country", S), ("province", S), ("state", S), ("value", S),
)

CONTROL_LINES = _struct(
    ("archive", S), ("member", S), ("line_no", L), ("ym", S), ("hs2", S),
    ("country", S), ("province", S), ("value", S),
)

COUNTRY_LINES = _struct(("archive", S), ("line_no", L), ("line", S))
CHAPTER_NAMES = _struct(("hs2", S), ("commodity", S))
PROVINCE_NAMES = _struct(("code", S), ("name", S))
PRODUCT_NAMES = _struct(("code", S), ("name", S))

PUBLISHED_FORECASTS = _struct(
    ("run_id", L), ("generated_at", S), ("country_code", S), ("series", S), ("trained_through", S), ("month", S),
    ("forecast", L), ("lower80", L), ("upper80", L), ("lower95", L), ("upper95", L), ("naive", L),
)

# Releases as raw text: one row per line of a member, for each delivery of an archive.
RELEASE_TEXT = _struct(("archive", S), ("delivered_at", S), ("member", S), ("line_no", L), ("line", S))

TABLES: dict[str, T.StructType] = {
    "fact_store": FACTS,
    "staged_batches": STAGED_BATCHES,
    "legacy_batches": LEGACY_BATCHES,
    "release_members": RELEASE_MEMBERS,
    "detail_lines": DETAIL_LINES,
    "control_lines": CONTROL_LINES,
    "country_lines": COUNTRY_LINES,
    "chapter_names": CHAPTER_NAMES,
    "province_names": PROVINCE_NAMES,
    "product_names": PRODUCT_NAMES,
    "published_forecasts": PUBLISHED_FORECASTS,
    "later_store": FACTS,
    "release_text": RELEASE_TEXT,
}
