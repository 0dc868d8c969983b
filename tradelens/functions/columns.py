"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMPORT = "Import"
EXPORT = "Export"
UNATTRIBUTED = "ZZ"
UNATTRIBUTED_NAME = "Unspecified (re-exports)"

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent, surrounding white space allowed.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def _scientific(text: Column) -> Column:
    """The integer part of a number with an exponent, from its digits: those
    before the decimal point once the exponent has moved it. Null if that is
    more than a whole number holds."""
    part = lambda i: F.regexp_extract(text, r"^([+-]?)0*(\d*)\.?(\d*)[eE]([+-]?)0*(\d*)$", i)
    size = F.when(F.length(part(5)) > 9, F.lit(1_000_000_000)).otherwise(F.coalesce(part(5).try_cast("int"), F.lit(0)))
    digits = F.concat(part(2), part(3))
    first = F.length(digits) - F.length(F.ltrim(digits, F.lit("0")))  # zeros before the first digit that counts
    before = F.length(part(2)) + F.when(part(4) == "-", -size).otherwise(size) - first
    # Forty digits are more than any whole number holds; the cast then gives null.
    kept = F.rpad(F.substring(digits, first + 1, before), F.least(before, F.lit(40)), "0")
    return F.when((before <= 0) | (first == F.length(digits)), F.lit(0).cast("bigint")).otherwise(F.concat(part(1), kept).try_cast("bigint"))


def whole_dollars(c: str | Column) -> Column:
    """Text to whole dollars: a decimal number truncates toward zero;
    blank, junk or null gives 0."""
    plain = col(c).try_cast("bigint")  # whole numbers, the common case
    text = strip(c)
    valid = text.rlike(DECIMAL_TEXT)
    # Without an exponent the integer part is the truncated value; this avoids
    # rounding at a fixed decimal scale.
    integer_part = F.regexp_extract(text, r"^([+-]?\d*)", 1).try_cast("bigint")
    value = F.when(text.rlike("[eE]"), _scientific(text)).otherwise(integer_part)
    return F.coalesce(plain, F.when(valid, value), F.lit(0).cast("bigint"))


def month_from_ym(c: str | Column) -> Column:
    """``202601`` (text, leading zeros possibly lost) to ``2026-01``."""
    padded = F.lpad(col(c), 6, "0")
    return F.concat(F.substring(padded, 1, 4), F.lit("-"), F.substring(padded, 5, 2))


def month_index(c: str | Column) -> Column:
    """``YYYY-MM`` to a running month number, ``year * 12 + month - 1``."""
    c = col(c)
    year = F.substring(c, 1, 4).try_cast("int")
    month = F.substring(c, 6, 2).try_cast("int")
    return year * 12 + month - 1


def month_label(idx: str | Column) -> Column:
    """Inverse of :func:`month_index`."""
    idx = col(idx)
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def release_year(archive: str | Column) -> Column:
    """The four-digit year in an archive name such as ``trade_imp_2025.zip``."""
    return F.regexp_extract(col(archive), r"(\d{4})", 1).try_cast("int")


def capitalized(c: str | Column) -> Column:
    """First character upper case, the rest lower case (``EXPORT`` → ``Export``)."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def province_code(c: str | Column) -> Column:
    """Reporting province code: trimmed; null, blank, ``none`` or ``nan`` in
    any case go to the unattributed bucket ``ZZ``."""
    t = strip(c)
    missing = t.isNull() | (t == "") | F.lower(t).isin("none", "nan")
    return F.when(missing, F.lit(UNATTRIBUTED)).otherwise(t)


def province_is_set(c: str | Column) -> Column:
    """Province present for coverage checks: not null, not blank, not ``None``."""
    c = col(c)
    return c.isNotNull() & (strip(c) != "") & (c != "None")


def commodity_label(hs2: str | Column, name: str | Column) -> Column:
    """Chapter name, else ``HS <chapter>``; rows without a chapter are ``Total``."""
    hs2 = col(hs2)
    return F.when(hs2.isNull(), F.lit("Total")).otherwise(
        F.coalesce(col(name), F.concat(F.lit("HS "), hs2))
    )


def flow_sums(value: str = "value_cad", flow: str = "trade_type") -> list[Column]:
    """``imports`` and ``exports`` as sums over the two flows (0 when absent);
    any other flow value is ignored."""
    v, t = F.col(value), F.col(flow)
    return [
        F.sum(F.when(t == IMPORT, v).otherwise(F.lit(0).cast("bigint"))).cast("bigint").alias("imports"),
        F.sum(F.when(t == EXPORT, v).otherwise(F.lit(0).cast("bigint"))).cast("bigint").alias("exports"),
    ]


def with_total(df, balance: bool = False):
    out = df.withColumn("total", F.col("imports") + F.col("exports"))
    if balance:
        out = out.withColumn("balance", F.col("exports") - F.col("imports"))
    return out
