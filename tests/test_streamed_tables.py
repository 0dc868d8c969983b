"""Totals and overdue feeds that streams keep current, however their input is
split and across restarts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from tradelens.sources.release_text import read_release_text
from tradelens.sources.tables import Tables
from tradelens.streaming import arrivals


def summed(rows):
    """Totals of facts by hand."""
    out = defaultdict(lambda: [0, 0])
    for r in rows:
        code = (r.province or "").strip()
        for dimension, member in (("partner", r.country_name), ("chapter", r.hs2), ("province", code if code.lower() not in ("", "none", "nan") else "ZZ")):
            out[dimension, member, r.date][r.trade_type == "Export"] += r.value_cad
    return {key: tuple(v) for key, v in out.items()}


def overdue(lines, deliveries, hours):
    """Overdue feeds by hand, from the detail lines and the time of every delivery."""
    feeds = {"trade_imp": "imports", "trade_totexp": "total_exports", "trade_domexp": "domestic_exports"}
    came = defaultdict(dict)
    for r in lines:
        if r.ym:
            month, feed = f"{r.ym.zfill(6)[:4]}-{r.ym.zfill(6)[4:]}", feeds[r.archive.rsplit("_", 1)[0]]
            came[month][feed] = min(came[month].get(feed, "9"), r.delivered_at)
    form, out = "%Y-%m-%dT%H:%M:%SZ", set()
    for month, arrived in came.items():
        first = min(arrived.values())
        deadline = (dt.datetime.strptime(first, form) + dt.timedelta(hours=hours)).strftime(form)
        out |= {(month, f, first, deadline, arrived.get(f)) for f in feeds.values() if arrived.get(f, "9") > deadline and deadline < max(deliveries)}
    return out


@pytest.mark.parametrize("split", [None, "delivered_at < '2023-07'", "line_no % 2 = 0"])
def test_overdue_feeds_however_the_text_is_split(spark, small_dir, scratch, split):
    text = Tables(spark, small_dir).release_text.cache()
    want = overdue(read_release_text(text).collect(), [r[0] for r in text.select("delivered_at").distinct().collect()], 72)
    landing, reported = f"{scratch}/landing", Counter()
    for part in [text] if split is None else [text.where(split), text.where(f"not ({split})")]:
        part.coalesce(2).write.mode("append").parquet(landing)
        arrivals.watch_arrivals(spark, landing, f"{scratch}/state", f"{scratch}/checkpoint", max_files_per_trigger=1).awaitTermination()
    assert {tuple(r) for r in arrivals.incomplete_months(spark, f"{scratch}/state").collect()} == want and want
    reported.update((r.month, r.feed) for r in spark.read.parquet(f"{scratch}/state/reports/*").collect())
    assert {w[:2] for w in want} <= set(reported)
