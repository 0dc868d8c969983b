"""Property checks with generated inputs."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradelens.functions.columns import whole_dollars

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def _dollars(text: str | None) -> int:
    """The coercion rule in plain Python: decimal text truncates toward zero,
    anything else is 0."""
    if text is None:
        return 0
    t = text.strip(" \t")
    return int(Decimal(t)) if NUMBER.fullmatch(t) else 0


values = st.one_of(st.none(), st.text(alphabet="0123456789+-.eE x\t", max_size=8))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=1, max_size=300))
def test_whole_dollars_matches_rule(spark, texts):
    expected = [_dollars(t) for t in texts]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(whole_dollars("t")).collect()]
    for text, want, have in zip(texts, expected, got):
        if abs(want) < 10 ** 15:  # money; larger magnitudes are out of range by design
            assert have == want, text
