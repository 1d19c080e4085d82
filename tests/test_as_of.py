"""As-of joins against a search through all earlier rows."""

import datetime as dt
import random

import pytest

from trendkit.operators.as_of import as_of_join
from trendkit.sources.tables import read_table

START = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize("span", [7, 86_400])
def test_equals_a_search_with_one_very_busy_key(spark, later, span):
    rng = random.Random(6)
    moment = lambda: START + dt.timedelta(seconds=rng.randrange(400))
    key = lambda: rng.choice(["busy"] * 8 + ["calm", None])
    rows = [(i, key(), moment()) for i in range(400)] + [(400, "unknown", moment())]
    history = [(key(), moment(), rng.randrange(9), None) for _ in range(60)]
    got = as_of_join(spark.createDataFrame(rows, "id int, song string, at timestamp"),
                     spark.createDataFrame(history, "song string, at timestamp, rank int, note string"),
                     ["song"], "at", ["rank", "note"], later=later, span=span)
    want = {}
    for i, song, at in rows:
        near = [(-abs(h[1] - at), h[2]) for h in history if h[0] == song and (h[1] > at if later else h[1] <= at)]
        want[i] = max(near)[1] if near else None
    assert {r.id: r["rank"] for r in got.collect()} == want and got.count() == len(rows)
