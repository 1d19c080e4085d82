"""Chart and rating jobs against their reference SQL, plus the JSON series."""

import json

import pytest

from tests.oracle import duck_rows, same_rows
from trendkit.operators import charts as C
from trendkit.plans import chart_reports as R

CASES = [
    ("top_rated", R.TOP_RATED_SQL),
    ("rank_by_rating", R.RANK_BY_RATING_SQL),
    ("rank_by_rating_per_singer", R.RANK_BY_RATING_PER_SINGER_SQL),
    ("chart_prefix_lookup", R.CHART_PREFIX_LOOKUP_SQL),
    ("compare_charts", R.COMPARE_CHARTS_SQL),
    ("prefix_lookup_all_songs", R.PREFIX_LOOKUP_ALL_SONGS_SQL),
    ("chart_title_history", R.CHART_TITLE_HISTORY_SQL),
    ("chart_moves", R.CHART_MOVES_SQL),
    ("chart_ranks_side_by_side", R.CHART_RANKS_SIDE_BY_SIDE_SQL),
    ("song_catalog", R.SONG_CATALOG_SQL),
    ("song_rating_places", R.SONG_RATING_PLACES_SQL),
    ("singer_rating_totals", R.SINGER_RATING_TOTALS_SQL),
    ("load_rating_store", R.LOAD_RATING_STORE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    got = getattr(R, name)(spark, data_dir).collect()
    same_rows(got, duck_rows(data_dir, sql))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_series_follow_comparison(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cmp = {r["rank"]: r for r in R.compare_charts(spark, data_dir).collect()}
    series = R.chart_series(spark, data_dir).collect()
    assert len(series) == min(5, len(cmp))
    for row in series:
        c = cmp[row["rank"]]
        assert json.loads(row["series_json"]) == {
            "name": c["title"], "data": [c["pulse"], c["wave"], c["echo"], c["rating"]]}
    dash = R.chart_comparison_dashboard(spark, data_dir).collect()
    for row in dash:
        c = cmp[row["rank"]]
        assert (row["title"], row["pulse_score"], row["wave_score"]) == (c["title"], c["pulse"], c["wave"])
        assert json.loads(row["series_json"]) == {
            "name": c["title"], "data": [c["pulse"], c["wave"], c["rating"]]}


def test_spellings_of_one_song_are_one_entry(spark):
    songs = spark.createDataFrame(
        [("Night  Bus", "Ann", 10), ("night\u00a0bus (Remix)", " ANN ", 30), ("(remix)", "Ann", 5), (None, "Ann", 5),
         ("Night Bus", None, None), ("Night (Remix) Bus", "Ann", 20)], "title string, singer string, rating long")
    charts = spark.createDataFrame(
        [("NIGHT BUS (feat. Bo) (REMIX)", "ann", "pulse", 7), ("Night Bus(feat. Bo)", "Ann", "pulse", 4),
         ("night bus (feat. (x))", "ann", "echo", 9)], "title string, singer string, chart string, rank int")
    got = {tuple(r) for r in C.song_catalog(songs, charts).collect()}
    assert got == {("night bus", "ann", 2, 30, 4, None, None), ("night bus", None, 1, None, None, None, None),
                   ("night (remix) bus", "ann", 1, 20, None, None, None),
                   ("night bus (feat. (x))", "ann", 0, None, None, None, 9)}
