"""Totals, interval-folder and CSV exchange jobs against their reference SQL."""

import pytest

from tests.oracle import duck_rows, same_rows
from trendkit.plans import mention_reports as MR
from trendkit.plans import totals_jobs as R

CASES = [
    ("leaderboard", R.LEADERBOARD_SQL),
    ("share_of_total", R.SHARE_OF_TOTAL_SQL),
    ("keyword_overlap", R.KEYWORD_OVERLAP_SQL),
    ("source_keyword_overlap_all_pairs", R.SOURCE_KEYWORD_OVERLAP_ALL_PAIRS_SQL),
    ("write_leaderboard_csv", R.WRITE_LEADERBOARD_CSV_SQL),
    ("read_interval_folders", R.READ_INTERVAL_FOLDERS_SQL),
    ("load_interval_folders_into_totals", R.LOAD_INTERVAL_FOLDERS_INTO_TOTALS_SQL),
    ("export_leaderboards", R.EXPORT_LEADERBOARDS_SQL),
    ("read_keyed_csv_drop", R.READ_KEYED_CSV_DROP_SQL),
    ("read_keyed_csv_sentinel", R.READ_KEYED_CSV_SENTINEL_SQL),
    ("board_overlap_pairs", R.BOARD_OVERLAP_PAIRS_SQL),
    ("leaderboard_keyword_activity", R.LEADERBOARD_KEYWORD_ACTIVITY_SQL),
    ("reconcile_totals", R.RECONCILE_TOTALS_SQL),
    ("write_interval_table", R.WRITE_INTERVAL_TABLE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    got = getattr(R, name)(spark, data_dir).collect()
    same_rows(got, duck_rows(data_dir, sql))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_post_mentions_merge_into_totals(spark, request, which):
    data_dir = request.getfixturevalue(which)
    merged = R.merge_post_mentions_into_totals(spark, data_dir).collect()
    stored = {(r["source"], r["keyword"]): r["mentions"] for r in R._stored(spark, data_dir).collect()}
    deltas = {(r["source"], r["keyword"]): r["mentions"]
              for r in MR.count_mentions_by_source(spark, data_dir).collect()}
    expected = {k: stored.get(k, 0) + deltas.get(k, 0) for k in set(stored) | set(deltas)}
    assert {(r["source"], r["keyword"]): r["mentions"] for r in merged} == expected
    assert len(merged) == len(expected)
