"""Mention reports against their reference SQL, on the mid-size tables and the odd-row copy."""

import pytest

from tests.oracle import duck_rows, same_rows
from trendkit.plans import mention_reports as R

CASES = [
    ("count_mentions_total", R.COUNT_MENTIONS_TOTAL_SQL),
    ("count_mentions_by_source", R.COUNT_MENTIONS_BY_SOURCE_SQL),
    ("extract_mentions_literal", R.EXTRACT_MENTIONS_LITERAL_SQL),
    ("windowed_mentions_3s", R.WINDOWED_MENTIONS_3S_SQL),
    ("mentions_by_hour", R.MENTIONS_BY_HOUR_SQL),
    ("hour_over_hour_change", R.HOUR_OVER_HOUR_CHANGE_SQL),
    ("keyword_bursts", R.KEYWORD_BURSTS_SQL),
    ("mentions_by_lang", R.MENTIONS_BY_LANG_SQL),
    ("keyword_first_mention", R.KEYWORD_FIRST_MENTION_SQL),
    ("distinct_authors_per_keyword", R.DISTINCT_AUTHORS_PER_KEYWORD_SQL),
    ("top_authors_by_mentions", R.TOP_AUTHORS_BY_MENTIONS_SQL),
    ("keyword_cooccurrence", R.KEYWORD_COOCCURRENCE_SQL),
    ("tracked_term_coverage", R.TRACKED_TERM_COVERAGE_SQL),
    ("filter_tracked_posts", R.FILTER_TRACKED_POSTS_SQL),
    ("posts_per_source_hour", R.POSTS_PER_SOURCE_HOUR_SQL),
    ("emerging_words", R.EMERGING_WORDS_SQL),
    ("organic_leaderboard", R.ORGANIC_LEADERBOARD_SQL),
    ("mentions_cube", R.MENTIONS_CUBE_SQL),
    ("late_arrival_report", R.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    got = getattr(R, name)(spark, data_dir).collect()
    same_rows(got, duck_rows(data_dir, sql))
