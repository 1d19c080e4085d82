"""Physical plans: pruned scans, broadcast keyword joins, map-side aggregation, top-k as a
take-ordered, and Python only where pages are parsed."""

import contextlib
import io
import re

import pytest

from trendkit.plans import chart_reports as CR
from trendkit.plans import mention_reports as MR
from trendkit.plans import totals_jobs as TJ


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [MR.count_mentions_by_source, MR.count_mentions_total,
                                 MR.windowed_mentions_3s, MR.keyword_cooccurrence,
                                 MR.top_authors_by_mentions])
def test_mention_jobs_broadcast_keywords_and_combine_map_side(spark, sf_small, job):
    text = plan(job(spark, sf_small))
    assert "BroadcastHashJoin" in text
    assert "partial_" in text
    assert "SortMergeJoin" not in text
    assert "Python" not in text


def test_scan_reads_only_needed_columns_with_pushed_filters(spark, sf_small):
    text = plan(MR.count_mentions_by_source(spark, sf_small))
    assert "ReadSchema: struct<post_id:bigint,source:string,text:string>" in text
    assert "PushedFilters: [IsNotNull(text), IsNotNull(source)]" in text


def test_volume_report_never_reads_text_it_does_not_need(spark, sf_small):
    text = plan(MR.late_arrival_report(spark, sf_small))
    assert "ReadSchema: struct<post_id:bigint,source:string,ts:timestamp,received_at:timestamp>" \
        in text


def test_top_k_is_a_take_ordered_not_a_full_sort(spark, sf_small):
    assert "TakeOrderedAndProject" in plan(CR.top_rated(spark, sf_small))


def test_filter_is_a_broadcast_semi_join(spark, sf_small):
    text = plan(MR.filter_tracked_posts(spark, sf_small))
    assert "LeftSemi" in text and "Broadcast" in text


def test_keyword_activity_groups_by_keyword_not_by_post_and_keyword(spark, sf_small):
    keys = re.findall(r"Keys \[\d+\]: \[(.*)\]", plan(TJ.leaderboard_keyword_activity(spark, sf_small)))
    assert any("post_id" in k for k in keys)
    assert not any("post_id" in k and "board" in k for k in keys)


def test_emerging_words_groups_texts_by_author_before_splitting_them(spark, sf_small):
    assert re.search(r"partial_collect_set\(text", plan(MR.emerging_words(spark, sf_small)))
