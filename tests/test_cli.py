"""The command-line entry point lists every job and writes one job's result as Parquet."""

import contextlib
import io

import pyarrow.parquet as pq

from trendkit.__main__ import main
from trendkit.plans import all_jobs


def test_list_names_every_job():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["--list"]) == 0
    listed = [line.split()[0] for line in buf.getvalue().splitlines()]
    assert listed == sorted(all_jobs())
    assert {"count_mentions_by_source", "stream_running_totals", "feed_items"} <= set(listed)


def test_job_writes_its_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_rated", sf_small, out]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["rank", "title", "singer", "rating"]
    assert sorted(table.column("rank").to_pylist()) == list(range(1, table.num_rows + 1))
