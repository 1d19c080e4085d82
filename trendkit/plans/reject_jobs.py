"""Input records that the loaders leave out, listed for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendkit.operators.feeds import parse_feeds
from trendkit.plans.totals_jobs import TREND_ROOT
from trendkit.scratch import run_folder, written
from trendkit.sources.interval_files import parse_count_lines
from trendkit.sources.keyed_csv import has_two_fields
from trendkit.sources.tables import read_table


def rejected_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every count line, leaderboard line and feed that the loaders reject: input, record, reason, raw.

    The rows are written to ``out`` or a new run folder, unchanged, so they can be repaired and
    loaded again.
    """
    def rows(table: str, rejected: DataFrame, record, reason, raw: str) -> DataFrame:
        return rejected.select(F.lit(table).alias("input"), record.alias("record"), reason.alias("reason"),
                               F.col(raw).alias("raw"))

    place = F.concat("file_path", F.lit(":"), F.col("line_no").cast("string"))
    counts = parse_count_lines(read_table(spark, data_dir, "count_files"), root=TREND_ROOT)
    boards = read_table(spark, data_dir, "board_lines")
    feeds = parse_feeds(read_table(spark, data_dir, "feed_docs"))
    found = (rows("count_files", counts.where(F.col("in_layout") & ~F.coalesce("valid", F.lit(False))),
                  place, F.lit("malformed"), "line")
             .unionByName(rows("board_lines", boards.where(~has_two_fields()), place, F.lit("malformed"), "line"))
             .unionByName(rows("feed_docs", feeds.where(F.col("status").isin("missing", "failed")),
                               F.col("feed_id").cast("string"), F.col("status"), "body")))
    return written(found, out or run_folder(spark, "rejects"))
