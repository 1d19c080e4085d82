"""Quality rules: text statistics, fixed limits, and robust multivariate outliers.

Statistics of each text are turned into a short vector. Per language and source, the minimum
covariance determinant (MCD) estimate takes the mean and covariance of the most compact part of
the group, so junk does not widen the measure it is judged by. Documents far from their group
by Mahalanobis distance are rejected. All steps are SQL expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendkit.llm.storage import saved
from trendkit.operators.sizing import broadcast_if_small

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words of a repeated window

# The vector, and the least standard deviation each part is taken to have. The floors keep a
# group whose texts all agree in one part from rejecting small deviations in it. In a group without
# repetition, a text goes when 44 % of its lines are duplicates, or fewer if words are repeated too.
FEATURES = {"word_length": 0.7, "symbol_rate": 0.6, "dup_line_share": 0.08, "repeat_share": 0.07}
CORE = 0.75  # part of a group that an estimate is made from
CONSISTENCY = 1.49  # what the covariance of that core lacks for normal data of four dimensions
STARTS = 3  # first estimates: one from all documents, the others from random tenths
STEPS = 3
LEAST_GROUP = 100  # smaller groups join their language's rest, then the rest of all languages


def _bind(value: Column, body) -> Column:
    """``body`` applied to ``value`` as a variable, so that it is computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _window_hashes(words: Column) -> Column:
    places = lambda h: F.sequence(F.lit(0), F.size(h) - WINDOW)
    return _bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        places(h), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""
    def repeated(ordered: Column) -> Column:
        same = lambda s, i, k: F.coalesce(F.get(ordered, i + k)["hash"] == s["hash"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, lambda s, i: same(s, i, -1) | same(s, i, 1)),
                                        lambda s: s["at"]))
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(_bind(ordered, repeated), start, lambda acc, at: F.struct(
        (acc["words"] + at + WINDOW - F.greatest(at, acc["end"])).alias("words"), (at + WINDOW).alias("end")),
        lambda acc: acc["words"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of whole texts, with doc_id, lang and source.

    Words are runs without ASCII white space. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = _bind(_window_hashes(F.col("words")), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0))
    return (docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "lang", "source",
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.char_length(F.translate(text, SPACE_CHARS, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _bind(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        F.size(lines).alias("n_lines"))
        .select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"), "word_chars",
                "n_symbols", "n_dup_lines", "n_lines",
                F.when(F.size("words") > WINDOW, repeats).otherwise(0).cast("long").alias("n_repeat_words")))


def _distance(rows: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance, by forward substitution."""
    names = list(FEATURES)
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{i}")
        for k in range(i):
            rest = rest - F.col(f"root_{i}{k}") * F.col(f"z_{k}")
        rows = rows.withColumn(f"z_{i}", rest / F.col(f"root_{i}{i}"))
    return rows.withColumn("distance", sum(F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(names))))


def _estimate(rows: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Mean, Cholesky root of the covariance and log-determinant per group, saved."""
    names = list(FEATURES)
    out = rows.groupBy(*keys).agg(
        *[F.avg(n).alias(f"mean_{i}") for i, n in enumerate(names)],
        *[(F.covar_pop(a, b) * CONSISTENCY + (FEATURES[a] ** 2 if a == b else 0)).alias(f"cov_{i}{k}")
          for i, a in enumerate(names) for k, b in enumerate(names[:i + 1])])
    for i in range(len(names)):
        for k in range(i + 1):
            rest = F.col(f"cov_{i}{k}")
            for j in range(k):
                rest = rest - F.col(f"root_{i}{j}") * F.col(f"root_{k}{j}")
            out = out.withColumn(f"root_{i}{k}", F.sqrt(rest) if i == k else rest / F.col(f"root_{k}{k}"))
    logdet = sum(F.log(F.col(f"root_{i}{i}")) for i in range(len(names)))
    return saved(out.withColumn("logdet", logdet).drop(*[c for c in out.columns if c.startswith("cov_")]), label)


def mcd_estimates(vectors: DataFrame) -> DataFrame:
    """MCD mean and covariance root of each ``pool`` in ``vectors`` (doc_id, pool, features).

    Every start is refined by concentration steps: measure all documents, keep the nearest
    ``CORE`` of the group, estimate again. The start with the smallest determinant wins. Estimates
    are sent to the documents, so that a group of any size is measured where it lies and only
    partial sums are shuffled.
    """
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(10))
    started = vectors.withColumn("start", F.explode(F.array(*map(F.lit, range(STARTS)))))
    keys = ["pool", "start"]
    fit = _estimate(started.where((F.col("start") == 0) | (part == 0)), keys, "mcd")
    for _ in range(STEPS):
        measured = _distance(started.join(broadcast_if_small(fit), keys)).select(*keys, *FEATURES, "distance")
        limits = saved(measured.groupBy(*keys).agg(F.percentile_approx("distance", CORE, 1000).alias("limit")), "mcd")
        fit = _estimate(measured.join(broadcast_if_small(limits), keys).where("distance <= limit"), keys, "mcd")
    best = fit.groupBy("pool").agg(F.min(F.struct("logdet", "start")).alias("best"))
    return fit.join(best.select("pool", F.col("best.start").alias("start")), keys).drop("start", "logdet")


def quality_verdicts(docs: DataFrame, least_words: int = 20, most_repeated: int = 30,
                     cutoff: float = 30.0) -> DataFrame:
    """Statistics and verdict of every document: base_failed, distance and kept.

    ``docs`` has doc_id, text, lang and source. A text fails the base rules with fewer than
    ``least_words`` words or more than ``most_repeated`` percent of them in repeated 8-word
    windows. Others are kept unless their squared Mahalanobis distance from their language and
    source exceeds ``cutoff``. Groups of fewer than ``LEAST_GROUP`` documents are pooled with
    the other small ones of their language, then of all; null languages and sources are groups
    of their own. A null text counts as empty and fails. Rows that repeat a doc_id each give a
    row, all judged by the farthest of them; an empty table gives an empty result; other columns
    are ignored.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    stats = saved(text_statistics(docs).withColumn("base_failed", failed), "quality")
    usable = stats.where(~F.col("base_failed")).select(
        "doc_id", "lang", "source",
        (F.col("word_chars") / F.col("n_words")).alias("word_length"),
        F.log1p(1000 * F.col("n_symbols") / F.col("word_chars")).alias("symbol_rate"),
        (F.col("n_dup_lines") / F.col("n_lines")).alias("dup_line_share"),
        (F.col("n_repeat_words") / F.col("n_words")).alias("repeat_share"))
    named = lambda *parts: F.xxhash64(F.lit(len(parts)), *[F.coalesce(F.concat(F.lit("="), p), F.lit("-")) for p in parts])
    counts = usable.groupBy("lang", "source").agg(F.count("*").alias("n"))
    counts = counts.withColumn("pool", F.when(F.col("n") >= LEAST_GROUP, named("lang", "source")).otherwise(named("lang")))
    wider = counts.groupBy("pool").agg(F.sum("n").alias("pool_n"))
    pools = saved(counts.join(wider, "pool").select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        F.when(F.col("pool_n") >= LEAST_GROUP, F.col("pool")).otherwise(named()).alias("pool")), "quality-pools")
    vectors = saved(
        usable.join(broadcast_if_small(pools), usable["lang"].eqNullSafe(F.col("of_lang"))
                    & usable["source"].eqNullSafe(F.col("of_source")))
        .select("doc_id", "pool", *FEATURES), "quality-vectors")
    far = _distance(vectors.join(broadcast_if_small(mcd_estimates(vectors)), "pool")).select(F.col("doc_id").alias("id"), "distance")
    far = far.groupBy("id").agg(F.max("distance").alias("distance"))
    return (stats.join(far, stats["doc_id"] == far["id"], "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"), "distance"))
