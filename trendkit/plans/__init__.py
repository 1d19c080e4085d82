"""Complete jobs over a folder of tables, one function ``(spark, data_dir) -> DataFrame`` each."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

PLAN_MODULES = ("mention_reports", "totals_jobs", "chart_reports", "feed_jobs",
                "reject_jobs", "stream_jobs", "live_jobs")


def all_jobs() -> dict[str, Callable]:
    """Every job by name: the public functions of the plan modules taking (spark, data_dir) and,
    if they write files besides their result, optionally the folder ``out`` for them."""
    found = {}
    for short in PLAN_MODULES:
        mod = importlib.import_module(f"{__name__}.{short}")
        for name, fn in vars(mod).items():
            if (not name.startswith("_") and inspect.isfunction(fn)
                    and fn.__module__ == mod.__name__
                    and list(inspect.signature(fn).parameters) in (["spark", "data_dir"], ["spark", "data_dir", "out"])):
                found[name] = fn
    return found
