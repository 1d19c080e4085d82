"""trendkit: keyword trends and chart comparison as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   readers that turn stored tables, text folders and feeds into typed DataFrames
* ``functions`` column expressions, HTML selection and bounded-memory keyword summaries (Arrow-batched)
* ``operators`` DataFrame-in, DataFrame-out building blocks (mentions, totals, ranking, charts ...)
* ``sinks``     writers for text folders, CSV exports, tuple text and running totals
* ``streaming`` Structured Streaming versions of the counting jobs
* ``plans``     complete jobs over a folder of tables, one function per report
"""

__version__ = "0.1.0"
