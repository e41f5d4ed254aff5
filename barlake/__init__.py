"""barlake: a Spark-native store of daily market bars.

Raw provider downloads land as CSV snapshots; barlake refines them into typed
bronze, silver and gold tables, computes per-ticker indicators, answers the
market-status and price-history reads, and records rule-based buy and sell
decisions in an append-only audit table.  Every operator is a
``DataFrame -> DataFrame`` function that runs over all tickers at once.

Sub-packages:

* ``functions``  column expressions (parsing, paths, symbols, formatting)
* ``sources``    readers and writers: landing files, provider bars, tables
* ``operators``  cleaning, indicators, signals, market reads, quality checks
* ``plans``      whole jobs that read the landed tables and return a result
* ``streaming``  Structured Streaming versions of ingest, upsert and signals
"""

__version__ = "0.1.0"
