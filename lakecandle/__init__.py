"""Market-data lakehouse on Spark.

Trades and best bid/ask quotes flow from an exchange feed through raw (bronze), typed (silver) and
aggregated (gold) tables. Every transformation is a plain ``DataFrame -> DataFrame`` function in
:mod:`lakecandle.operators`; the jobs in :mod:`lakecandle.plans` and :mod:`lakecandle.streaming`
compose them and do the I/O.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
