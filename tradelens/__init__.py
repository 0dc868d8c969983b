"""tradelens: monthly merchandise-trade analytics on Spark.

The package turns yearly statistical releases into a monthly fact table,
reconciles them with the official control totals, upserts revisions into a
year-partitioned store (in batch or as a stream), publishes reporting datasets
by period, partner, product and province, and forecasts every partner series
with seasonal models chosen by rolling backtests.

Every operator is a function from DataFrames to a lazy DataFrame; only the
jobs in :mod:`tradelens.plans` and :mod:`tradelens.streaming` write files.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
