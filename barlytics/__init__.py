"""Spark analytics for daily market bars.

The package turns raw price downloads and staged CSV text into a bar table and
computes the indicators a market dashboard shows: moving averages, returns,
volatility, RSI, volume spikes and per-symbol summaries.  Every operator is a
lazy ``DataFrame -> DataFrame`` function built from Spark built-ins, so the
same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
