"""Analytics operators over the bar table.

Each operator takes a bar DataFrame (``symbol, date, open_price, high_price,
low_price, close_price, volume``) and returns a lazy DataFrame.  Windows are
partitioned by symbol, so a whole market is processed in parallel and the
window, filter and grouped aggregate of one operator share one hash exchange.
"""
