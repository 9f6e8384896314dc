"""adpulse: ad-click and event-log analytics on Spark DataFrames.

Every operator is a plain function from DataFrames to a DataFrame, so it can be
chained with ``df.transform`` and, wherever Spark allows, applied to a batch
table and to a streaming DataFrame alike.  Jobs over stored tables live in
``adpulse.plans``; streaming jobs live in ``adpulse.streaming``.
"""

__version__ = "0.1.0"
