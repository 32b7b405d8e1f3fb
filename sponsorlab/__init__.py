"""Sponsored-listing analytics on Spark.

Feature engineering, click-through-rate scoring and evaluation, calibration,
generalized second-price auctions, bidding, budget pacing and spend streams,
expressed as lazy DataFrame-in, DataFrame-out operators.
"""

__version__ = "0.1.0"
