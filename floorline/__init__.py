"""Bid-floor computation for ad units, expressed as Spark DataFrame transformations.

The library turns per-country revenue percentiles into minimum prices (floors)
for every managed ad unit of every requested app in one Spark job: it picks each
scope's newest percentile object, cleans it into per-country price ladders, gives
the i-th rung of every ladder to the i-th ordered unit, groups countries that
share a two-decimal price and emits update payloads, statuses and audit copies.
"""

from floorline.policy import FloorPolicy, JOB, SCOPE

__all__ = ["FloorPolicy", "JOB", "SCOPE"]
