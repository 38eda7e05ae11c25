"""exitpulse: country-mention analytics over social-media post streams, on Spark.

Posts are tagged with countries from a keyword dictionary; mentions and later
gains in favourites become per-country vote series with hourly and daily
rollups; sliding-window leaderboards rank popular posts and active authors.
Every transformation is a plain DataFrame -> DataFrame function, shared by the
batch jobs in :mod:`exitpulse.plans` and the streaming jobs in
:mod:`exitpulse.streaming`.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
