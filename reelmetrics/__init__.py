"""reelmetrics: video-engagement analytics on Spark.

A daily batch lands a media catalog and per-media statistics as JSON envelopes in a
date-partitioned raw zone; curate turns one run date into a media dimension and an
engagement fact; reports, quality checks and trend analytics run over those tables.
Every step is a DataFrame function, so the same code runs on a laptop and a cluster.
"""

__version__ = "0.1.0"
