"""snaptrend: snapshot-trend analytics for game, live-broadcast and video popularity on Spark.

Raw API documents (bronze) are flattened into typed snapshot tables (silver), kept current with
incremental, backfill and insert-only loads, and turned into "newest snapshot against the one
before" marts, reports and leaderboards (gold). Every step is a DataFrame transformation.
"""

__version__ = "0.1.0"
