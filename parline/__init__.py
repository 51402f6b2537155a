"""parline: tournament leaderboard analytics on Spark.

Landed JSON results from several feeds are gated by their load checkpoints,
typed into player, team and round fact tables, checked, published as one
version, and reported on with DataFrame and SQL operations.
"""

__version__ = "0.1.0"
