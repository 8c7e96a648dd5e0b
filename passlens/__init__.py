"""passlens: passer-efficiency analytics on Spark.

From play-by-play, schedule, roster and team tables it computes expected
points added per dropback, completion over expected, success rate and
pressure splits per passer, starters' win-loss records, league leaders and
rankings, season and weekly trends, and exportable reports. Every operator
is a DataFrame transformation built from Spark's own expressions.
"""

__version__ = "0.1.0"
