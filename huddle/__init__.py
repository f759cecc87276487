"""huddle: fantasy-football league analytics on Apache Spark.

Weekly league snapshots (rosters, matchups, members, drafts, the player catalogue and
more) are landed as files, streamed into append-only bronze tables, flattened into
facts and Type-2 history tables, and turned into per-league power rankings with
lineup-efficiency and luck analysis and plain-text weekly recaps -- for any number of
leagues at once, as composable ``DataFrame -> DataFrame`` functions.
"""

from huddle.config import RankingWeights

__all__ = ["RankingWeights"]
