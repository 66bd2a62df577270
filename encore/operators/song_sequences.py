"""Songs that are often played in the same order within a session."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.activity import listener_plays


def frequent_song_sequences(log: DataFrame, one_in: int = 500) -> DataFrame:
    """(songs, sessions): sequences of two or more songs that occur in at least two sessions and one in ``one_in``.

    A session has a sequence if it plays the songs in that order, each later than the one before, with any songs between.
    Shares are of the sessions with plays at two or more times.  Plays without listener, session, time or song don't count
    and repeated rows change nothing.

    Songs in too few sessions can't be part of a frequent sequence, so they go before sessions are gathered; longer
    sequences are only sought as extensions of frequent ones.
    """
    plays = listener_plays(log).where("sessionId IS NOT NULL AND song IS NOT NULL").select("userId", "sessionId", "ts", "song").distinct()
    session = ["userId", "sessionId"]
    times = plays.groupBy(*session).agg(F.min("ts").alias("first"), F.max("ts").alias("last")).where(F.col("first") < F.col("last"))
    n = times.count()
    least = max(2, -(-n // one_in))
    often = plays.select(*session, "song").distinct().groupBy("song").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    together = plays.join(often.select("song"), "song").groupBy(*session, "ts").agg(F.collect_set("song").alias("songs"))
    ordered = together.groupBy(*session).agg(F.array_sort(F.collect_list(F.struct("ts", "songs"))).alias("plays"))
    ordered = ordered.where(F.size("plays") > 1).select(F.col("plays.songs").alias("sequence")).persist()
    try:
        left = ordered.count()
        if not left:
            return log.sparkSession.createDataFrame([], "songs array<string>, sessions long")
        miner = PrefixSpan(minSupport=(least - 0.5) / left, maxPatternLength=2**31 - 1)
        found = miner.findFrequentSequentialPatterns(ordered)
    finally:
        ordered.unpersist()
    apart = found.where((F.size("sequence") > 1) & F.forall("sequence", lambda songs: F.size(songs) == 1))
    return apart.select(F.flatten("sequence").alias("songs"), F.col("freq").alias("sessions"))
