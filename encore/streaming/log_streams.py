"""Streaming jobs over the activity log and raw log lines arriving as files.

All queries run with ``Trigger.AvailableNow`` by default: they process what the
landing folder holds, in file order, in micro-batches of ``files_per_trigger``
files, then stop; started again, they continue from their checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.time import MS_PER_DAY, date_from_log_file, epoch_millis_to_timestamp, utc_calendar
from encore.operators.activity import SESSION_GAP_MS, has_listener, latest_order_struct, listener_plays, sessions_of
from encore.operators.star import hot_titles, is_play, match_titles, songplay_columns, time_columns
from encore.schemas import LISTEN_EVENTS, PLAY_KEY, SONGPLAYS, TIME
from encore.sources.raw_json import parse_log_lines, with_quarantine_reason
from encore.sources.storage import join_path
from encore.streaming.batches import ensure_table, few_parts, latest_per_key, not_stored, only_values, read_batches, write_batch

RAW_LINES = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("plays", T.LongType()),
    ]
)

LATEST_LEVEL = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
    ]
)


def read_log_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1, fmt: str = "json") -> DataFrame:
    """The activity log as a stream of delivered files (``log_file=...`` folders), oldest first."""
    return (
        spark.readStream.schema(LISTEN_EVENTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .format(fmt)
        .load(landing)
    )


def read_line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw log lines (log_file, line_no, line) as a stream of delivered Parquet files."""
    return spark.readStream.schema(RAW_LINES).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    query.awaitTermination()
    return query


def hourly_plays(stream: DataFrame, watermark: str) -> DataFrame:
    """Plays per UTC hour of ``ts``; rows later than ``watermark`` behind the newest time are dropped."""
    plays = stream.where(is_play() & F.col("ts").isNotNull()).select(epoch_millis_to_timestamp("ts").alias("event_time"))
    agg = plays.withWatermark("event_time", watermark).groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "plays"
    )


def run_hourly_plays(stream: DataFrame, out_root: str, checkpoint: str, watermark: str = "3 days") -> DataFrame:
    """Maintain hourly play counts from the stream; returns the final counts.

    The aggregation runs in update mode: each micro-batch emits the hours it
    changed with their running totals (kept in the checkpointed state store),
    written as that batch's upserts; the table is the latest count per hour.
    """
    spark = stream.sparkSession
    ensure_table(spark, out_root, HOURLY)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)

    _run(hourly_plays(stream, watermark).writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return latest_per_key(read_batches(spark, out_root, HOURLY), ["window_start"])


def latest_levels(stream: DataFrame) -> DataFrame:
    """Per listener, the latest play's attributes (state: one row per listener)."""
    plays = stream.where(is_play() & has_listener() & F.col("ts").isNotNull())
    best = plays.groupBy("userId").agg(F.max(latest_order_struct()).alias("b"))
    return best.select(
        F.col("userId").alias("user_id"),
        F.col("b.firstName").alias("first_name"),
        F.col("b.lastName").alias("last_name"),
        F.col("b.gender").alias("gender"),
        F.col("b.level").alias("level"),
        epoch_millis_to_timestamp("b.ts").alias("as_of"),
    )


def run_latest_levels(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Keep a keyed users table (one row per listener) current as the log streams in.

    The state store keeps each listener's greatest play by (ts, sessionId,
    itemInSession, ...), so a late row never replaces a newer one.  A batch
    writes only the listeners it changed; the table is the latest row of each.
    """
    spark = stream.sparkSession
    ensure_table(spark, table_root, LATEST_LEVEL)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_root, batch_id)

    _run(latest_levels(stream).writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return latest_per_key(read_batches(spark, table_root, LATEST_LEVEL), ["user_id"])


PLAYS = T.StructType([LISTEN_EVENTS[name] for name in PLAY_KEY] + [TIME["year"], TIME["month"]])

LARGEST_ID = T.StructType([SONGPLAYS["songplay_id"]])


def _ensure_star(spark: SparkSession, root: str) -> None:
    for name, schema in (("time", TIME), ("songplays", SONGPLAYS), ("plays", PLAYS)):
        ensure_table(spark, join_path(root, name), schema, ["year", "month"])
    ensure_table(spark, join_path(root, "largest_ids"), LARGEST_ID)


def add_plays(plays: DataFrame, catalog: DataFrame, root: str, batch_id: int) -> None:
    """Add one batch of play rows to the ``time`` and ``songplays`` tables under ``root``.

    ``time`` gets a row per play row.  ``songplays`` gets the plays that no other
    batch has brought, however late they are; the ``plays`` table remembers them
    by year and month, and only the months of this batch are read.  New fact ids
    start above the largest id of other batches, which a table of its own keeps.
    """
    spark, parts = plays.sparkSession, ["year", "month"]
    roots = {name: join_path(root, name) for name in ("time", "songplays", "plays", "largest_ids")}
    write_batch(plays.select(*time_columns("ts")), roots["time"], batch_id, parts)

    calendar = utc_calendar("ts")
    months = [calendar[part].alias(part) for part in parts]
    distinct = plays.select(*PLAY_KEY).distinct().select("*", *months)
    known = only_values(read_batches(spark, roots["plays"], PLAYS, parts), plays.select(*months), parts)
    write_batch(not_stored(distinct, known, [*parts, *PLAY_KEY], batch_id), roots["plays"], batch_id, parts)

    new = read_batches(spark, roots["plays"], PLAYS, parts).where(F.col("batch") == int(batch_id)).select(*PLAY_KEY)
    pairs = match_titles(new, catalog, ["song_id", "artist_id"], hot=hot_titles(new)).select(*songplay_columns())
    largest = read_batches(spark, roots["largest_ids"], LARGEST_ID).where(F.col("batch") != int(batch_id)).agg(F.max("songplay_id")).first()[0]
    first = F.lit(0 if largest is None else largest + 1).cast("long")
    write_batch(
        pairs.select((first + F.monotonically_increasing_id()).alias("songplay_id"), *pairs.columns), roots["songplays"], batch_id, parts
    )
    own = read_batches(spark, roots["songplays"], SONGPLAYS, parts).where(F.col("batch") == int(batch_id))
    write_batch(own.agg(F.max("songplay_id").alias("songplay_id")), roots["largest_ids"], batch_id)


PARSED_LINES = T.StructType(RAW_LINES.fields[:2] + list(LISTEN_EVENTS.fields[:-1]))
QUARANTINE = T.StructType(RAW_LINES.fields[:2] + [T.StructField("reason", T.StringType()), RAW_LINES.fields[2]])


def run_line_ingest(stream: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Parse raw log lines as they arrive; each (log_file, line_no) once, across restarts.

    Per batch, (log_file, line_no) pairs that repeat or that another batch has
    stored are left out, blank lines drop,
    lines failing validation are also written to ``quarantine`` with their
    reason, and every non-blank line is written parsed to ``records`` (an
    unreadable line as a row of nulls).  Returns all records.
    """
    spark = stream.sparkSession
    records, quarantine = join_path(out_root, "records"), join_path(out_root, "quarantine")
    ensure_table(spark, records, PARSED_LINES)
    ensure_table(spark, quarantine, QUARANTINE)

    def sink(batch: DataFrame, batch_id: int) -> None:
        key = ["log_file", "line_no"]
        known = only_values(read_batches(spark, records, PARSED_LINES), batch, ["log_file"])
        lines = few_parts(not_stored(batch.dropDuplicates(key), known, key, batch_id))
        tagged = with_quarantine_reason(lines).persist()
        try:
            bad = tagged.where(F.col("reason").isNotNull() & (F.col("reason") != "empty"))
            write_batch(bad.select("log_file", "line_no", "reason", "line"), quarantine, batch_id)
            write_batch(parse_log_lines(tagged.drop("reason")), records, batch_id)
        finally:
            tagged.unpersist()

    _run(stream.writeStream.foreachBatch(sink), checkpoint)
    return read_batches(spark, records, PARSED_LINES).drop("batch")


def run_log_to_star(stream: DataFrame, catalog: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Build time and songplays continuously from the log stream; returns the final songplays (see ``add_plays``)."""
    spark = stream.sparkSession
    _ensure_star(spark, out_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        plays = batch.persist()
        try:
            add_plays(plays, catalog, out_root, batch_id)
        finally:
            plays.unpersist()

    _run(stream.where(is_play()).writeStream.foreachBatch(sink), checkpoint)
    return read_batches(spark, join_path(out_root, "songplays"), SONGPLAYS, ["year", "month"]).drop("batch")


SESSIONS = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("start_ts", T.LongType()),
        T.StructField("end_ts", T.LongType()),
        T.StructField("plays", T.LongType()),
    ]
)
OPEN_PLAYS = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("digest", T.StringType()),
        T.StructField("newest", T.DateType()),
    ]
)


def run_gap_sessions(
    stream: DataFrame, out_root: str, checkpoint: str, days_late: int = 3, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Keep every listener's sessions up to date while daily log files arrive in order; returns all sessions.

    A file may bring plays of up to ``days_late`` days before its own day.  Each batch joins its plays with those of the
    sessions that were still open and finds the sessions anew.  A session that no play of a later file can reach is written
    to ``closed`` and its plays are forgotten; the other plays become the next state, ``open``.  Both belong to their
    batch, and a batch reads only the state of the one before it, so a batch that runs again after a stop gives the same.
    """
    spark = stream.sparkSession
    closed_root, open_root = join_path(out_root, "closed"), join_path(out_root, "open")
    ensure_table(spark, closed_root, SESSIONS)
    ensure_table(spark, open_root, OPEN_PLAYS)

    def open_plays(batch_id: int | None = None) -> DataFrame:
        """The plays that a batch, by default the last, left open, each with the newest file's day."""
        rows = read_batches(spark, open_root, OPEN_PLAYS)
        last = rows.agg(F.max("batch")).first()[0] if batch_id is None else batch_id
        return rows.where(F.col("batch") == F.lit(last)).drop("batch")

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = open_plays(batch_id - 1)
        newest = batch.agg(F.max(date_from_log_file("log_file"))).first()[0]
        known = before.agg(F.max("newest")).first()[0]
        newest = max((d for d in (newest, known) if d), default=None)
        # The plays are kept as read, one part per file; told apart first they would come in as many parts as a shuffle makes.
        new = listener_plays(batch).select("userId", "ts", F.sha2(F.to_json(F.struct(*batch.columns)), 256).alias("digest")).persist()
        plays = before.where("userId IS NOT NULL").drop("newest").unionByName(new).distinct()
        try:
            # Later files bring plays from this time on; a play within the gap after a session's end still joins it.
            earliest = (F.unix_date(F.lit(newest)).cast("long") - days_late) * MS_PER_DAY if newest else F.lit(None)
            sessions = sessions_of(plays, gap_ms)
            is_open = F.coalesce(F.col("end_ts") + gap_ms >= earliest, F.lit(True))
            write_batch(sessions.where(~is_open).select(*SESSIONS.fieldNames()), closed_root, batch_id)
            # Plays outside the sessions just written stay open, so the sessions need not be found a second time.
            closed = read_batches(spark, closed_root, SESSIONS).where(F.col("batch") == int(batch_id))
            ended = closed.select(F.col("userId").alias("listener"), "start_ts", "end_ts")
            left = plays.join(ended, (F.col("userId") == F.col("listener")) & F.expr("ts BETWEEN start_ts AND end_ts"), "left_anti")
            mark = spark.createDataFrame([(None, None, None)], T.StructType(OPEN_PLAYS.fields[:3]))  # keeps the day without plays
            write_batch(left.unionByName(mark).withColumn("newest", F.lit(newest).cast("date")), open_root, batch_id)
        finally:
            new.unpersist()

    _run(stream.writeStream.foreachBatch(sink), checkpoint)
    last = sessions_of(open_plays().where("userId IS NOT NULL"), gap_ms).select(*SESSIONS.fieldNames())
    found = read_batches(spark, closed_root, SESSIONS).drop("batch").unionByName(last)
    return found.select(
        F.col("userId").alias("user_id"), epoch_millis_to_timestamp("start_ts").alias("started"),
        epoch_millis_to_timestamp("end_ts").alias("ended"), "plays",
    )


LINE_KEYS = T.StructType(RAW_LINES.fields[:2])
FILE_PLAYS = T.StructType([RAW_LINES["log_file"]] + [LISTEN_EVENTS[name] for name in PLAY_KEY])
FILE_STATS = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("bad_lines", T.LongType()),
        T.StructField("plays", T.LongType()),
        T.StructField("facts", T.LongType()),
    ]
)


def run_incremental_ingest(stream: DataFrame, catalog: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Add newly delivered daily log files to time and songplays, each line once.

    The file source's checkpoint records which files are done, so a restart
    resumes with the next file; the ``lines`` table remembers each (log_file,
    line_no), so a file listed again adds only lines it did not have, and ``file_plays``
    its distinct plays, so that one with lines in several batches counts once.  Each batch
    writes into partitions it owns, so a batch repeated after a stop replaces its
    own output and touches no earlier partition.  Returns one row per ingested file: lines, bad (blank or
    unreadable) lines, distinct plays and the facts they added.
    """
    spark = stream.sparkSession
    stats_root, lines_root, plays_root = (join_path(out_root, name) for name in ("files", "lines", "file_plays"))
    _ensure_star(spark, out_root)
    ensure_table(spark, stats_root, FILE_STATS)
    ensure_table(spark, lines_root, LINE_KEYS)
    ensure_table(spark, plays_root, FILE_PLAYS)
    fields = [f.name for f in LISTEN_EVENTS.fields[:-1]]

    def sink(batch: DataFrame, batch_id: int) -> None:
        key = ["log_file", "line_no"]
        known = only_values(read_batches(spark, lines_root, LINE_KEYS), batch, ["log_file"])
        lines = few_parts(not_stored(batch.dropDuplicates(key), known, key, batch_id)).persist()
        parsed = parse_log_lines(lines).persist()
        try:
            blank = lines.where(F.col("line").isNull() | F.col("line").rlike(r"^\s*$")).groupBy("log_file").agg(
                F.count(F.lit(1)).alias("blank")
            )
            per_file = parsed.groupBy("log_file").agg(
                F.count(F.lit(1)).alias("parsed"),
                F.count_if(all_null_fields(fields)).alias("unreadable"),
            )
            plays = parsed.where(is_play())
            counted = only_values(read_batches(spark, plays_root, FILE_PLAYS), lines, ["log_file"])
            found = plays.select(*FILE_PLAYS.fieldNames()).distinct()
            write_batch(not_stored(found, counted, FILE_PLAYS.fieldNames(), batch_id), plays_root, batch_id)
            file_plays = read_batches(spark, plays_root, FILE_PLAYS).where(F.col("batch") == int(batch_id)).drop("batch")
            play_counts = file_plays.groupBy("log_file").agg(F.count(F.lit(1)).alias("plays"))
            fact_counts = (
                match_titles(file_plays, catalog, ["song_id"]).groupBy("log_file").agg(F.count(F.lit(1)).alias("facts"))
            )
            files = lines.select("log_file").distinct()
            stats = (
                files.join(blank, "log_file", "left")
                .join(per_file, "log_file", "left")
                .join(play_counts, "log_file", "left")
                .join(fact_counts, "log_file", "left")
                .select(
                    "log_file",
                    (F.coalesce("blank", F.lit(0)) + F.coalesce("parsed", F.lit(0))).cast("long").alias("lines"),
                    (F.coalesce("blank", F.lit(0)) + F.coalesce("unreadable", F.lit(0))).cast("long").alias("bad_lines"),
                    F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
                    F.coalesce("facts", F.lit(0)).cast("long").alias("facts"),
                )
            )
            add_plays(plays, catalog, out_root, batch_id)
            write_batch(stats, stats_root, batch_id)
            write_batch(lines.select(*key), lines_root, batch_id)
        finally:
            parsed.unpersist()
            lines.unpersist()

    _run(stream.writeStream.foreachBatch(sink), checkpoint)
    counts = [f.name for f in FILE_STATS.fields[1:]]
    return read_batches(spark, stats_root, FILE_STATS).groupBy("log_file").agg(*[F.sum(c).alias(c) for c in counts])


def all_null_fields(names: list[str]):
    """True when every named field is null: the shape of an unreadable line."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNull()
    return cond
