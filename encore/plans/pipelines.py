"""Write pipelines: the catalog to songs and artists, the log to users, time and songplays.

Each pipeline replaces its tables whole (static overwrite, so partitions missing
from the new data do not survive), writes gzip-compressed Parquet, partitions
songs by (year, artist_id) and time and songplays by (year, month), and returns
one row per written table with the row count read back from storage.

Input and output roots are any paths or URIs the session's filesystems accept.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators import star
from encore.operators.delivery import merge_catalog, tag_catalog_delivery
from encore.operators.facts import ts_in_month
from encore.schemas import STAR_TABLES, stored_schema
from encore.sources.folders import NO_VALUE
from encore.sources.json_files import read_catalog_bodies, read_log_lines
from encore.sources.raw_json import parse_catalog_bodies, parse_log_lines, quarantine_delivery
from encore.sources.storage import (
    MANY_FOLDER_TABLES,
    announce,
    fresh_dir,
    join_path,
    published_path,
    read_star_table,
    write_star_table,
    write_table,
)

CATALOG_TABLES = ["songs", "artists"]
ACTIVITY_TABLES = ["users", "time", "songplays"]
ALL_TABLES = CATALOG_TABLES + ACTIVITY_TABLES


def table_counts(spark: SparkSession, root: str, tables: Iterable[str]) -> DataFrame:
    """(table_name, row_count) of written star tables, counted from what storage holds."""
    parts = [
        read_star_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_catalog_tables(catalog: DataFrame, root: str, **kwargs) -> None:
    """Write the songs (partitioned by year, artist_id) and artists tables under ``root``."""
    write_star_table(star.dim_songs(catalog), root, "songs", folder_rows=catalog, **kwargs)
    write_star_table(star.dim_artists(catalog), root, "artists", **kwargs)


def write_activity_tables(log: DataFrame, catalog: DataFrame, root: str, **kwargs) -> None:
    """Write users, time (by year, month) and songplays (by year, month) under ``root``.

    Does not read the songs table: plays are matched against the catalog itself.
    """
    write_star_table(star.dim_users(log), root, "users", **kwargs)
    write_star_table(star.dim_time(log), root, "time", **kwargs)
    write_star_table(star.fact_songplays(log, catalog), root, "songplays", **kwargs)


def catalog_to_dimensions(spark: SparkSession, catalog: DataFrame, root: str) -> DataFrame:
    """Write songs and artists under ``root``; rows per written table."""
    write_catalog_tables(catalog, root)
    return table_counts(spark, root, CATALOG_TABLES)


def activity_to_star(spark: SparkSession, log: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Write users, time and songplays under ``root``; rows per written table."""
    write_activity_tables(log, catalog, root)
    return table_counts(spark, root, ACTIVITY_TABLES)


def full_rebuild(spark: SparkSession, log: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Rebuild all five star tables under ``root`` in one run."""
    write_catalog_tables(catalog, root)
    write_activity_tables(log, catalog, root)
    return table_counts(spark, root, ALL_TABLES)


def rebuild_from_json(
    spark: SparkSession, input_root: str, output_root: str, log_layout: str = "flat", log_root: str | None = None
) -> DataFrame:
    """Read the delivered JSON trees under ``input_root`` and rebuild the star under ``output_root``.

    The log is read from ``log_root`` if it has a root of its own.  The texts are parsed once and stored, as several tables are built from them.  Text that isn't a complete JSON object
    gives a record of nulls.
    """
    records = fresh_dir(spark, "records")
    write_table(parse_catalog_bodies(read_catalog_bodies(spark, input_root)), join_path(records, "catalog"))
    write_table(parse_log_lines(read_log_lines(spark, log_root or input_root, log_layout)), join_path(records, "log"))
    log, catalog = (spark.read.parquet(join_path(records, t)) for t in ("log", "catalog"))
    return full_rebuild(spark, log, catalog, output_root)


def publish_star(spark: SparkSession, log: DataFrame, catalog: DataFrame, root: str) -> str:
    """Build a new version of the catalog and the five star tables under ``root`` and publish it; returns its folder.

    Until all tables are written, readers keep the version before.
    """
    version = uuid.uuid4().hex
    path = join_path(root, version)
    write_table(catalog, join_path(path, "catalog"))
    full_rebuild(spark, log, spark.read.parquet(join_path(path, "catalog")), path)
    announce(spark, root, version)
    return path


def apply_deliveries(spark: SparkSession, log: DataFrame, files: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Bring the published star under ``root`` up to date with delivered catalog files and log lines; what changed, by table.

    ``log`` is the log without the delivery.  Invalid files and lines are set aside, with reasons, in ``quarantine`` folders
    beside the new version.  Old plays gain facts from newly delivered titles, so the facts are matched anew.  Applying the
    same deliveries again changes nothing.
    """
    old, work = published_path(spark, root), fresh_dir(spark, "delivery")
    write_table(tag_catalog_delivery(files), join_path(work, "tagged"))
    merge = merge_catalog(spark.read.parquet(join_path(old, "catalog")), spark.read.parquet(join_path(work, "tagged")))
    paths = quarantine_delivery(lines.dropDuplicates(["log_file", "line_no"]), join_path(work, "lines"))
    delivered = spark.read.parquet(paths["records"]).select(log.columns)
    new = publish_star(spark, log.unionByName(delivered), merge.merged, root)
    write_table(merge.quarantine, join_path(new, "quarantine", "catalog"))
    write_table(spark.read.parquet(paths["quarantine"]), join_path(new, "quarantine", "log"))
    return star_changes(spark, old, new)


def star_changes(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Rows before, added, removed and after per star table of two versions; ids of facts aren't compared."""

    def rows(version: str, table: str) -> DataFrame:
        if table == "songs":  # the stored table has no empty artist ids: folder names turn them into nulls
            return star.dim_songs(spark.read.parquet(join_path(version, "catalog")))
        return read_star_table(spark, version, table).drop("songplay_id")

    out = None
    for table in ALL_TABLES:
        both = rows(old, table).withColumns({"__before": F.lit(1), "__after": F.lit(0)}).unionByName(
            rows(new, table).withColumns({"__before": F.lit(0), "__after": F.lit(1)})
        )
        kinds = both.groupBy(*[c for c in both.columns if not c.startswith("__")]).agg(
            F.sum("__before").alias("m"), F.sum("__after").alias("n")
        )

        def total(value: Column) -> Column:
            return F.coalesce(F.sum(value), F.lit(0)).cast("long")

        part = kinds.agg(
            total(F.col("m")).alias("rows_before"), total(F.greatest(F.col("n") - F.col("m"), F.lit(0))).alias("rows_added"),
            total(F.greatest(F.col("m") - F.col("n"), F.lit(0))).alias("rows_removed"), total(F.col("n")).alias("rows_after"),
        ).select(F.lit(table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def erase_listeners(spark: SparkSession, log: DataFrame, listeners: DataFrame, root: str) -> DataFrame:
    """Erase the listeners in ``listeners`` (``user_id``) from the star tables under ``root``; rows before, erased and left.

    ``time`` names no listener, so it is built anew from the other listeners' plays in ``log``.  The rows that stay are
    written to a folder of their own before the tables are replaced, so they can be restored if a write fails.
    """
    gone = listeners.where("user_id IS NOT NULL AND user_id <> ''").select("user_id").distinct()
    left = {
        "users": read_star_table(spark, root, "users").join(gone, "user_id", "left_anti"),
        "time": star.dim_time(log.join(gone, F.col("userId") == F.col("user_id"), "left_anti")),
        "songplays": read_star_table(spark, root, "songplays").join(gone, "user_id", "left_anti"),
    }
    before = {t: read_star_table(spark, root, t).count() for t in left}
    work = fresh_dir(spark, "remaining")
    for table, rows in left.items():
        write_star_table(rows.select(*STAR_TABLES[table][0].fieldNames()), work, table)
    for table in left:
        write_star_table(read_star_table(spark, work, table), root, table)
    counts = table_counts(spark, root, left)
    rows_before = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("table_name")].cast("long")
    return counts.select(
        "table_name", rows_before.alias("rows_before"), (rows_before - F.col("row_count")).alias("rows_erased"),
        F.col("row_count").alias("rows_left"),
    )


def _schema_matches(actual: T.StructType, expected: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in expected.fields]


def _folders_match(spark: SparkSession, path: str, table: str) -> Column:
    """Whether a table's files have its data columns, and each lies in folders named after its partition columns, in order."""
    names, schema = STAR_TABLES[table][1], stored_schema(table)
    found = spark.read.option("recursiveFileLookup", "true").parquet(path).schema
    data = T.StructType([f for f in schema.fields if f.name not in names])
    kinds = {"int": f"(-?[0-9]+|{NO_VALUE})"}
    folders = "/".join(f"{n}={kinds.get(schema[n].dataType.simpleString(), '[^/]+')}" for n in names)
    placed = F.col("__path").rlike(f"/{table}/{folders}/[^/]+$")
    return F.lit(_schema_matches(found, data)) & F.coalesce(F.bool_and(placed), F.lit(True))


def audit_star(spark: SparkSession, root: str, tables: Iterable[str] = ALL_TABLES) -> DataFrame:
    """Per written table: rows read back and whether the stored columns and types are as specified.

    The schema check reads each table's own files (no schema supplied); a table
    with no data files is empty, and reads back through the declared schema
    with zero rows.
    """
    parts = []
    for t in tables:
        path, rows = join_path(root, t), read_star_table(spark, root, t, "__path")
        try:
            if t in MANY_FOLDER_TABLES:
                ok = _folders_match(spark, path, t)
            else:
                ok = F.lit(_schema_matches(spark.read.parquet(path).schema, stored_schema(t)))
        except AnalysisException as error:  # an empty partitioned table leaves no file to take a schema from
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            ok = F.lit(rows.isEmpty())
        parts.append(rows.agg(F.count(F.lit(1)).alias("rows"), ok.alias("schema_ok")).select(F.lit(t).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reload_months(
    spark: SparkSession,
    log: DataFrame,
    catalog: DataFrame,
    root: str,
    months: Iterable[tuple[int, int]],
    staging_root: str,
) -> None:
    """Rebuild only the listed (year, month) partitions of time and songplays under ``root``.

    The new rows are built from the log restricted to the listed months (a
    range filter on ``ts`` that reaches the Parquet scan) and staged once under
    ``staging_root``; new songplay ids start above the table's current largest
    id so they stay unique across the whole table.  Each listed partition is
    then replaced with ``INSERT OVERWRITE ... PARTITION (year=, month=)``, so
    Spark removes exactly that partition's old files - a listed month without
    new rows ends up empty - and every other partition is left untouched.
    """
    months = list(months)
    if not months:
        return
    cond = None
    for y, m in months:
        c = ts_in_month(y, m)
        cond = c if cond is None else cond | c
    chosen = log.where(cond)
    id_floor = read_star_table(spark, root, "songplays").agg(F.max("songplay_id")).first()[0]
    offset = 0 if id_floor is None else int(id_floor) + 1
    facts = star.fact_songplays(chosen, catalog).withColumn("songplay_id", F.col("songplay_id") + F.lit(offset))
    new_rows = {"time": star.dim_time(chosen), "songplays": facts}
    for table, rows in new_rows.items():
        staged = join_path(staging_root, table)
        write_table(rows, staged, STAR_TABLES[table][1])
        _overwrite_partitions(spark, join_path(root, table), staged, table, months)


def _overwrite_partitions(
    spark: SparkSession, path: str, staged: str, table: str, months: list[tuple[int, int]]
) -> None:
    schema = stored_schema(table)
    parts = STAR_TABLES[table][1]
    data_cols = [f for f in schema.fields if f.name not in parts]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    name = f"encore_reload_{table}_{uuid.uuid4().hex}"
    source = f"encore_rows_{uuid.uuid4().hex}"
    spark.read.schema(schema).parquet(staged).createOrReplaceTempView(source)
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY ({', '.join(parts)}) "
        f"LOCATION '{path}' OPTIONS (compression 'gzip')"
    )
    try:
        spark.catalog.recoverPartitions(name)
        cols = ", ".join(f"`{f.name}`" for f in data_cols)
        for y, m in months:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (year = {int(y)}, month = {int(m)}) "
                f"SELECT {cols} FROM {source} WHERE year = {int(y)} AND month = {int(m)}"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(source)


def reference_check(songs: DataFrame, artists: DataFrame, users: DataFrame, time: DataFrame, facts: DataFrame) -> DataFrame:
    """Broken references and repeated keys across the five star tables, one row per check."""

    def missing(rows: DataFrame, col: str, dim: DataFrame, dim_col: str, no_value: str | None = None) -> DataFrame:
        """Rows whose ``col`` is null, ``no_value`` or not in the dimension, from counts per value."""
        keys = dim.select(F.col(dim_col).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        counts = rows.groupBy(F.col(col).alias("__v")).agg(F.count(F.lit(1)).alias("n"))
        if no_value is not None:
            counts = counts.withColumn("__v", F.nullif(F.col("__v"), F.lit(no_value)))
        broken = counts.join(keys, F.col("__v") == F.col("__k"), "left_anti")
        return broken.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))

    def repeated(rows: DataFrame, col: str) -> DataFrame:
        return rows.where(F.col(col).isNotNull()).agg(
            (F.count(F.lit(1)) - F.countDistinct(col)).alias("violations")
        )

    checks = [
        ("songplays.song_id", missing(facts, "song_id", songs, "song_id")),
        ("songplays.artist_id", missing(facts, "artist_id", artists, "artist_id")),
        ("songplays.user_id", missing(facts, "user_id", users, "user_id")),
        ("songplays.start_time", missing(facts, "start_time", time, "start_time")),
        ("songs.artist_id", missing(songs, "artist_id", artists, "artist_id", "")),
        ("songs.song_id repeated", repeated(songs, "song_id")),
        ("artists.artist_id repeated", repeated(artists, "artist_id")),
        ("users.user_id repeated", repeated(users, "user_id")),
        ("time.start_time repeated", repeated(time, "start_time")),
    ]
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("check_name"), F.col("violations").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out
