"""encore: listening analytics on Spark.

Turns a song catalog and a listener activity log into a star schema (a song-play
fact with song, artist, user and time dimensions), stores it as partitioned
Parquet on any filesystem Spark can reach, and answers reporting questions over
it.  Every transformation is a DataFrame -> DataFrame function built from native
Spark expressions, so Catalyst can prune, push down and plan it at any scale.

Sub-packages:

* ``sources``   - readers and writers: typed source tables, JSON file trees,
                  raw JSON text, partitioned Parquet tables.
* ``functions`` - column expressions: time conversion, calendar fields, text
                  normalisation, user-agent families, content ids.
* ``operators`` - composable DataFrame operators: the star builders and the
                  reports built on them.
* ``plans``     - named jobs that read the source tables from a folder and
                  return a result, and the multi-table write pipelines.
* ``streaming`` - Structured Streaming versions of the log jobs.
"""

__version__ = "0.1.0"
