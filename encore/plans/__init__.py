"""Named jobs over a data folder of source tables, and the write pipelines.

Each job takes ``(spark, data_dir)`` - ``data_dir`` is a folder holding the
typed source tables as ``<name>.parquet`` - and returns a DataFrame.  Jobs
that must store tables first (to read them back, as the reports do) write
under a fresh folder inside ``spark.checkpoint.dir`` when called; jobs that
match plays to the catalog first count plays per title to find titles to
split over several join tasks.
Some jobs carry a ``*_SQL`` constant: the same result stated in DuckDB SQL over
the source tables registered as views, used by the tests as an independent
check.
"""
