"""Reading and writing Parquet tables by path.

Reads go through ``spark.read.parquet`` so Catalyst can push filters into the
scan and prune columns; writers are thin wrappers that fix the layout rules
of the lake (partition columns, file sizes, staged replacement).
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Location of a feed table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               merge_schema: bool = False) -> DataFrame:
    """The whole current table at ``path``.

    With a declared ``schema`` no file is opened to find one out: columns that
    a file lacks read as null, and partition columns keep their declared type.
    Otherwise ``merge_schema`` merges the footers of all files.
    """
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    if schema is None:
        return reader.parquet(path)
    return conform(reader.schema(schema).parquet(path), schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types;
    a column the data lacks reads as null."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def feed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the feed's tables stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_batch(spark: SparkSession, path: str, day: str, day_col: str = "_batch_date") -> DataFrame:
    """Only one batch's rows; on a table partitioned by ``day_col`` this
    prunes to a single partition folder."""
    return spark.read.parquet(path).where(F.col(day_col) == F.lit(day))


def read_days(spark: SparkSession, path: str, schema: T.StructType, days, day_col: str = "_batch_date") -> DataFrame:
    """The rows of ``days`` in a table partitioned by ``day_col``, found without
    listing the folders of other days."""
    # Spark stores empty values in a folder of this name, and escapes others as URLs do.
    wanted = {f"{day_col}={day or '__HIVE_DEFAULT_PARTITION__'}" for day in days}
    folders = [f"{path}/{name}" for name in folder_names(spark, path) if unquote(name) in wanted]
    if not folders:
        return spark.createDataFrame([], schema)
    return conform(spark.read.schema(schema).option("basePath", path).parquet(*folders), schema)


def rebalanced(df: DataFrame, partition_by) -> DataFrame:
    """Rows grouped by the table's partition columns before a partitioned
    write, so each partition is written as a few files rather than one file
    per upstream task; AQE splits a skewed partition over several writers
    and merges small ones (the ``rebalance`` hint)."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def append(df: DataFrame, path: str, partition_by=()) -> None:
    """Append rows; new columns become part of the table (read with
    ``merge_schema``), older files read them as null."""
    w = rebalanced(df, partition_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_new(df: DataFrame, path: str, partition_by=(), max_records_per_file: int | None = None) -> None:
    """Write a complete table into a folder that does not exist yet."""
    w = (df if max_records_per_file else rebalanced(df, partition_by)).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by, max_records_per_file: int | None = None,
                       as_is: bool = False) -> None:
    """Replace only the partitions that ``df`` has rows for (dynamic
    partition overwrite).  Spark writes them aside and swaps the partition
    folders at job commit, so ``df`` may read from ``path``.  With ``as_is`` or a
    limit of rows per file, ``df`` is written as it is partitioned."""
    w = (df if as_is or max_records_per_file else rebalanced(df, partition_by)).write.mode("overwrite")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def overwrite(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the whole table at ``path`` with ``df`` (which must not read
    from ``path``)."""
    w = rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme Spark would give it: without one, it is on the
    cluster's default file system."""
    return _hadoop(spark, path)[1].toString()


def _hadoop(spark: SparkSession, path: str):
    """Spark's file system for a path, and the qualified path."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(at)


def filesystem_of(uri: str):
    """A pyarrow file system for tasks, and the path on it.  The path must be
    qualified, as tasks cannot ask Spark for its default file system."""
    from pyarrow import fs
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names at the top level of a folder; none when it does not exist."""
    files, at = _hadoop(spark, path)
    if not files.exists(at) or not files.getFileStatus(at).isDirectory():
        return []
    return [s.getPath().getName() for s in files.listStatus(at)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists with data: Spark's ``_SUCCESS`` marker,
    a data file or a partition folder at its top level.  Only the top level
    is listed, so the check stays cheap on tables with many files."""
    return any(name == "_SUCCESS" or name.endswith(".parquet") or ("=" in name and not name.startswith((".", "_")))
               for name in folder_names(spark, path))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register(spark: SparkSession, db: str, name: str, path: str, schema: T.StructType | None = None,
             partition_by=(), db_location: str | None = None) -> None:
    """Expose ``path`` as the external table ``db.name``, idempotently.

    With a schema the table keeps declared types (partition columns such as
    ``_batch_date`` stay strings); partitions present on storage are
    discovered.  When the table exists but points elsewhere it is re-pointed,
    which swaps what readers see in one catalog operation."""
    loc = f" LOCATION '{db_location}'" if db_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{loc}")
    full = f"`{db}`.`{name}`"
    if spark.catalog.tableExists(f"{db}.{name}"):
        current = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()
                   if r["col_name"] == "Location"]
        moved = current and current[0]["data_type"].rstrip("/") != qualified(spark, path).rstrip("/")
        if moved and partition_by:
            # Partition entries keep their old locations across SET LOCATION,
            # so an external partitioned table is re-created (metadata only).
            spark.sql(f"DROP TABLE {full}")
        elif moved:
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
    if not spark.catalog.tableExists(f"{db}.{name}"):
        cols = f"({_ddl(schema)})" if schema is not None else ""
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by and schema is not None else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} {cols} USING PARQUET{parts} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {full}")


def point_view(spark: SparkSession, db: str, name: str, path: str, schema: T.StructType | None = None,
               db_location: str | None = None) -> None:
    """Make ``db.name`` read the Parquet folder ``path``, with declared types
    if given.  Replacing the view is one statement, so readers always find
    either the old folder or the new one."""
    cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields) if schema else "*"
    text = f"SELECT {cols} FROM parquet.`{qualified(spark, path)}`"
    if schema and _view_text(spark, db, name) == text:
        return  # declared columns and the same folder: the view reads new files already
    loc = f" LOCATION '{db_location}'" if db_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{loc}")
    if any(t.name == name and t.tableType != "VIEW" for t in spark.catalog.listTables(db)):
        spark.sql(f"DROP TABLE `{db}`.`{name}`")  # an external table of that name; its files stay
    spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS {text}")


def _view_text(spark: SparkSession, db: str, name: str) -> str | None:
    """The query of a view; None if there is no such view."""
    if not spark.catalog.tableExists(f"`{db}`.`{name}`"):
        return None
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{name}`").collect()}
    return about.get("View Text")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has
    cores (a few large files) before CPU-heavy per-row work such as JSON
    parsing.  A scan that is already wide is returned unchanged, so large
    inputs pay no extra shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
