"""Layer tables stored as Parquet folders under one base location.

The new version of a table is written beside the table, under ``_staging``,
and takes its place by two renames, so a reader sees either the old table or
the new one, never a half-written folder.  Each table has one place there for
its next version and one for the version just replaced.  What a stopped run
left in them is put to use or overwritten by the next run, so nothing stays
behind.  One writer at a time may replace a table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carepulse.schemas import PARTITION_COLUMNS, TABLE_SCHEMAS


class _FileSystem:
    """The Hadoop file system of a path, through the session's JVM gateway."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def rename(self, src: str, dst: str) -> None:
        if not self.fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def delete_tree(self, path: str) -> None:
        self.fs.delete(self._Path(path), True)

    def names(self, path: str) -> list[str]:
        """Names of what a folder holds; none if there is no such folder."""
        return [found.getPath().getName() for found in self.fs.listStatus(self._Path(path))] if self.exists(path) else []


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``."""
    return _FileSystem(spark, path).names(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system its path names."""
    return _FileSystem(spark, path).exists(path)


def _beside(path: str) -> tuple[str, str]:
    """Where the next version of a table is written and where the replaced one waits to be removed."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_staging/{name}.next", f"{parent}/_staging/{name}.previous"


def recover(spark: SparkSession, path: str) -> None:
    """Clear up after a stop between or after the renames of a swap.

    A replaced version takes its place again if the table is missing; otherwise the next write overwrites it.
    """
    following, previous = _beside(path)
    fs = _FileSystem(spark, path)
    if fs.exists(previous):
        fs.rename(previous, following if fs.exists(path) else path.rstrip("/"))


def current_path(spark: SparkSession, path: str) -> str | None:
    """Where the newest complete version of a table lies: its own folder, or aside during a swap; None if nowhere."""
    fs = _FileSystem(spark, path)
    # A swap may end between two looks, so the table's own folder gets a second one.
    places = (path.rstrip("/"), _beside(path)[1], path.rstrip("/"))
    return next((place for place in places if fs.exists(place)), None)


# Shares that the rows of each folder are dealt out in, and so its number of files in a small table.
FOLDER_SHARES = 8


def gather_for_folders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bring rows together by ``columns`` in few tasks of moderate size, to be written to one folder per value.

    A task sorts all rows that it writes to folders.  Spark splits large tasks, but never the rows that one input split
    sends to one of them, which may be a whole split of one value.  So each value's rows are dealt out in shares.
    """
    hashable = [F.col(f"`{name.replace('`', '``')}`") for name, kind in df.dtypes
                if "map<" not in kind and "variant" not in kind]
    share = F.pmod(F.xxhash64(*hashable), F.lit(FOLDER_SHARES))
    return df.withColumn("_folder_share", share).hint("rebalance", *columns, "_folder_share").drop("_folder_share")


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> int | None:
    """Write ``df`` as the table at ``path``, replacing the old one atomically.

    ``partition_by`` lays the files out in one folder per value of those
    columns; ``fmt`` and ``options`` choose the file format (Parquet by
    default; CSV, JSON or text for exports).  Returns the number of rows
    written, counted by the tasks that write them.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    if partition_by:
        df = gather_for_folders(df, partition_by)  # few files in each folder, however many tasks computed the rows
    seen = Observation("rows_written")
    df = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    recover(spark, path)
    following, previous = _beside(path)
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(following)
    fs = _FileSystem(spark, path)
    replaces = fs.exists(path)
    if replaces:
        fs.rename(path, previous)
    fs.rename(following, path)
    if replaces:
        fs.delete_tree(previous)
    try:
        spark.catalog.refreshByPath(path)
    except Exception:
        pass
    return seen.get["rows"]


def upsert_latest(
    spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> int | None:
    """Merge ``incoming`` rows into the table at ``path``, keeping one current row per key.

    The stored rows and the incoming ones are ranked together by ``order``
    (winner first) and the table is replaced atomically, so applying the same
    batch twice changes nothing and a stop leaves the previous version.
    Returns the number of rows stored.
    """
    from carepulse.operators.latest import latest_of_many

    recover(spark, path)
    merged = incoming
    if current_path(spark, path) is not None:
        merged = spark.read.schema(incoming.schema).parquet(path).unionByName(incoming)
    return replace_table(latest_of_many(merged, keys, order), path)


@dataclass(frozen=True)
class TableStore:
    """Bronze, silver and gold tables under ``base``: ``<base>/<layer>/<table>``."""

    spark: SparkSession
    base: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.base.rstrip('/')}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace a table (partitioned as declared for it) and return its row count."""
        return replace_table(df, self.path(layer, name), PARTITION_COLUMNS.get(name, ()))

    def read(self, layer: str, name: str) -> DataFrame:
        """A stored table, with its declared schema and column order when it has one."""
        target = self.path(layer, name)
        target = current_path(self.spark, target) or target
        schema = TABLE_SCHEMAS.get(name)
        if schema is None:
            return self.spark.read.parquet(target)
        return self.spark.read.schema(schema).parquet(target).select(*schema.fieldNames())

    def exists(self, layer: str, name: str) -> bool:
        return current_path(self.spark, self.path(layer, name)) is not None


def register_sql_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose the Parquet files at ``path`` as the SQL table ``name`` without copying them.

    The name is bound to the query text ``SELECT * FROM parquet.`path```,
    which Spark resolves again on every use, so a later replacement of the
    files is visible through the same name without registering it again.
    Dropping the name never touches the files.
    """
    location = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{location}`")
    return spark.table(name)


_SQL_NAMES = "sql_names"


def publish_sql_names(store: TableStore, layer: str, names: Mapping[str, str]) -> None:
    """Store beside the tables by which SQL ``names`` (name: table) later sessions know those of a layer."""
    rows = [(name, f"{layer}/{table}") for name, table in names.items()]
    listed = store.spark.createDataFrame(rows, "name string, location string").coalesce(1)
    replace_table(listed, f"{store.base.rstrip('/')}/{_SQL_NAMES}/{layer}", fmt="json")


def attach_sql_tables(spark: SparkSession, base: str) -> list[str]:
    """Make every table published under ``base`` available to this session by its SQL name; returns the names.

    Nothing is copied, and no catalog service is needed: the list of names lies with the tables.  A session attaches
    them once and then sees each rewritten table under its name.
    """
    base = base.rstrip("/")
    listed = spark.read.schema("name string, location string").option("recursiveFileLookup", "true").json(
        f"{base}/{_SQL_NAMES}").collect()
    for row in listed:
        register_sql_table(spark, row["name"], f"{base}/{row['location']}")
    return sorted(row["name"] for row in listed)
