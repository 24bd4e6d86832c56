"""Sinks: command outputs, batch tables partitioned by ``batch_id``, JSON lines round trips.

Plain Parquet has no multi-table transactions, so a command run writes every output table into
its own fresh folder and finishes with a ``_COMMITTED`` marker dataset; a reader treats a run
without the marker as never having happened.  Each single write is atomic through Spark's
output committer (files appear only when the job commits).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylytics.session import new_run_dir

COMMIT_MARKER = "_COMMITTED"
ROWS_PER_TASK = 2_000_000  # written into one partition of a table


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there.

    Only a missing path counts as never written; any other failure to read is raised, so that a
    writer never takes a table it can't read for an empty one.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh shared folder and read back.

    Executors that are lost later cost nothing: every reader starts from the files.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RunWriter:
    """Writes the tables of one command run under ``run_dir``."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.written: list[str] = []

    def path(self, table: str) -> str:
        return f"{self.run_dir}/{table}"

    def write(self, table: str, df: DataFrame, partition_col: str | None = None) -> str:
        """Write (or replace) one output table of this run, in folders by ``partition_col`` if given."""
        df.write.mode("overwrite").parquet(self.path(table), partitionBy=partition_col)
        self.written.append(table)
        return self.path(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def commit(self) -> None:
        """Mark the run complete; written last, after every table."""
        marker = self.spark.createDataFrame([(t,) for t in self.written], "table_name string")
        marker.coalesce(1).write.mode("overwrite").parquet(self.path(COMMIT_MARKER))

    def is_committed(self) -> bool:
        return read_if_written(self.spark, self.path(COMMIT_MARKER), "table_name string") is not None


def committed_rows(table: DataFrame, run_dirs: list[str], name: str) -> DataFrame:
    """``table`` together with the rows named ``name`` that committed runs added; other runs stay unseen."""
    for run_dir in run_dirs:
        run = RunWriter(table.sparkSession, run_dir)
        if run.is_committed():
            table = table.unionByName(run.read(name))
    return table


def by_partition(df: DataFrame, partition_col: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt out for a write partitioned by ``partition_col``.

    Each partition goes to one task, so it gets one file, or to one task for every ``rows_per_task`` of its rows.  ``df`` is
    counted for that, so it should be cheap to read.
    """
    sizes = df.groupBy(partition_col).count().where(F.col("count") > rows_per_task).collect()
    tasks = F.lit(1)
    for value, rows in sizes:
        tasks = F.when(F.col(partition_col) == value, -(-rows // rows_per_task)).otherwise(tasks)
    return df.repartition(partition_col, F.pmod(F.xxhash64(*df.columns), tasks)) if sizes else df.repartition(partition_col)


def write_batches(df: DataFrame, target: str, partition_col: str = "batch_id") -> None:
    """Write rows into a table partitioned by ``partition_col``, replacing only the partitions
    present in ``df`` (dynamic partition overwrite), so re-running a batch is idempotent and
    never touches other batches.  A large batch is written by several tasks."""
    (by_partition(df, partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(target))


def write_json_lines(df: DataFrame, path: str) -> None:
    """UTF-8 JSON lines, one object per row, timestamps as ISO-8601 text without zone."""
    (df.write.mode("overwrite").option("encoding", "UTF-8")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines under an explicit schema (no inference)."""
    return (spark.read.schema(schema).option("encoding", "UTF-8").option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path))
