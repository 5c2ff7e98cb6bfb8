"""Report and table sinks.

- :func:`write_csv_report` writes a sorted CSV report with a header.
- :func:`work_dir` hands out a fresh folder under the session's shared
  checkpoint directory for jobs that must materialize a table.
- :func:`materialize` writes an intermediate table there and reads it back.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Session setting under which a finished query removes its shuffle files.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The context's checkpoint directory is set from it when missing, so
    ``DataFrame.checkpoint`` works.  Without the setting, a local session
    (master ``local``) gets a fresh temporary folder; on a cluster this
    raises, since scratch data must live on storage every executor can reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on shared storage")
        root = tempfile.mkdtemp(prefix="lexiscan-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` (eagerly) under the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/lexiscan/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared checkpoint folder and read it back.

    Cuts the lineage: later steps read the files, so a lost executor costs a
    reread and never a second run of the shuffles or Python work above.  Nothing
    reads the shuffle files of the write again, so Spark drops them at its end.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def write_csv_report(
    df: DataFrame,
    path: str,
    columns: list[str],
    order_by: list[str],
    single_file: bool = True,
) -> None:
    """Overwrite ``path`` with the report: a header, then ``columns`` sorted by the expressions ``order_by``.

    Texts keep their leading and trailing white space.  ``single_file=True``
    produces one CSV part, sorted and written by one task.  With
    ``single_file=False`` each range partition writes its own sorted part, in
    part-number order, for reports too large for one writer.
    """
    order = [F.expr(e) for e in order_by]
    ordered = df.repartition(1).sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    keep_space = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    ordered.select(*columns).write.mode("overwrite").options(header=True, **keep_space).csv(path)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as its object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_col: str, values: list) -> None:
    """Make ``df`` the whole content of the partitions ``values`` of ``path``; those without rows become empty."""
    write_partitions(df, path, partition_col)
    filled = {r[0] for r in df.select(partition_col).distinct().collect()}
    for value in set(values) - filled:
        df.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def land(df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write a side table to ``output``, overwriting it, and read it back.

    Without ``output`` it goes to a new folder under the session's shared checkpoint folder.
    """
    path = output or work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_rows(spark: SparkSession, path: str, fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    """A one-row DataFrame with the number of data rows stored at ``path``.

    A CSV file is read whole by one task, since its cells may hold line breaks.  With
    ``line_breaks=False``, for files without such cells, many tasks read it in splits.
    """
    reader = spark.read.options(header=True, multiLine=line_breaks) if fmt == "csv" else spark.read
    return reader.format(fmt).load(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
