"""Writing managed tables and reports.

Outputs go to a folder the caller names, or by default under the shared
folder the cluster configures as ``spark.checkpoint.dir`` (never a
machine-local temporary folder).  Writes overwrite their target as a whole, so
a job that stopped part-way is simply run again and publishes the same table;
Spark's commit protocol only exposes the files of a finished job.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSIONS = T.StructType([T.StructField("version", T.LongType()), T.StructField("folder", T.StringType())])


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A local session, whose only process sees every file, gets a temporary
    folder when it names none; on a cluster the setting is required.
    """
    use_shared_checkpoints(spark)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the cluster-wide folder."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("spark.checkpoint.dir is not set: configure a shared folder for outputs and checkpoints")
        folder = tempfile.mkdtemp(prefix="breakwatch-")
    context.setCheckpointDir(folder)


def output_path(spark: SparkSession, name: str, out_dir: str | None, source: str) -> str:
    """Where the table ``name`` made from the tables in ``source`` is written.

    That is ``out_dir/name``, or else a folder under the shared one that belongs to this source, so
    reports over different inputs never replace each other.
    """
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return f"{shared_folder(spark)}/breakwatch/{source_tag(source)}/{name}"


def source_tag(source: str) -> str:
    """A short name for one input location."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(location)


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    replace_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path`` (optionally partitioned).

    With ``replace_partitions`` only the partitions that ``df`` has rows for
    are replaced and all others are left alone.

    A partitioned write first rebalances rows on the partition columns, so
    each output partition is written by few tasks (few, large files) while
    adaptive execution still splits a partition that is too big for one task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if replace_partitions:
        # Overwrite only the partitions present in ``df``.
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, with ``df``'s column order."""
    write_table(df, path, partition_by=partition_by)
    return read_written(spark, path, df.schema)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by ``write_table`` with its schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def publish(spark: SparkSession, df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the next version of the table at ``path``; readers see it only once it is complete.

    Each version has a folder of its own, and a small table beside them names the current one.  A
    write that stops part-way leaves the version before it in place.
    """
    known = read_if_exists(spark, f"{path}/versions", _VERSIONS)
    newest = known.agg({"version": "max"}).first()[0] if known is not None else None
    folder = f"data-{uuid.uuid4().hex}"
    write_table(df, f"{path}/{folder}", partition_by=partition_by)
    entry = spark.createDataFrame([((newest or 0) + 1, folder)], _VERSIONS)
    write_table(entry.coalesce(1), f"{path}/versions", mode="append")


def read_published(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The current version of a table written by ``publish``, or None before the first."""
    known = read_if_exists(spark, f"{path}/versions", _VERSIONS)
    newest = known.orderBy("version", ascending=False).first() if known is not None else None
    return read_written(spark, f"{path}/{newest.folder}", schema) if newest else None


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table written at ``path``, or None when nothing has been written there yet."""
    try:
        return read_written(spark, path, schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            return None
        raise
