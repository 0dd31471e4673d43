"""Reading raw tables and stage outputs, writing stages."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedtox.functions.text import strip_ws
from fedtox.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table of ``data_dir``, read with its declared schema where one exists."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled posts as exported from the search index, with the declared raw schema."""
    return read_table(spark, data_dir, "statuses")


def write_stage(df: DataFrame, path: str) -> None:
    """Write a stage as Parquet at ``path``, in place of an earlier run's.

    The run is written beside the stage, under a name that no reader of the folder above looks at, and takes its
    place by a rename once it is finished. So readers find one whole run, also if a run fails on the way, and
    ``df`` may read the stage itself. The earlier run is put aside as ``_<stage>.until-<time>``, never deleted; whoever
    has begun to read it has to read the stage anew.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    new = f"{parent}/_{name}.{uuid.uuid4().hex[:12]}"
    df.write.parquet(new)
    files, at = _files(df.sparkSession, path)
    if files.exists(at):
        if not files.exists(_files(df.sparkSession, f"{path.rstrip('/')}/_SUCCESS")[1]):
            raise FileExistsError(f"{path} is not a finished stage, so it is not replaced")
        _rename(df.sparkSession, path, f"{parent}/_{name}.until-{time.time_ns()}")
    _rename(df.sparkSession, new, path)


def _files(spark: SparkSession, path: str):
    """The file system of a path, and the path as it names it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    files, at = _files(spark, path)
    return files.exists(at)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    files, at = _files(spark, old)
    if not files.rename(at, _files(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def read_stage(spark: SparkSession, path: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """The latest finished run of a stage, or any folder of Parquet files; optionally some columns.

    A folder that some other job has begun to write and not finished is refused.
    """
    files, _ = _files(spark, path)
    left, done = (files.exists(_files(spark, f"{path.rstrip('/')}/{mark}")[1]) for mark in ("_temporary", "_SUCCESS"))
    if left and not done:
        raise OSError(f"the job that writes {path} has not finished")
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def crawl_hosts(crawl_list: DataFrame) -> DataFrame:
    """The crawl allow-list as ``(line_no, host)``: each non-blank line, stripped, case kept.

    Lines listing the same host all appear; callers needing a set take distinct hosts.
    """
    return (
        crawl_list.select("line_no", strip_ws(F.col("line")).alias("host"))
        .where(F.col("host").isNotNull() & (F.col("host") != ""))
    )


def read_crawl_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl allow-list of ``data_dir`` as a host table."""
    return crawl_hosts(read_table(spark, data_dir, "crawl_list"))


def read_crawl_list_text(spark: SparkSession, path: str) -> DataFrame:
    """The crawl allow-list from a plain text file, one host per line."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
    return crawl_hosts(lines)


def host_list(host_lists: DataFrame, name: str) -> DataFrame:
    """Distinct hosts of one named list, trimmed and lower-cased (host names ignore case)."""
    return (
        host_lists.where(F.col("list_name") == name)
        .select(F.lower(strip_ws(F.col("host"))).alias("host"))
        .where(F.col("host") != "")
        .distinct()
    )
