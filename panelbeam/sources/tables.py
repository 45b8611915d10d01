"""Parquet tables of a folder, with an optional column that records file order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COL = "_ord"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, with_order: bool = False) -> DataFrame:
    """Read the table ``name`` stored as Parquet under ``tables_dir``.

    With ``with_order`` the result gains ``_ord``, the row's place in file
    order: files by path, then rows by position in the file. Keep-first
    deduplication uses it, because a distributed read has no row order.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if not with_order:
        return df
    return with_parquet_order(df)


# A file ordinal and a row index share one long: 2^40 rows per file.
_ROW_BITS = 40
# Above this many files the ordinal table is joined without a broadcast.
_MAX_BROADCAST_FILES = 200_000


def _uri(path: str) -> str:
    return "file:/" + path[len("file:///"):] if path.startswith("file:///") else path


def with_parquet_order(df: DataFrame) -> DataFrame:
    """Add ``_ord`` to a Parquet scan: files by path, then rows by position.

    The order is one long, ``file ordinal * 2^40 + row index``. File ordinals
    come from the sorted file list of the scan, which the driver already
    holds; that list is broadcast, its size being the number of files. A
    single file needs no join at all.
    """
    files = sorted({_uri(f) for f in df.inputFiles()})
    row = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.select("*", row.alias(ORDER_COL))
    spark = df.sparkSession
    ordinals = spark.createDataFrame(list(enumerate(files)), "_file_no long, _file string")
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"), row.alias("_row"))
    joined = tagged.join(F.broadcast(ordinals) if len(files) <= _MAX_BROADCAST_FILES else ordinals, "_file")
    order = F.shiftleft(F.col("_file_no"), _ROW_BITS) + F.col("_row")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], order.alias(ORDER_COL))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer splits than cores.

    A Parquet row group is never split, so a compact extract can arrive as a
    single task although every row then unpivots into dozens of cells. A
    round-robin repartition of the raw rows (before the unpivot multiplies
    them) lets all cores parse. Large inputs already have more splits than
    cores and are returned unchanged, without a shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def parquet_order() -> Column:
    """File order of a Parquet row: (file path, row index in the file)."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ).alias(ORDER_COL)


def file_order() -> Column:
    """File order for sources without a row index (CSV): path, split, position.

    Within one split ``monotonically_increasing_id`` grows with the row, and
    splits of a file are ordered by their start offset.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    ).alias(ORDER_COL)
