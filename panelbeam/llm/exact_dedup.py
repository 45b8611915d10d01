"""Exact deduplication with keyed state that lives on disk and never expires.

Documents stream past a table of what was seen: one entry for each distinct
content with its SHA-256, the id of the document that stays, the file and row
of its text and a count. Structured Streaming keeps that table in RocksDB and in
the checkpoint folder, so its size isn't bound by memory, and later documents can
be added by running the same stream again. Equal digests alone don't make a
duplicate: the full bytes behind every digest are compared as well, those of
earlier documents where their locator says.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeam.llm.storage import new_folder
from panelbeam.session import materialize
from panelbeam.streaming.store import path_exists

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _streaming_session(spark: SparkSession) -> SparkSession:
    """A session with the caller's partitioning whose state store is on disk."""
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Else every partition reserves several megabytes of disk, however little it holds.
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    return own


def advance_state(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Run all new files of ``arrivals`` through the keyed state kept under ``state``.

    ``arrivals`` holds Parquet files with ``digest`` (binary), ``doc_id`` and
    ``locator``. Returns the state: ``digest``, ``kept`` (the smallest
    ``doc_id`` with its ``locator``) and ``group_size``. A batch that is
    repeated after a failure overwrites what it wrote before.
    """
    own = _streaming_session(spark)
    seen = (
        own.readStream.schema(own.read.parquet(arrivals).schema)
        .parquet(arrivals)
        .groupBy("digest")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator")).alias("kept"), F.count("*").alias("group_size"))
    )

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/changes/batch={batch}")

    query = (
        seen.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(store)
        .start()
    )
    query.awaitTermination()
    return read_state(spark, state)


def read_state(spark: SparkSession, state: str) -> DataFrame:
    """What ``advance_state`` last returned for ``state``."""
    changes = spark.read.parquet(f"{state}/changes")
    if changes.select("batch").distinct().count() > 1:
        changes = changes.groupBy("digest").agg(
            F.max_by(F.struct("kept", "group_size"), "batch").alias("last")
        ).select("digest", "last.*")
    return changes.select("digest", "kept", "group_size")


def _located(docs: DataFrame, columns: list[Column], folder: str) -> DataFrame:
    """``columns`` with ``locator``, the file and row each comes from; rows that lie in no file are stored first."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("locator")
    try:
        return docs.select(*columns, place)
    except AnalysisException:
        docs.write.parquet(folder)
        return docs.sparkSession.read.parquet(folder).select(*columns, place)


def _texts_at(places: DataFrame, text_col: str) -> DataFrame:
    """``places`` with ``t``, the normalised text that lies at each ``locator``."""
    # As many names as the scans of these files listed.
    files = [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(r[0])) for r in places.select("locator.file").distinct().collect()]
    if not files:
        return places.withColumn("t", F.lit(""))
    texts = places.sparkSession.read.parquet(*files).select(
        normalised(text_col).alias("t"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    return places.select("*", "locator.*").join(texts, ["file", "row"]).select(*places.columns, "t")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256,
    state: str | None = None,
) -> DataFrame:
    """Which document stays of each group of equal texts.

    Texts are equal if they are identical after each run of ASCII white space
    is replaced by one space; a null text counts as empty. Of equal texts the
    row with the smallest id stays (null ids come last). Returns, for every row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text. Rows that repeat both id and text are all marked kept; an
    empty table gives no rows, and other columns are ignored. ``digest`` gives
    the state's key in hexadecimal; any function of the text gives right results.

    ``state`` names a folder that remembers documents between calls: groups then
    include those of earlier calls, whose files must still be there with the same
    ``text_col``. Every call adds its rows, so one that failed must not be
    repeated on the same folder.
    """
    spark = docs.sparkSession
    folder, run = state or new_folder(spark, "exact-dedup"), f"r{uuid.uuid4().hex}"
    columns = [F.col(id_col).alias("doc_id"), normalised(text_col).alias("t")]
    rows = _located(docs.select(*dict.fromkeys([id_col, text_col])), columns, f"{folder}/texts/{run}").withColumn("digest", F.unhex(digest(F.col("t"))))
    earlier = read_state(spark, folder) if path_exists(spark, f"{folder}/changes") else None
    rows.select("doc_id", "digest", F.unhex(F.sha2("t", 256)).alias("sha"), "locator").write.parquet(f"{folder}/arrivals/run={run}")
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    mine = arrivals.where(F.col("run") == run).drop("run")
    if earlier is not None:
        # The stream replaces nothing that it wrote, but adds to the folder that this reads.
        earlier = materialize(earlier.join(mine.select("digest").distinct(), "digest", "left_semi"), "hits")
    if mine.isEmpty():
        return mine.selectExpr("doc_id", "doc_id as keep_id", "1L as group_size", "true as kept", "'' as text_sha256")
    seen = advance_state(spark, f"{folder}/arrivals", folder)

    # Full bytes: within a group, the first and the last text in binary order are
    # the same one. Copies meet in the task that reads them, before any shuffle.
    texts = rows.select("digest", "t")
    if earlier is not None:
        texts = texts.unionByName(_texts_at(earlier.select("digest", "kept.locator"), text_col).select("digest", "t"))
    differing = texts.groupBy("digest").agg(F.min("t").alias("low"), F.max("t").alias("high")).where("low <> high").select("digest")
    differing = materialize(differing, "colliding-digests")
    if not differing.isEmpty():
        differing.write.mode("append").parquet(f"{folder}/collisions")
    found = mine.join(seen, "digest").select("digest", "doc_id", "sha", F.col("kept.doc_id").alias("keep_id"), "group_size")
    if path_exists(spark, f"{folder}/collisions"):
        differing = spark.read.parquet(f"{folder}/collisions").distinct()
        before = arrivals.where(F.col("run") != run).join(differing, "digest", "left_semi").select("doc_id", "digest", "locator")
        split = _split_by_bytes(rows.join(differing, "digest", "left_semi"), _texts_at(before, text_col))
        found = found.join(differing, "digest", "left_anti").unionByName(split)
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def _split_by_bytes(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Groups of ``rows`` and those ``before`` by the text itself, for digests that stand for several texts."""
    everything = rows.select("doc_id", "t").unionByName(before.select("doc_id", "t"))
    groups = everything.groupBy("t").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "t").select("digest", "doc_id", F.unhex(F.sha2("t", 256)).alias("sha"), "keep_id", "group_size")
