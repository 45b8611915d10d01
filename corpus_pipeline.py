"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those that
go on; the last returns packed sequences. ``run`` applies them in order and
stores what lies between as Parquet in the shared folder. Every stage takes an
empty table, null and very long texts, repeated rows and further columns of any
name; a null text is treated like an empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeam.llm import exact_dedup, jobs, packing, simhash
from panelbeam.llm.storage import new_folder
from panelbeam.session import materialize
from panelbeam.sources.tables import ORDER_COL, with_parquet_order

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Bytes of documents that Spark hands to a Python worker at once. Both sides hold a batch several times over.
BATCH_BYTES = 4 << 20


def _in_small_batches(stage: Stage) -> Stage:
    """``stage`` with small batches between Spark and Python; the session keeps them, as the result is read later."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return run_stage


@_in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    return jobs.scored_documents(whole, labels).where(F.col("toxicity") < jobs.TOXIC).select("document.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """``document`` (all columns), ``text`` and ``_ord``, a number that tells apart even equal rows without an id."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = materialize(docs, "documents")
    return with_parquet_order(docs.select(F.struct(*docs.columns).alias("document"), "text"))


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose number isn't the ``doc_id`` of a ``dropped`` row."""
    dropped = materialize(dropped.select(F.col("doc_id").alias(ORDER_COL)), "dropped")
    return numbered.join(dropped, ORDER_COL, "left_anti").select("document.*")


@_in_small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group with equal texts; null and empty texts are equal."""
    numbered = _numbered(docs)
    return _without(numbered, exact_dedup.exact_duplicates(numbered, id_col=ORDER_COL).where("not kept"))


@_in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group; texts without words form one group."""
    numbered = _numbered(docs)
    return _without(numbered, simhash.near_duplicates(numbered, id_col=ORDER_COL).where("doc_id <> component_id"))


@_in_small_batches
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by target weights; one that several epochs read appears once for each."""
    return jobs.mix_documents(docs).select(*docs.columns)


@_in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = new_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}-{name}")
        docs = spark.read.parquet(f"{folder}/{i}-{name}")
    return docs
