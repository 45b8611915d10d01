"""Commentary jobs: a stored prompt table and resumable batch generation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelbeam.operators.insights import GENERATION_SCHEMA, BatchModel, Model, build_prompts, generate_text, render_context
from panelbeam.streaming.store import path_exists

PROMPT_KEYS = ["prompt_version", "indicator_code"]


def write_prompt_table(
    spark: SparkSession,
    summary: DataFrame,
    prompt_versions: DataFrame,
    destination: str,
    version: str | None = None,
    max_rows: int = 10,
) -> DataFrame:
    """Render one context per indicator, pair it with a system prompt and store it.

    The table at ``destination`` is replaced as a whole, so a rerun after a
    stop leaves exactly one row per indicator. Returns the stored table.
    """
    prompts = build_prompts(render_context(summary, max_rows=max_rows), prompt_versions, version)
    prompts.write.mode("overwrite").parquet(destination)
    return spark.read.parquet(destination)


def answer_prompts(
    spark: SparkSession,
    prompts: DataFrame,
    model_factory: Callable[[], Model | BatchModel],
    store: str,
    batch_size: int | None = None,
) -> DataFrame:
    """Answer every prompt that has no stored answer, append, and return the answers.

    Answers (and per-row failures) are written before anything reads them,
    so retried tasks or a rerun never call the model twice for a stored
    prompt: a rerun only answers prompts missing from ``store``. An answer
    belongs to the exact prompt text, so a changed context is asked anew.
    ``batch_size`` asks for many answers at a time, as in ``generate_text``.
    Returns one stored row per prompt row.
    """
    text = F.sha2(F.to_json(F.struct("system_prompt", "context")), 256)
    asked = prompts.withColumn("prompt_hash", text)
    keys, columns = [*PROMPT_KEYS, "prompt_hash"], StructType([*GENERATION_SCHEMA, StructField("prompt_hash", StringType())])
    todo = asked
    if path_exists(spark, store):
        done = spark.read.schema(columns).parquet(store).select(*keys)
        todo = asked.join(done, keys, "left_anti")
    if not todo.isEmpty():
        answers = generate_text(todo, model_factory, batch_size).join(todo.select(*keys), PROMPT_KEYS)
        answers.select(*columns.names).write.mode("append").parquet(store)
    stored = spark.read.schema(columns).parquet(store)
    return stored.join(asked.select(*keys), keys, "left_semi").select(*GENERATION_SCHEMA.names)
