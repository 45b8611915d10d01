"""Ready-to-run jobs over a folder of corpus tables, each a function of (spark, folder).

The folder holds ``documents``, ``pages``, ``labels``, ``embeddings`` and
``benchmark`` as ``<name>.parquet``. Every job reads its whole table. Tokenizer files come from
the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeam.llm import (
    divergence, exact_dedup, fluency, html_text, language, lexical, mixture, packing, simhash, token_files, toxicity, vector_search, warc,
)

#: Documents that score at least this much are toxic.
TOXIC = 0.7
#: Weights of the corpus mix: prose against tables, then languages, then equal sources.
MIX_WEIGHTS = {
    ("prose",): 9.0, ("tables",): 1.0,
    ("prose", "en"): 6.0, ("prose", "de"): 1.5, ("prose", "fr"): 1.5, ("prose", "es"): 1.0,
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as web archives and list what the archives hold.

    Equal pages are stored once, by the record with the largest id. One row for
    each page: size and SHA-1 of its payload, its record type, and the page that
    a revisit refers to.
    """
    pages = _table(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    chunks = warc.read_chunks(warc.write_archives(pages))
    return chunks.where("is_last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents drawn to the target weights, as many tokens as there are, with ``mix_epoch``."""
    bars = F.length("text") - F.length(F.replace("text", F.lit("|"), F.lit("")))
    levels = {
        "kind": F.when(bars * 40 > F.length("text"), "tables").otherwise("prose"),
        "lang": F.col("lang"), "source": F.col("source"),
    }
    return mixture.mix_sources(docs, levels, mixture.token_count(tokenizer_path()), MIX_WEIGHTS)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run reads in each epoch to meet the target weights."""
    return mix_documents(_table(spark, folder, "documents")).select("doc_id", "lang", "source", "mix_epoch")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, laid out as on the screen."""
    return html_text.render_pages(_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files and list the documents in them."""
    return token_files.read_token_files(token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_path()))


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's words fit their neighbours, by a model of the whole corpus."""
    numbered = fluency.number_words(_table(spark, folder, "documents"))
    return fluency.score_fluency(numbered, fluency.train_fluency(numbered))


def _held_out() -> Column:
    """The third of the documents whose labels are kept for measuring accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity``, learned from the labels that aren't held out."""
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels.where(~_held_out())))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from training."""
    scored = scored_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over three words and two bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every vector whose id is divisible by 50."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the words each one favours."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether it was held out from the samples of the languages."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify_languages(docs.select("doc_id", "text"), language.sample_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents whose words fit each benchmark item best."""
    return lexical.search(lexical.build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"))
