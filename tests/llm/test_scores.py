"""Learned scores on held-out rows, and the mix of sources. Insults and disguises are made up for the tests."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelbeam.llm import fluency, jobs, mixture, toxicity

WORDS = "the small cat and a large dog run over green hills while idiot moron people talk about stupid things".split()


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(0)
    clean = [w for w in WORDS if w not in ("idiot", "moron", "stupid")]
    rows = []
    for i in range(400):
        text = list(rng.choice(clean, 30))
        if i % 4 == 0:
            text[5], text[20] = rng.choice(["idiot", "moron", "stupid"], 2)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(2)


def test_disguised_insults_score_like_plain_ones(spark, corpus, odd_docs, no_docs):
    model = toxicity.train_toxicity(corpus.drop("toxic"), corpus.select("doc_id", "toxic"))
    texts = ["you 1d10t", "a m o r o n", "so stuuuupid", "s.t.u.p.i.d", "the cat and the dog", "1234 hills", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(frame, model).collect()}
    assert min(found[i] for i in range(4)) > 0.5 > max(found[i] for i in range(4, 8))
    assert found[6] == found[7]
    assert toxicity.score_toxicity(odd_docs, model).where("toxicity between 0 and 1").count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_shuffled_words_are_less_fluent(spark, odd_docs, no_docs):
    line = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(i, " ".join([line] * 40)) for i in range(600)] + [(9999, "ten one eight two nine four three seven six five")], "doc_id long, text string")
    numbered = fluency.number_words(docs)
    found = {r["doc_id"]: r for r in fluency.score_fluency(numbered, fluency.train_fluency(numbered, rounds=3, stride=3)).collect()}
    assert found[0]["n_words"] == 400 and found[0]["mean_log_likelihood"] > found[9999]["mean_log_likelihood"] + 1
    numbered = fluency.number_words(odd_docs)
    odd = fluency.score_fluency(numbered, fluency.train_fluency(numbered)).collect()
    assert len(odd) == odd_docs.count() and {r["log_likelihood"] for r in odd if not r["n_words"]} == {0.0}
    numbered = fluency.number_words(no_docs)
    assert fluency.score_fluency(numbered, fluency.train_fluency(numbered)).count() == 0


def test_each_disguise_is_seen_through(spark, corpus):
    model = toxicity.train_toxicity(corpus.drop("toxic"), corpus.select("doc_id", "toxic"))
    # Disguises made up for the test: leading and final signs, one separator, double letters, wide spacing.
    texts = ["!diot", "|diot", "s+upid", "+he idio+", "i.diot", "st-upid", "iidiot", "moroon", "i  d  i  o  t", "m\to\nr o n", "! d i o t"]
    plain = ["the small green hills", "+he small", "gr33n hills!", "a  l a r g e  dog", "cat-and-dog", "1234"]
    frame = spark.createDataFrame(list(enumerate(texts + plain)), "doc_id long, text string")
    found = {(texts + plain)[r["doc_id"]]: r["toxicity"] > 0.5 for r in toxicity.score_toxicity(frame, model).collect()}
    assert found == dict.fromkeys(texts, True) | dict.fromkeys(plain, False)


def test_made_up_words_are_less_fluent_than_prose(spark):
    # The words of random letters are made up for the test; most are too rare for a number of their own.
    rng = np.random.default_rng(1)
    garbled = [" ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 8)) for _ in range(200)) for _ in range(100)]
    prose = [" ".join(rng.choice(WORDS, 200)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(prose + garbled)), "doc_id long, text string")
    numbered = fluency.number_words(docs)
    found = {r["doc_id"]: r["mean_log_likelihood"] for r in fluency.score_fluency(numbered, fluency.train_fluency(numbered)).collect()}
    assert min(found[i] for i in range(100)) > max(found[i] for i in range(100, 200))


def test_words_at_all_places_are_learned(spark):
    docs = spark.createDataFrame([(i, " ".join(["one two three four five six seven eight"] * 40)) for i in range(600)], "doc_id long, text string")
    numbered = fluency.number_words(docs)
    found = fluency.score_fluency(numbered, fluency.train_fluency(numbered)).first()
    assert found["n_words"] == 320 and found["mean_log_likelihood"] > -1


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", None, 1000)], "k string, l string, tokens long")
    found = mixture.allocate(leaves, ["k", "l"], {("a",): 3.0}, 400, 1).collect()
    assert {(r["k"], r["l"]): round(r["share"]) for r in found} == {("a", "x"): 10, ("a", "y"): 290, ("b", "x"): 50, ("b", None): 50}
    found = mixture.allocate(leaves, ["k", "l"], {("a",): 3.0}, 2000, 1).collect()
    assert {(r["k"], r["l"]): round(r["share"]) for r in found} == {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 495, ("b", None): 495}


def test_selected_tokens_meet_the_shares(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "ab"[i % 10 == 0]) for i in range(2000)], "doc_id long, text string, source string")
    words = F.size(F.split(F.trim("text"), " ")).cast("long")
    mixed = mixture.mix_sources(docs, {"s": F.col("source")}, words, {("a",): 1.0, ("b",): 1.0}, budget=4000).collect()
    taken, epochs = defaultdict(int), defaultdict(set)
    for r in mixed:
        taken[r["source"]] += len(r["text"].split())
        epochs[r["doc_id"]].add(r["mix_epoch"])
    assert 2000 <= taken["a"] < 2007 and 2000 <= taken["b"] < 2007
    assert sum(map(len, epochs.values())) == len(mixed)
    assert {c for c in jobs.mix_documents(odd_docs).columns} == {*odd_docs.columns, "mix_epoch"}
    assert jobs.mix_documents(odd_docs).count() > 0 and jobs.mix_documents(no_docs).count() == 0


def test_pipeline_keeps_one_clean_copy(spark, small_dir):
    import corpus_pipeline

    pieces = corpus_pipeline.run(spark, small_dir)
    near = {r["doc_id"]: r["component_id"] for r in jobs.near_duplicate_groups(spark, small_dir).collect()}
    kept = [r["doc_id"] for r in pieces.select("doc_id").distinct().collect()]
    assert kept and len({near[i] for i in kept}) == len(kept)


def test_stages_take_odd_documents(spark, small_dir, odd_docs, no_docs, odd_rows):
    import corpus_pipeline

    # Columns named like those that the stages make themselves.
    clashing = odd_docs.select("*", F.lit("a").alias("toxicity"), F.lit("b").alias("_ord"), F.lit("c").alias("mix_epoch"), F.lit("d").alias("document"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, small_dir).isEmpty()
        kept = stage(spark, clashing, small_dir)
        if name != "packing":
            assert kept.columns == clashing.columns and {r["_ord"] for r in kept.collect()} == {"b"}
        if name == "exact_dedup":
            texts = [" ".join(re.split("[\x20\x09-\x0d]+", r["text"] or "")) for r in kept.collect()]
            assert len(texts) == len(set(texts)) == len({" ".join(re.split("[\x20\x09-\x0d]+", t or "")) for _, t in odd_rows})


def test_a_mix_can_be_mixed_again(spark):
    docs = spark.createDataFrame([(i, f"text {i}", i % 2, i, i) for i in range(40)], "doc_id long, text string, mix_stop int, mix_epochs int, row_key long")
    levels, words = {"kind": F.col("mix_stop").cast("string")}, F.size(F.split("text", " ")).cast("long")
    mixed = mixture.mix_sources(docs, levels, words, {("1",): 3.0})
    again = mixture.mix_sources(mixed, levels, words, {})
    assert again.columns == mixed.columns == [*docs.columns, "mix_epoch"]
    assert {r["doc_id"] % 2 == r["mix_stop"] for r in again.collect()} == {True}


def test_stages_hand_texts_to_python_in_small_batches(spark):
    import corpus_pipeline

    # Texts made up for the test, 20 MB in all.
    docs = spark.range(200, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    corpus_pipeline.pack(spark, docs, "")
    assert docs.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 5_000_000
