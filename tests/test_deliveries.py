"""Late files, changed prompts, unusual headers and the plain report file. All rows are made up."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from panelbeam.operators.growth import growth_summary
from panelbeam.operators.order_stats import exact_median
from panelbeam.plans import jobs
from panelbeam.plans.commentary import answer_prompts
from panelbeam.plans.report import run_growth_report
from panelbeam.sources.csv import csv_file, read_written
from panelbeam.sources.tables import parquet_order
from panelbeam.streaming.upsert import UpsertTarget, merge_loads

FEED = (
    "country_name string, country_code string, indicator_name string, indicator_code string, "
    "year_text string, value_text string, source string, loaded_at timestamp"
)


def folder(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="panelbeam-t-"), name)


def test_a_second_file_of_a_merged_load_is_merged(spark):
    path, target = folder("feed"), folder("cells")
    found = []
    for name, year in (("b", "2001"), ("a", "2002")):
        row = ("Veridia", "VER", "n", "C", year, "1", name, datetime(2016, 1, 5))
        spark.createDataFrame([row], FEED).coalesce(1).write.mode("append").parquet(path)
        feed = spark.read.parquet(path).select("*", parquet_order())
        found.append(merge_loads(feed, UpsertTarget(spark, target)).count())
    assert found == [1, 2]


def test_a_changed_prompt_gets_its_own_answer(spark):
    store, schema = folder("answers"), "prompt_version string, indicator_code string, system_prompt string, context string"
    factory = lambda: lambda system, context: f"about {context}"
    for context in ("one", "two", "two"):
        prompts = spark.createDataFrame([("v", "A", "s", context)], schema)
        assert [r["response"] for r in answer_prompts(spark, prompts, factory, store).collect()] == [f"about {context}"]
    assert spark.read.parquet(store).count() == 2


def test_report_takes_dotted_headers_and_shows_ten_rows(spark, capfd):
    source, out = folder("wide.csv"), folder("report")
    with open(source, "w") as file:
        file.write("Country Name,Country Code,Indicator Name,Indicator Code,2001,2002,a.b\n")
        file.write("Veridia,VER,n,SE.ADT.LITR.ZS,50,60,x\n")
    rows = run_growth_report(spark, source, out).collect()
    assert [(r["country_name"], r["crescimento_percentual"]) for r in rows] == [("Veridia", 20.0)]
    assert "Veridia" in capfd.readouterr().out


def test_plain_file_keeps_empty_names_and_replaces_the_old_one(spark):
    path, schema = folder("out.csv"), "name string, n double"
    for rows in ([("", 1.0), (None, None)], [("", 2.0), ('a "b", c', None), (None, 3.0)]):
        csv_file(spark.createDataFrame(rows, schema).coalesce(1), path)
        assert os.path.isfile(path)
        assert [tuple(r) for r in read_written(spark, path, schema).collect()] == rows
    with open(path, "rb") as file:
        assert file.read().startswith(b"\xef\xbb\xbfname,n\n")


def test_opposite_infinities_give_null_and_not_nan(spark):
    inf = float("inf")
    values = spark.createDataFrame([("a", inf), ("a", -inf), ("b", 1.0)], "k string, v double")
    found = {r["k"]: r["m"] for r in exact_median(values, ["k"], "v", "m", "n").select("k", "m").collect()}
    assert found == {"a": None, "b": 1.0}
    panel = spark.createDataFrame(
        [("x", "C", 2001, inf), ("x", "C", 2002, inf)], "country_name string, indicator_code string, year int, value double"
    )
    assert growth_summary(panel, catalogue=None).first()["abs_growth"] is None


def test_window_growth_agrees_with_the_ranking(spark, small_dir):
    window = {(r[0], r[1]): r for r in jobs.growth_ranking_window(spark, small_dir, 1970, 2017).collect()}
    ranking = jobs.growth_ranking(spark, small_dir).where((F.col("first_period") == 1970) & (F.col("last_period") == 2017)).collect()
    assert ranking and len(window) == len(ranking)
    for r in ranking:
        w = window[r["country_name"], r["indicator_code"]]
        assert (w["start_value"], w["end_value"], w["abs_growth"], w["pct_growth"]) == tuple(r[4:8])
