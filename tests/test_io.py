"""CSV scan and sink: quoting, null tokens, byte order mark, errors, round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from panelbeam.plans.jobs import growth_ranking, job_dir, synthetic_wide_panel
from panelbeam.plans.report import SUMMARY_SCHEMA, run_growth_report
from panelbeam.sources.csv import csv_file, csv_scan, csv_sink

# Made-up extract: quoted commas, doubled quotes, null tokens, padded cells,
# a line break inside a quoted field and a trailing free-text column.
EXTRACT = (
    "﻿Country Name,Country Code,Indicator Name,Indicator Code,2010,2011,Notes\n"
    '"Veridia, North",VRN,"Rate ""adult"", %",SE.ADT.LITR.ZS,70.5,NA,\n'
    'Calmora,CLM,Rate,SE.ADT.LITR.ZS, 71 ,..,"two\nlines"\n'
    ',,,,,,\n'
)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="panelbeam-io-")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_scan_reads_text_and_tokens(spark):
    rows = csv_scan(spark, _write(EXTRACT)).collect()
    assert rows[0]["Country Name"] == "Veridia, North"
    assert rows[0]["Indicator Name"] == 'Rate "adult", %'
    assert rows[0]["2011"] is None
    assert rows[1]["2010"] == " 71 " and rows[1]["Notes"] == "two\nlines"
    assert all(v is None for v in rows[2].asDict().values())


def test_files_with_line_breaks_in_fields_are_split(spark):
    # Made-up notes with line breaks, blank lines, commas and quotes; some are longer than a split.
    notes = ["plain", 'a\n"b",\n\nc', "", '"', '",\n"', "long\n" * 900, 'x","y\n']
    rows = [(f"n{i}", notes[i % len(notes)]) for i in range(400)]
    path = _write("\ufeffid,note,more\n" + "".join(f'{i},"{n.replace(chr(34), chr(34) * 2)}",\n' for i, n in rows))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = csv_scan(spark, path, with_order=True)
        assert found.rdd.getNumPartitions() > 50
        assert [(r["id"], r["note"] or "", r["more"]) for r in found.orderBy("_ord").collect()] == [(*r, None) for r in rows]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    # A quote inside an unquoted field is text, whatever the line breaks of other fields.
    odd = csv_scan(spark, _write('id,note\n1,5" pipe\n2,"two\nlines"\n3,6"\n')).collect()
    assert [tuple(r) for r in odd] == [("1", '5" pipe'), ("2", "two\nlines"), ("3", '6"')]


def test_scan_errors(spark):
    with pytest.raises(ValueError):
        csv_scan(spark, _write("a,2010,2010\nx,1,2\n"))
    with pytest.raises(AnalysisException):
        csv_scan(spark, "/nonexistent/panelbeam/extract.csv").collect()


def test_scan_header_only(spark):
    df = csv_scan(spark, _write("Country Name,Indicator Code,2010\n"))
    assert df.columns == ["Country Name", "Indicator Code", "2010"] and df.count() == 0


def test_report_from_csv_extract(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="panelbeam-rep-"), "summary")
    rows = run_growth_report(spark, _write(EXTRACT), out, show=False).collect()
    assert {r.country_name for r in rows} == {"Veridia, North", "Calmora"}
    part = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(part) == 1
    with open(os.path.join(out, part[0]), "rb") as fh:
        head = fh.read(64)
    assert head.startswith(b"\xef\xbb\xbfcountry_name,indicator_code,ano_inicial")


def test_sink_round_trip(spark, small_dir):
    summary = growth_ranking(spark, small_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="panelbeam-sink-"), "summary")
    csv_sink(summary, out, bom=True)
    back = spark.read.option("header", True).option("escape", '"').schema(SUMMARY_SCHEMA).csv(out)
    assert back.collect() == summary.collect()


def test_missing_report_input_raises_and_writes_nothing(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="panelbeam-miss-"), "summary")
    with pytest.raises(AnalysisException):
        run_growth_report(spark, "/nonexistent/panelbeam/extract.parquet", out, show=False)
    assert not os.path.exists(out)


def test_generated_extract_cleans_back(spark, small_dir):
    from panelbeam.plans.cleaning import clean_extract
    from panelbeam.plans.report import read_extract

    wide = synthetic_wide_panel(spark, small_dir)
    assert wide.where("y2012 is not null").count() == 0
    path = job_dir(spark, "synthetic_wide_panel", small_dir)
    clean = clean_extract(read_extract(spark, path, "csv"))
    got = {(r.country_code, r.indicator_code, r.year): r.value for r in clean.collect()}
    for r in wide.collect():
        vals = [r[f"y{y}"] for y in (2010, 2011, 2013, 2014, 2015)]
        assert got[(r.country_code, r.indicator_code, 2012)] == pytest.approx(sorted(vals)[2], abs=1e-12)
        for y, v in zip((2010, 2011, 2013, 2014, 2015), vals):
            assert got[(r.country_code, r.indicator_code, y)] == v


def test_sink_keeps_white_space_quotes_and_line_breaks(spark):
    # Made-up names with padding, quotes, commas and a line break.
    rows = [(" padded\t", 'say "hi", ok', "two\nlines", None, "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    out = os.path.join(tempfile.mkdtemp(prefix="panelbeam-ws-"), "t")
    csv_sink(df, out, single_file=True)
    back = csv_scan(spark, out).collect()[0]
    assert (back.a, back.b, back.c, back.d, back.e) == (" padded\t", 'say "hi", ok', "two\nlines", None, None)


def test_plain_files_are_split_and_others_read_whole(spark):
    head = "Country Name,Indicator Code,2010\n"
    plain = head + "".join(f'"Area, ""{i}""",I{i % 7},{i}\r\n' for i in range(20_000)) + "\n"
    broken = {"a line break": plain + '"two\nlines",I,1\n', "a stray quote": plain + '5" pipe,I,1\n', "a blank line": plain + "  \n"}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        table = csv_scan(spark, _write(plain), with_order=True)
        assert table.rdd.getNumPartitions() > 3
        rows = table.orderBy("_ord").select("Country Name", "Indicator Code", "2010").collect()
        assert [tuple(r) for r in rows] == [(f'Area, "{i}"', f"I{i % 7}", str(i)) for i in range(20_000)]
        for text in broken.values():
            assert csv_scan(spark, _write(text)).rdd.getNumPartitions() == 1
        assert csv_scan(spark, _write(broken["a line break"])).where("`Country Name` = 'two\nlines'").count() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_report_file_at_any_path(spark):
    folder = os.path.join(tempfile.mkdtemp(), "relatório 100% final")
    summary = spark.createDataFrame([("a", 1)], "name string, n int")
    for _ in range(2):  # the second run replaces the file
        csv_file(summary, f"{folder}/dados tratados.csv")
        with open(f"{folder}/dados tratados.csv", encoding="utf-8-sig") as file:
            assert file.read().split() == ["name,n", "a,1"]
