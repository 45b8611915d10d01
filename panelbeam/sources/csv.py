"""CSV extracts in and out: every column read as text, null tokens as missing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelbeam.functions.text import NULL_TOKENS
from panelbeam.sources.tables import ORDER_COL, file_order
from panelbeam.streaming.store import remove_own, replace_file

BOM = "\ufeff"
# A record whose quotes all open, double or close a quoted field.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def _header(spark: SparkSession, path: str) -> list[str]:
    """Field names of the first header line, read as a one-row DataFrame."""
    first = (
        spark.read.option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
        .first()
    )
    if first is None:
        return []
    names = ["" if x is None else x for x in first]
    if names and names[0].startswith(BOM):
        names[0] = names[0][len(BOM):]
    return names


def _quotes() -> Column:
    """Number of quotes in a line."""
    return F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))


def _one_line_per_record(spark: SparkSession, path: str) -> bool:
    """Whether no field spans lines, so that files can be split at any line.

    The first line of such a field has an odd number of quotes. Lines that the
    two ways of reading may take differently (blank but for spaces, or with a
    carriage return inside) count as well.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    unsafe = (_quotes() % 2 == 1) | F.regexp_like("value", F.lit(r"^[^\S\r]+\r?$|\r."))
    return lines.where(unsafe).isEmpty()


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to records; ``continues`` and ``unfinished`` mark those cut by the start or end of a split."""
    split, row, continues, inside, held = None, 0, False, False, []

    def table(found: list[tuple]) -> pa.RecordBatch:
        kinds = {"file": pa.string(), "block": pa.int64(), "row": pa.int64(), "continues": pa.bool_(), "unfinished": pa.bool_(), "text": pa.string()}
        columns = zip(*found) if found else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    for batch in batches:
        found = []
        for file, block, starts_inside, odd, line in zip(*[c.to_pylist() for c in batch.columns]):
            if (file, block) != split:
                if held:
                    found.append((*split, row, continues, True, "\n".join(held)))
                split, row, continues, inside, held = (file, block), 0, starts_inside, starts_inside, []
            held.append(line)
            inside ^= odd
            if not inside:
                found.append((file, block, row, continues, False, "\n".join(held)))
                row, continues, held = row + 1, False, []
        yield table(found)
    if held:
        yield table([(*split, row, continues, True, "\n".join(held))])


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Each record's ``text`` with its ``file``, ``block`` and ``row``, read in splits although fields span lines.

    A line break ends a record unless an odd number of quotes stands before it.
    Quotes are counted by split first, which tells how each split begins; the few records
    cut by the end of a split are put together afterwards.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value",
        (_quotes() % 2 == 1).alias("odd"),
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "block").agg(F.count_if("odd").alias("n"))
    splits = splits.select("file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))
    placed = lines.join(F.broadcast(splits), ["file", "block"]).select("file", "block", "inside", "odd", "value")
    found = placed.mapInArrow(_join_lines, "file string, block long, row long, continues boolean, unfinished boolean, text string")
    cut = F.col("continues") | F.col("unfinished")
    # At most two pieces for each split.
    order = Window.partitionBy("file").orderBy("block", "row")
    pieces = found.where(cut).withColumn("record", F.count_if(~F.col("continues")).over(order))
    whole = pieces.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("block", "row", "text"))).alias("parts")).select(
        "file", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["row"].alias("row"), F.array_join("parts.text", "\n").alias("text")
    )
    return found.where(~cut).select("file", "block", "row", "text").unionByName(whole)


def _can_split(records: DataFrame) -> bool:
    """Whether quotes tell where records end, and all files have the same header on one line."""
    text, first = F.col("text"), (F.col("block") == 0) & (F.col("row") == 0)
    plain = F.regexp_like(text, F.lit(_WELL_FORMED)) & ~F.contains(text, F.lit("\r"))
    header = F.when(first, F.ltrim(text, F.lit(BOM)))
    seen = records.agg(F.bool_and(plain).alias("plain"), F.min(header).alias("one"), F.max(header).alias("other")).first()
    return bool(seen["plain"] and seen["one"] and seen["one"] == seen["other"] and "\n" not in seen["one"])


def csv_scan(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    with_order: bool = False,
) -> DataFrame:
    """Read a headered, quoted UTF-8 CSV with every column as text.

    Fields equal to a null token become null; other fields keep their exact
    text with doubled quotes undone. Quoted fields may span lines. Large files
    are split over many tasks, except those with such fields that also hold
    carriage returns or stray quotes. A missing
    path raises Spark's path-not-found error, and a header that names a
    column twice raises ``ValueError`` (Spark would rename the copies, and a
    renamed year column would pass for a real one). A header-only file gives
    no rows and the full schema. ``with_order`` adds the file-order column.
    """
    names = _header(spark, path)
    whole = names and _one_line_per_record(spark, path)
    seen: set[str] = set()
    repeated = sorted({n for n in names if n in seen or seen.add(n)})
    if repeated:
        raise ValueError(f"repeated column names in {path}: {repeated}")
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    options = {"escape": '"', "encoding": "UTF-8", "mode": "PERMISSIVE", "multiLine": not whole}
    tokens = list(null_tokens)
    cols = [F.when(~F.col(f"`{n}`").isin(*tokens), F.col(f"`{n}`")).alias(n) for n in names]
    if names and not whole and _can_split(records := _records(spark, path)):
        rows = records.where("(block > 0 or row > 0) and text <> ''")
        place = F.struct("file", "block", "row").alias(ORDER_COL)
        parsed = rows.select(F.from_csv("text", schema, {k: str(v) for k, v in options.items()}).alias("_fields"), place)
        fields = [F.col("_fields")[n].alias(n) for n in names]
        df = parsed.select(*fields, ORDER_COL)
        return df.select(*cols, ORDER_COL) if with_order else df.select(*cols)
    reader = spark.read.options(header=True, enforceSchema=False, **options)
    df = reader.schema(schema).csv(path) if names else reader.csv(path)
    if with_order:
        cols.append(file_order())
    return df.select(*cols)


def csv_sink(df: DataFrame, path: str, bom: bool = False, single_file: bool = False) -> None:
    """Write ``df`` as CSV at ``path``, replacing what was there.

    The output has a header, no index column and empty fields for nulls, and
    quotes fields holding a comma, quote or line break. By default it is a
    folder of part files written in parallel. ``single_file`` (implied by
    ``bom``) makes the folder hold exactly one data file whose rows keep
    ``df``'s order; that file is written by one task, which suits a summary
    with one row per series, not a full panel. ``bom`` starts the file with a UTF-8 byte order
    mark, as spreadsheet tools expect.
    """
    writer_df = df
    if bom:
        single_file = True
        first = df.columns[0]
        writer_df = df.withColumnRenamed(first, BOM + first)
    options = {
        "header": True,
        "escape": '"',
        "quote": '"',
        "nullValue": "",
        "emptyValue": '""',
        # The writer trims text by default; fields must keep their white space.
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    if not single_file:
        writer_df.write.mode("overwrite").options(**options).csv(path)
        return
    writer_df.coalesce(1).write.mode("overwrite").options(**options).csv(path)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read what ``csv_sink`` or ``csv_file`` wrote; empty texts stay apart from nulls."""
    # Unquoted empty fields are null, and no text can equal the marker.
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", "\u0001")
    return reader.schema(schema).csv(path)


def csv_file(df: DataFrame, path: str) -> None:
    """Write ``df``, a summary, as one plain CSV file at exactly ``path``, with a byte order mark.

    The file is complete before it takes the place of an earlier one, which
    stays as it was if the run fails.
    """
    spark = df.sparkSession
    parts = f"{path}-{uuid.uuid4().hex}"
    csv_sink(df, parts, bom=True)
    replace_file(spark, unquote(spark.read.text(parts).inputFiles()[0]), path)  # Spark names it as an encoded URI
    remove_own(spark, parts)
