"""Per-sample delimited exports of corrected intensities.

Export files come as a binary file listing (path, modification_time, length,
content).  Each file is UTF-8 text with one header row; ``*.csv`` files are
comma-separated (CRLF allowed), others tab-separated, without quoting, and
``*.gz`` files are gzipped.  The header names the target level: a
``transcript_cluster`` column (preferred) or a ``probeset`` column, matched
ignoring case.

Gunzipping, splitting into lines and reading the header run in Arrow tasks
(one pass per file, lines emitted in bounded batches); parsing the fields of
every line is done by Spark expressions inside whole-stage code.

``parsed_files`` gives one table from that pass.  Rows, faults, file checks and
decisions (``good_rows``, ``faults``, ``file_check``, ``decisions``) all derive
from it, so a job that needs several of them writes it once and decodes no file twice.
"""

from __future__ import annotations

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .cel import GZIP_MAGIC, inflate
from ..schema import INTENSITY, PROBE, PROBESET, SAMPLE, TRANSCRIPT_CLUSTER

EXPORT_ROW_COLUMNS = ["file", SAMPLE, PROBE, "target_level", "target", INTENSITY]


LINES_PER_BATCH = 1 << 16

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sep", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("n_fields", T.IntegerType()),
    T.StructField("i_sample", T.IntegerType()),
    T.StructField("i_probe", T.IntegerType()),
    T.StructField("i_target", T.IntegerType()),
    T.StructField("i_value", T.IntegerType()),
    T.StructField("pos", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("last_cut", T.BooleanType()),
    T.StructField("damaged", T.BooleanType()),
])


def _text(path: str, content: bytes | None) -> tuple[str, bool]:
    """A file's text, and whether a gzip file is damaged or cut short (then the text is what could be read)."""
    data, whole = content or b"", True
    if path.endswith(".gz"):
        data, whole = inflate(data) if data.startswith(GZIP_MAGIC) else (b"", False)
    return data.decode("utf-8", "replace"), not whole


def header_facts(path: str, header: str | None) -> dict:
    """Separator, lower-cased names, target level and 1-based field positions (0 if absent)."""
    sep = "," if path.removesuffix(".gz").endswith(".csv") else "\t"
    names = [n.strip().lower() for n in header.split(sep)] if header is not None else []
    level = TRANSCRIPT_CLUSTER if TRANSCRIPT_CLUSTER in names else (PROBESET if PROBESET in names else None)

    def at(name):
        return names.index(name) + 1 if name in names else 0
    return {"sep": sep, "header": header, "level": level, "n_fields": len(names) if header is not None else None,
            "i_sample": at(SAMPLE), "i_probe": at(PROBE), "i_target": at(level) if level else 0,
            "i_value": at(INTENSITY)}


def _line_batches(batches):
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(LINE_SCHEMA)
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            text, damaged = _text(path, contents[i].as_py())
            parts = text.split("\n")
            header = parts[0].removesuffix("\r") if text else None
            facts = header_facts(path, header)
            n = len(parts)
            for lo in range(0, n, LINES_PER_BATCH):
                hi = min(n, lo + LINES_PER_BATCH)
                raw = parts[lo:hi]
                k = hi - lo
                cols = {key: [val] * k for key, val in facts.items()}
                cols["path"] = [path] * k
                cols["damaged"] = [damaged] * k
                cols["pos"] = list(range(lo, hi))
                cols["line"] = [r.removesuffix("\r") for r in raw]
                cols["last_cut"] = [j == n - 1 and r != "" for j, r in zip(range(lo, hi), raw)]
                yield pa.RecordBatch.from_pydict({f.name: cols[f.name] for f in LINE_SCHEMA.fields}, schema=schema)


def _strip_gz(path):
    return F.when(path.endswith(".gz"), F.expr("substring(path, 1, length(path) - 3)")).otherwise(path)


def export_lines(files: DataFrame) -> DataFrame:
    """One row per line of every export file, with the file's header facts.

    Columns: path, pos (0 = header), line (without line end), last_cut (the
    file's last line has no line end), damaged (a gzip file that is not whole), sep, n_fields, level and the positions
    of the sample, probe, target and intensity fields (1-based, 0 if absent).
    Gunzipping and splitting into lines happen in one Arrow task per batch of
    files, emitting lines in bounded batches, so a large file never becomes one
    huge row.
    """
    return files.select("path", "content").mapInArrow(_line_batches, LINE_SCHEMA)


def parsed_files(files: DataFrame) -> DataFrame:
    """One row per file header (``pos`` 0) and per non-empty data line, with its fields and their ``fault`` (null if good).

    Every file has its header row, also an empty one (then ``header`` is null).
    """
    lines = export_lines(files).where((F.col("pos") == 0) | (F.col("line") != ""))
    lines = lines.withColumn("fields", F.split(F.col("line"), F.when(F.col("sep") == ",", ",").otherwise("\t"), -1))

    def field(i):
        return F.when(F.col(i) > 0, F.try_element_at("fields", F.col(i).cast("int")))

    probe = F.expr("try_cast(trim(try_element_at(fields, cast(nullif(i_probe, 0) AS INT))) AS BIGINT)")
    raw_value = F.trim(field("i_value"))
    null_value = raw_value.isNull() | (raw_value == "") | (raw_value == "NA")
    value = F.when(~null_value, F.expr("try_cast(trim(try_element_at(fields, cast(nullif(i_value, 0) AS INT))) AS DOUBLE)"))
    fault = F.when(F.col("last_cut"), "no_line_end").when(probe.isNull(), "bad_probe") \
        .when(F.size("fields") != F.col("n_fields"), "field_count")
    data = F.col("pos") > 0
    return lines.select(
        "path", "level", "damaged", "pos", F.when(~data, F.col("header")).alias("header"), F.when(data, fault).alias("fault"),
        F.when(data, field("i_sample")).alias(SAMPLE), F.when(data, probe).alias(PROBE), F.when(data, field("i_target")).alias("target"),
        F.when(data, value).alias(INTENSITY), F.when(data, null_value).alias("null_value"))


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of every good data line of files with a target level; duplicates kept."""
    return parsed.where("pos > 0 AND fault IS NULL AND level IS NOT NULL") \
        .select(F.col("path").alias("file"), SAMPLE, PROBE, F.col("level").alias("target_level"), "target", INTENSITY)


def faults(parsed: DataFrame) -> DataFrame:
    """What could not be parsed: path, line number (1 = first data line; null for a whole file), reason.

    A line with reason ``bad_intensity`` still gives a row, with a null value.
    """
    reason = F.when(F.col("pos") > 0, F.coalesce("fault", F.when(F.col(INTENSITY).isNull() & ~F.col("null_value"), "bad_intensity"))) \
        .when(F.col("damaged"), "bad_gzip").when(F.col("level").isNull(), "no_target_column")
    return parsed.select("path", F.when(F.col("pos") > 0, F.col("pos")).alias("line_number"), reason.alias("reason")).where("reason IS NOT NULL")


def file_check(parsed: DataFrame) -> DataFrame:
    """Per file: compression, separator, target level, data and bad line counts, nulls, samples, damaged, valid."""
    good = F.col("fault").isNull() & (F.col("pos") > 0)
    plain = _strip_gz(F.col("path"))
    return parsed.groupBy("path").agg(
        F.max("level").alias("target_level"), F.count_if(F.col("pos") > 0).alias("data_lines"),
        F.count("fault").alias("bad_lines"), F.count_if(good & F.col("null_value")).alias("null_values"),
        F.countDistinct(F.when(good, F.col(SAMPLE))).alias("samples"), F.bool_or("damaged").alias("damaged")) \
        .select("path", F.col("path").endswith(".gz").alias("compressed"),
                F.when(plain.endswith(".csv"), "comma").otherwise("tab").alias("separator"), "target_level", "data_lines", "bad_lines",
                "null_values", "samples", "damaged",
                (F.col("target_level").isNotNull() & (F.col("bad_lines") == 0) & ~F.col("damaged")).alias("valid"))


def decisions(parsed: DataFrame) -> DataFrame:
    """Per file: its target level, and why it can't be converted as a whole (null if it can)."""
    reason = F.when(F.bool_or("damaged"), "bad_gzip").when(F.max("level").isNull(), "no_target_column") \
        .when(F.count("fault") > 0, "bad_lines")
    return parsed.groupBy("path").agg(F.max("level").alias("target_level"), reason.alias("reason"))


def read_exports(files: DataFrame) -> DataFrame:
    """``good_rows`` of export files."""
    return good_rows(parsed_files(files))


def bad_lines(files: DataFrame) -> DataFrame:
    """``faults`` of export files that concern a line."""
    return faults(parsed_files(files)).where("line_number IS NOT NULL")


def infer_target_level(files: DataFrame) -> DataFrame:
    """Per file: path, level from the header names, and the header line as read."""
    return export_lines(files).where(F.col("pos") == 0).select("path", "level", "header")


def export_file_check(files: DataFrame) -> DataFrame:
    """``file_check`` of export files, without ``damaged``."""
    return file_check(parsed_files(files)).drop("damaged")


def accepted_files(files: DataFrame) -> DataFrame:
    """``decisions`` on export files."""
    return decisions(parsed_files(files))
