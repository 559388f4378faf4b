"""Jobs over delivered per-sample export files: parse, check, convert, normalize, merge.

Functions named after a job take ``(spark, data_dir)``; the ``*_from`` helpers
take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import normalize as norm
from ..operators import polish
from ..operators import quality
from ..schema import INTENSITY, NORMALIZED, PROBE, PROBESET, SAMPLE, TRANSCRIPT_CLUSTER, VALUE
from ..session import path_exists, scratch_path
from ..sources import exports as ex
from ..sources.cel import basename
from ..sources.tables import read_corrected, read_table, table_path
from . import jobs, outputs

LEVELS = (TRANSCRIPT_CLUSTER, PROBESET)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def decoded(files: DataFrame) -> DataFrame:
    """The parsed files, written once in the checkpoint folder: whatever a job derives from them, each file is decoded once."""
    spark = files.sparkSession
    path = scratch_path(spark, "parsed_exports")
    ex.parsed_files(files).write.parquet(path)
    return spark.read.parquet(path)


def read_exports(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Typed rows of the per-sample export files, target level taken from each file's header.

    Lines that could not be parsed, files without a target column and damaged
    gzip files are written to ``report_path`` (a fresh folder under the
    checkpoint folder by default) with their reason.
    """
    parsed = decoded(_files(spark, data_dir))
    jobs.write_parquet(ex.faults(parsed), report_path or scratch_path(spark, "export_report"))
    return ex.good_rows(parsed)


def export_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of each export file: separator, header, target level, line counts and malformed lines."""
    return ex.export_file_check(_files(spark, data_dir))


def infer_target_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file, its target level from the header names (null when neither target column exists)."""
    return ex.infer_target_level(_files(spark, data_dir))


# --- conversion ------------------------------------------------------------

def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Rows of files accepted as a whole: a target column, no bad line, not damaged."""
    rejected = ex.decisions(parsed).where("reason IS NOT NULL").select(F.col("path").alias("file"))
    return ex.good_rows(parsed).join(rejected, "file", "left_anti")


def converted_rows(files: DataFrame) -> DataFrame:
    """``accepted_rows`` of export files."""
    return accepted_rows(decoded(files))


def output_name(path):
    """An output's name: the file's basename, and a mark of its whole path that sets namesakes apart."""
    return F.concat(F.substring_index(path, "/", -1), F.lit("-"), F.left(F.sha2(path, 256), F.lit(12)), F.lit(".parquet"))


def convert_exports_from(spark: SparkSession, files: DataFrame, output_dir: str, rejects_path: str) -> DataFrame:
    """Convert accepted export files to one Parquet output each, also those without a data row.

    Files whose output already exists in ``output_dir`` are skipped; rejected
    files are written to ``rejects_path`` with their reason, unless an earlier
    run has completed that table.  Returns the rows of every accepted file.
    """
    parsed = decoded(files)
    decided = ex.decisions(parsed)
    if not path_exists(spark, rejects_path.rstrip("/") + "/_SUCCESS"):
        decided.where("reason IS NOT NULL").select("path", "reason").write.mode("append").parquet(rejects_path)
    done = outputs.finished_outputs(spark, output_dir).select(basename().alias("_output"))
    todo = decided.where("reason IS NULL").select(F.col("path").alias("file"), output_name(F.col("path")).alias("_output")) \
        .join(done, "_output", "left_anti")
    rows = accepted_rows(parsed)
    # Each file's own row makes its output exist, whether or not data rows follow.
    heads = todo.select("file", "_output", F.lit(False).alias("_data"))
    outputs.write_outputs(rows.join(todo, "file").withColumn("_data", F.lit(True)).unionByName(heads, allowMissingColumns=True),
                          "_output", output_dir, "_data")
    return rows


def convert_exports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Convert accepted export files to one Parquet output each; rejected files are reported with a reason."""
    base = output_dir or scratch_path(spark, "converted")
    return convert_exports_from(spark, _files(spark, data_dir), base, base.rstrip("/") + "_rejected")


# --- normalization and summarization per level ------------------------------

def normalize_exports_from(rows: DataFrame) -> DataFrame:
    """Quantile-normalize export rows separately for each target level (a fixed set of two)."""
    parts = []
    for level in LEVELS:
        sub = rows.where(F.col("target_level") == level).select(SAMPLE, PROBE, "target", INTENSITY)
        n = norm.quantile_normalize(sub, "target", tiebreak=(PROBE, "target"))
        parts.append(n.select(F.lit(level).alias("target_level"), SAMPLE, PROBE, "target", NORMALIZED))
    return parts[0].unionByName(parts[1])


def normalize_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile normalization of the exported samples, separately per target level."""
    return normalize_exports_from(ex.good_rows(decoded(_files(spark, data_dir))))


def summarize_exports_from(rows: DataFrame) -> DataFrame:
    """Per level: normalize, then log2 and median polish per target and sample."""
    parts = []
    for level in LEVELS:
        sub = rows.where(F.col("target_level") == level).select(SAMPLE, PROBE, "target", INTENSITY)
        n = norm.quantile_normalize(sub, "target", tiebreak=(PROBE, "target"))
        e = polish.summarize(n, "target", NORMALIZED)
        parts.append(e.select(F.lit(level).alias("target_level"), "target", SAMPLE, VALUE))
    return parts[0].unionByName(parts[1])


def summarize_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalization and median polish of the exported samples, separately per target level."""
    return summarize_exports_from(ex.good_rows(decoded(_files(spark, data_dir))))


# --- merging into the corrected store ----------------------------------------

STORE_COLUMNS = [SAMPLE, PROBE, TRANSCRIPT_CLUSTER, INTENSITY]


def store_rows(store: DataFrame) -> DataFrame:
    """The cluster-level store: exact repeats once, non-null cluster, four columns."""
    return quality.dedupe(store).where(F.col(TRANSCRIPT_CLUSTER).isNotNull()).select(*STORE_COLUMNS)


def cluster_rows(export_rows: DataFrame) -> DataFrame:
    """Export rows at cluster level, with the store's columns."""
    return export_rows.where(F.col("target_level") == TRANSCRIPT_CLUSTER).select(
        SAMPLE, PROBE, F.col("target").alias(TRANSCRIPT_CLUSTER), INTENSITY)


def first_deliveries(export_rows: DataFrame, files: DataFrame, known: DataFrame) -> DataFrame:
    """Samples not in ``known``, each with the ``file`` that brought it first (ties: smaller path)."""
    arrival = files.select(F.col("path").alias("file"), "modification_time")
    return export_rows.select(SAMPLE, "file").distinct().join(arrival, "file") \
        .groupBy(SAMPLE).agg(F.min(F.struct("modification_time", "file")).alias("_first")) \
        .select(SAMPLE, F.col("_first.file").alias("file")).join(known.select(SAMPLE).distinct(), SAMPLE, "left_anti")


def new_export_rows(store: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Cluster-level export rows of samples not yet in the store (first delivery wins)."""
    return cluster_rows(export_rows).join(store.select(SAMPLE).distinct(), SAMPLE, "left_anti")


def merge_from(store: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Store rows (source 'store') plus whole new export samples (source 'export')."""
    s = store_rows(store).withColumn("source", F.lit("store"))
    return s.unionByName(new_export_rows(s, export_rows).withColumn("source", F.lit("export")))


def append_new_samples(spark: SparkSession, store_path: str, export_rows: DataFrame) -> DataFrame:
    """Append export samples absent from the store at ``store_path``; existing samples stay untouched.

    A second run finds every sample present and appends nothing.
    """
    store = spark.read.parquet(store_path)
    new = new_export_rows(store, export_rows).withColumn("source", F.lit("export"))
    new.write.mode("append").parquet(store_path)
    return spark.read.parquet(store_path)


def merge_exports_into_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Build the cluster-level store from the delivered rows, then append the new export samples."""
    path = store_path or scratch_path(spark, "store")
    if not path_exists(spark, path):
        base = store_rows(read_corrected(spark, table_path(data_dir, "corrected_probes")))
        jobs.write_parquet(base.withColumn("source", F.lit("store")), path)
    return append_new_samples(spark, path, ex.read_exports(_files(spark, data_dir)))


def summarize_merged_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renormalize and resummarize all samples after merging the new deliveries."""
    merged = merge_from(read_corrected(spark, table_path(data_dir, "corrected_probes")),
                        ex.good_rows(decoded(_files(spark, data_dir))))
    n = norm.quantile_normalize(merged, TRANSCRIPT_CLUSTER)
    return polish.summarize(n, TRANSCRIPT_CLUSTER, NORMALIZED)


# --- text export -------------------------------------------------------------

def write_sample_tsv_from(rows: DataFrame, output_dir: str, compression: str | None = None) -> DataFrame:
    """Write one headered, tab-separated text file per sample, nulls as 'NA', no quoting.

    Each sample's file lives in its own folder named by a hash of the sample
    (names may be long or hold any character); a manifest maps folders to
    samples.  Fails if ``output_dir`` already exists.  Returns the files read
    back with the sample whose file holds each line.
    """
    spark = rows.sparkSession
    if path_exists(spark, output_dir):
        raise FileExistsError(f"output folder already exists: {output_dir}")
    keyed = rows.select(*STORE_COLUMNS).withColumn("_file", F.sha2(F.col(SAMPLE), 256))
    keyed.select("_file", F.col(SAMPLE).alias("file_sample")).distinct() \
        .write.mode("errorifexists").parquet(output_dir.rstrip("/") + "/_manifest")
    opts = {"sep": "\t", "header": "true", "nullValue": "NA", "quote": "", "escape": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if compression:
        opts["compression"] = compression
    writer = keyed.repartition("_file").write.mode("errorifexists").partitionBy("_file")
    for k, v in opts.items():
        writer = writer.option(k, v)
    writer.csv(output_dir.rstrip("/") + "/files")
    return read_sample_tsv(spark, output_dir)


def read_sample_tsv(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read per-sample text files back: file_sample, sample, probe, transcript_cluster, intensity_value."""
    text = spark.read.option("sep", "\t").option("header", "true").option("quote", "") \
        .schema("sample string, probe string, transcript_cluster string, intensity_value string, _file string") \
        .csv(output_dir.rstrip("/") + "/files")
    manifest = spark.read.parquet(output_dir.rstrip("/") + "/_manifest")
    v = F.col(INTENSITY)
    return text.join(manifest, "_file").select(
        "file_sample", SAMPLE, F.col(PROBE).cast("long").alias(PROBE), TRANSCRIPT_CLUSTER,
        F.when(v == "NA", F.lit(None).cast("double")).otherwise(v.cast("double")).alias(INTENSITY))


def write_sample_tsv(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     compression: str | None = "gzip") -> DataFrame:
    """Write the cluster-level store as one tab-separated text file per sample (gzipped) and read it back."""
    rows = store_rows(read_corrected(spark, table_path(data_dir, "corrected_probes")))
    return write_sample_tsv_from(rows, output_dir or scratch_path(spark, "sample_tsv"), compression)
