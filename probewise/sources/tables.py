"""Reading the stored tables: design tables, the corrected store, file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import CORRECTED_SCHEMA, INTENSITY, PROBE, SAMPLE, TARGET_LEVELS, conform


def table_path(data_dir: str, name: str) -> str:
    return data_dir.rstrip("/") + f"/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_design(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three platform design tables: pmfeature, featureset, core_mps."""
    return (read_table(spark, data_dir, "pmfeature"),
            read_table(spark, data_dir, "featureset"),
            read_table(spark, data_dir, "core_mps"))


def read_corrected(spark: SparkSession, path: str) -> DataFrame:
    """Read a corrected-intensity store with the declared schema.

    Names are matched ignoring case and returned in lower case; a missing
    required column or an incompatible type raises ``SchemaError`` naming it.
    Rows, repeats included, are returned unchanged.
    """
    return conform_corrected(spark.read.parquet(path))


def conform_corrected(df: DataFrame) -> DataFrame:
    return conform(df, CORRECTED_SCHEMA, required=[SAMPLE, PROBE, INTENSITY], any_of=list(TARGET_LEVELS))


def read_delimited(spark: SparkSession, path: str, sep: str = "\t", schema=None,
                   null_value: str = "") -> DataFrame:
    """Read headered UTF-8 text files (tab by default, or comma), failing on malformed lines.

    Column names are lower-cased.  Without a ``schema`` the types are inferred.
    Only empty fields are read as null by default, since 'NA' can be a sample
    name; pass ``null_value="NA"`` where it marks a missing intensity.
    """
    reader = (spark.read.option("header", "true").option("sep", sep).option("mode", "FAILFAST")
              .option("nullValue", null_value).option("quote", ""))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select([df[f"`{c}`"].alias(c.lower()) for c in df.columns])


def file_listing(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Files under ``folder`` (recursively) as (path, modification_time, length, content)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time") \
        .select("path", "modification_time", "length", "content")
