"""Writing one output file per key (per sample, per input file).

Rows are brought together by output name, and the tasks that hold them write
the Parquet files, batch by batch, under their final names.  A file is first
written under a temporary name and moved when it is complete, so a failed or
repeated task leaves no partial output.  An output that already exists is never
replaced.  The driver only counts outputs, it does not visit them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import path_exists

TEMPORARY = "_unfinished-"


def finished_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Paths of the outputs in ``output_dir`` (files, or folders that hold one output's files), as a DataFrame."""
    if not path_exists(spark, output_dir):
        return spark.createDataFrame([], "path string")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(output_dir)
    return files.select(F.regexp_replace("path", r"(\.parquet)/[^/]*$", "$1").alias("path")).distinct()


class _Output:
    """One output file while it is written."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str, schema: pa.Schema):
        self.store, self.target = store, f"{folder}/{name}"
        self.started = f"{folder}/{TEMPORARY}{uuid.uuid4().hex}"
        self.exists = store.get_file_info(self.target).type != fs.FileType.NotFound
        self.rows = 0
        if not self.exists:
            self.stream = store.open_output_stream(self.started)
            self.writer = parquet.ParquetWriter(self.stream, schema)

    def add(self, rows: pa.RecordBatch) -> None:
        if not self.exists:
            self.writer.write_batch(rows)
            self.rows += rows.num_rows

    def finish(self) -> None:
        if not self.exists:
            self.writer.close()
            self.stream.close()
            self.store.move(self.started, self.target)


def write_outputs(df: DataFrame, name: str, output_dir: str, is_row: str | None = None) -> int:
    """Write one Parquet file per distinct value of column ``name`` to ``output_dir``; return the number written.

    With ``is_row``, rows where that column is false are left out, but their output exists even without others.
    """
    left_out = [name, *([is_row] if is_row else [])]
    schema = to_arrow_schema(df.drop(*left_out).schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(output_dir)
        store.create_dir(folder, recursive=True)
        current, output = None, None
        for batch in batches:
            names = batch.column(name)
            ends = [*pc.indices_nonzero(pc.not_equal(names[1:], names[:-1])).to_pylist(), batch.num_rows - 1] if batch.num_rows else []
            begin = 0
            for end in ends:
                part = batch.slice(begin, end + 1 - begin)
                begin = end + 1
                if (own := part.column(name)[0].as_py()) != current:
                    if output:
                        output.finish()
                        yield pa.RecordBatch.from_pydict({"written": [not output.exists]})
                    current, output = own, _Output(store, folder, own, schema)
                rows = part.filter(part.column(is_row)) if is_row else part
                output.add(pa.RecordBatch.from_arrays([rows.column(f.name) for f in schema], schema=schema))
        if output:
            output.finish()
            yield pa.RecordBatch.from_pydict({"written": [not output.exists]})

    return df.repartition(name).sortWithinPartitions(name).mapInArrow(write, "written boolean").where("written").count()
