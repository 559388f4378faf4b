"""Web archives: write WARC files with an index, and read selected records by byte range.

Each task writes its pages into archives of its own, one compressed member per
record, and returns where every record lies, with its URL and payload digest.
Readers start from that index: they sort the wanted records by file and offset,
join neighbouring ones into one read, and cut the records out of it.  Archives
of tasks that failed or were repeated are in no index and so are never read.

Payloads of at least ``REVISIT_BYTES`` that several pages share are stored once,
with the page of the largest id; the others are revisit records that refer to it.

Defined results for odd input: a null payload is empty; a record without a URL
has no target header, and one without an id is stored whole; line breaks in a URL are percent-encoded; repeated rows are
each a record; an empty table gives archives without records.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.llm.common import written
from probewise.session import scratch_path

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
# Records closer than GAP bytes are fetched together, up to RANGE bytes a read.
GAP, RANGE = 64 << 10, 4 << 20
TASK_BYTES = 16 << 20
INDEX = "file string, offset long, length long, id long, url string, digest string"
RECORD = "id long, url string, payload_bytes long, digest string, record_type string, refers_to long, payload binary"
SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with an HTTP response; a revisit keeps the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url) if url is not None else None
    name = f"urn:uuid:{uuid.uuid4()}" if key is None else f"urn:page:{key}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if target is not None:
        lines.append(f"WARC-Target-URI: {target}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """The fields of ``RECORD`` from one uncompressed record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)Content-Length: (\d+)", http)[1])
    page = lambda name: int(fields[name][len("<urn:page:"):-1]) if fields.get(name, "").startswith("<urn:page:") else None
    kind = fields["WARC-Type"]
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), size, fields["WARC-Payload-Digest"][len("sha1:"):], kind,
            page("WARC-Refers-To"), payload if kind == "response" else None)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    kinds = dict(x.split() for x in schema.split(", "))
    return pd.DataFrame(rows, columns=[*kinds]).astype({k: "Int64" for k, v in kinds.items() if v == "long"})


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write pages (``id``, ``url``, ``html``) as archives in ``folder``; returns their index, also stored there."""
    sized = pages.select("id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    latest = sized.where(F.octet_length("html") >= REVISIT_BYTES).select("id", "digest") \
        .groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    linked = sized.join(written(latest, "shared"), "digest", "left") \
        .withColumn("refers_to", F.when(F.col("refers_to") != F.col("id"), F.col("refers_to")))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, at = fs.FileSystem.from_uri(folder)
        store.create_dir(at, recursive=True)
        name, out, offset = "", None, 0
        try:
            for frame in frames:
                rows = []
                for r in frame.itertuples(index=False):
                    if out is None or offset > ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz"
                        out, offset = store.open_output_stream(f"{at}/{name}", compression=None), 0
                    key, refers = (None if x is None else int(x) for x in (r.id, r.refers_to))
                    packer = zlib.compressobj(3, wbits=31)
                    data = packer.compress(record(key, r.url, r.html.encode("utf-8", "surrogatepass"), r.digest, refers, date))
                    data += packer.flush()
                    out.write(data)
                    rows.append((name, offset, len(data), key, r.url, r.digest))
                    offset += len(data)
                yield _frame(rows, INDEX)
        finally:
            if out is not None:
                out.close()

    path = f"{folder}/index.parquet"
    # Ids travel as text, since pandas turns whole numbers next to nulls into fractions.
    linked.select(F.col("id").cast("string"), "url", "html", "digest", F.col("refers_to").cast("string")).mapInPandas(write, INDEX).write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the index rows given, read in order of file and offset; ``payloads`` False leaves them null."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, at = fs.FileSystem.from_uri(folder)
        name, source = None, None

        def fetched(run: list) -> pd.DataFrame:
            nonlocal name, source
            if run[0].file != name:
                name, source = run[0].file, store.open_input_file(f"{at}/{run[0].file}")
            begin = run[0].offset
            data = source.read_at(run[-1].offset + run[-1].length - begin, begin)
            rows = [parse(zlib.decompress(data[r.offset - begin:r.offset - begin + r.length], wbits=31)) for r in run]
            return _frame(rows if payloads else [(*r[:-1], None) for r in rows], RECORD)

        run: list = []
        for frame in frames:
            for r in frame.itertuples(index=False):
                if run and (r.file != run[0].file or r.offset - run[-1].offset - run[-1].length > GAP
                            or r.offset + r.length - run[0].offset > RANGE):
                    yield fetched(run)
                    run = []
                run.append(r)
        if run:
            yield fetched(run)

    # The index is small beside the archives, so the number of tasks follows the bytes to read.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset") \
        .sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into web archives and read all records back."""
    folder = scratch_path(spark, "archives")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(F.col("page_id").alias("id"), "url", "html")
    return read_records(write_archives(pages, folder), folder, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
