"""Raw array scans (CEL files): inspection and decoding on executors.

Scan files arrive as a binary file listing (path, modification_time, length,
content), the shape ``spark.read.format("binaryFile")`` produces.  Two formats
are decoded, plain or gzipped:

* version 3 text: ``[CEL]``, ``[HEADER]`` with ``Cols=``/``Rows=``,
  ``[INTENSITY]`` with ``NumberCells=`` and tab-separated ``X Y MEAN STDV NPIXELS``;
* version 4 binary (little-endian): int32 magic 64, version 4, rows, cols,
  cell count, header, algorithm name and parameters, cell margin, outlier and
  masked counts, sub-grids, then per cell float32 mean, float32 stdv, int16
  pixels.

Cell (x, y) is probe ``y * Cols + x + 1``.  Decoding runs in ``mapInArrow``
tasks, one file at a time, emitting cells in bounded Arrow batches.  A task
receives its files at once, so they are dealt into tasks by their bytes.  A
binary scan is read in pieces, first to see whether it is whole, then for its
cells, so it takes little more memory than the file itself.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.joins import lookup_join

GZIP_MAGIC = b"\x1f\x8b"
V4_MAGIC = 64
CELLS_PER_BATCH = 1 << 17
TASK_BYTES = 16 << 20  # of files that one task decodes
STRETCH = 1 << 20  # bytes of text that are split into fields at once, or of a binary scan that are read at once
V4_CELL = np.dtype([("mean", "<f4"), ("stdv", "<f4"), ("npix", "<i2")])
_DATE = re.compile(rb"(\d\d)/(\d\d)/(\d\d) (\d\d):(\d\d):(\d\d)")


@dataclass
class ScanInfo:
    compressed: bool = False
    format: str | None = None
    cols: int | None = None
    rows: int | None = None
    valid: bool = False
    reason: str | None = None
    algorithm: str | None = None
    scan_time: datetime | None = None
    masked: int | None = None
    outliers: int | None = None
    first_cell: int | None = None  # its place in the bytes of a binary scan
    means: np.ndarray | None = field(default=None, repr=False)
    probes: np.ndarray | None = field(default=None, repr=False)


def inflate(content: bytes) -> tuple[bytes, bool]:
    """Gunzip ``content``, all its members, if it carries the gzip magic; return (data, complete)."""
    if not content.startswith(GZIP_MAGIC):
        return content, True
    parts, rest = [], content
    while rest.startswith(GZIP_MAGIC):
        d = zlib.decompressobj(zlib.MAX_WBITS | 16)
        try:
            parts.append(d.decompress(rest))
        except zlib.error:
            return b"".join(parts), False
        if not d.eof:
            return b"".join(parts), False
        rest = d.unused_data
    return b"".join(parts), True


def pieces(content: bytes) -> Iterator[bytes]:
    """What ``inflate`` gives, at most ``STRETCH`` bytes at once.

    Where a gzipped file is cut, an EOFError follows, and where it is damaged a zlib.error.
    """
    if not content.startswith(GZIP_MAGIC):
        yield from (content[at:at + STRETCH] for at in range(0, len(content), STRETCH))
        return
    at = 0
    while content.startswith(GZIP_MAGIC, at):
        d = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not d.eof:
            packed = d.unconsumed_tail
            if not packed:
                packed = content[at:at + STRETCH]
                at += len(packed)
            piece = d.decompress(packed, STRETCH)
            if piece:
                yield piece
            elif not packed:
                raise EOFError("the file ends within a gzip member")
        at -= len(d.unused_data)


def _opening(content: bytes) -> tuple[bytes, int, bool]:
    """The first ``STRETCH`` bytes or more of what ``inflate`` gives, its length, and whether it is complete."""
    start, size = b"", 0
    try:
        for piece in pieces(content):
            start += piece[:max(STRETCH - len(start), 0)]
            size += len(piece)
    except EOFError:
        return start, size, False
    except zlib.error:  # nothing of a damaged member counts
        data, _ = inflate(content)
        return data, len(data), False
    return start, size, True


def _scan_time(dat_header: bytes) -> datetime | None:
    m = _DATE.search(dat_header or b"")
    if not m:
        return None
    mm, dd, yy, hh, mi, ss = (int(g) for g in m.groups())
    try:
        return datetime(2000 + yy, mm, dd, hh, mi, ss, tzinfo=timezone.utc)
    except ValueError:
        return None


def _header_value(text: bytes, key: bytes) -> bytes | None:
    m = re.search(rb"(?m)^" + re.escape(key) + rb"=(.*?)\r?$", text)
    return m.group(1) if m else None


def _section(text: bytes, name: bytes) -> tuple[bytes, bool]:
    """The lines of a section, and whether a blank line or another section follows it."""
    start = re.compile(rb"(?m)^\[" + name + rb"\][ \t]*\n").search(text)
    if start is None:
        return b"", False
    end = re.compile(rb"\n(?=\n|\[)").search(text, start.end())
    return text[start.end():end.start() if end else len(text)], end is not None


def _number(text: bytes, key: bytes) -> int | None:
    value = (_header_value(text, key) or b"").strip()
    return int(value) if value.isdigit() else None


def cell_lines(text: bytes, start: int, n: int, fields: slice = slice(None)) -> np.ndarray:
    """Numbers of the ``n`` lines of five fields from ``start``, read by stretches: split text takes ten times its size."""
    out, row = np.empty((n, len(range(5)[fields]))), 0
    while start < len(text):
        end = text.find(b"\n", start + STRETCH)
        end = len(text) if end < 0 else end
        part = np.array(text[start:end].split(), dtype=np.float64).reshape(-1, 5)[:, fields]
        out[row:row + len(part)] = part
        row, start = row + len(part), end + 1
    if row != n:
        raise ValueError(f"{row} cells instead of {n}")
    return out


def _text_cells(section: bytes, cols: int, rows: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Probes and means of an intensity section, if it holds every cell of the array exactly once."""
    n = cols * rows
    title = re.search(rb"(?m)^CellHeader=.*\n", section)
    if title is None or _number(section[:title.start()], b"NumberCells") != n:
        return None
    if section.count(b"\n", title.end()) + 1 != n:
        return None
    try:
        values = cell_lines(section, title.end(), n, slice(3))
    except ValueError:  # a cell that is no number, or a line with other than five fields
        return None
    x, y = values[:, 0], values[:, 1]
    if not ((x >= 0) & (x < cols) & (y >= 0) & (y < rows)).all():
        return None
    probes = y.astype(np.int64) * cols + x.astype(np.int64) + 1
    return (probes, values[:, 2]) if (np.bincount(probes, minlength=n + 1)[1:] == 1).all() else None


def _decode_v3(data: bytes, info: ScanInfo) -> None:
    data = data.replace(b"\r\n", b"\n")
    if _number(_section(data, b"CEL")[0], b"Version") != 3:
        return
    info.format, info.reason = "v3", "truncated"
    header, _ = _section(data, b"HEADER")
    info.cols, info.rows = _number(header, b"Cols"), _number(header, b"Rows")
    algorithm = _header_value(header, b"Algorithm")
    info.algorithm = algorithm.decode("utf-8", "replace") if algorithm is not None else None
    info.scan_time = _scan_time(_header_value(header, b"DatHeader") or b"")
    info.masked = _number(_section(data, b"MASKS")[0], b"NumberCells")
    info.outliers = _number(_section(data, b"OUTLIERS")[0], b"NumberCells")
    section, ended = _section(data, b"INTENSITY")
    cells = _text_cells(section, info.cols, info.rows) if ended and info.cols and info.rows else None
    if cells is not None:
        info.valid, info.reason = True, None
        info.probes, info.means = cells


def _decode_v4(data: bytes, size: int, info: ScanInfo) -> None:
    """Header facts of a binary scan of ``size`` bytes, of which ``data`` holds the first."""
    info.format, info.reason = "v4", None
    try:
        _, _, rows, cols, n, hlen = struct.unpack_from("<6i", data, 0)
        off = 24
        header = data[off:off + hlen]
        off += hlen
        (alen,) = struct.unpack_from("<i", data, off)
        alg = data[off + 4:off + 4 + alen]
        off += 4 + alen
        (plen,) = struct.unpack_from("<i", data, off)
        off += 4 + plen
        _margin, outliers, masked, _subgrids = struct.unpack_from("<iIIi", data, off)
        off += 16
    except struct.error:
        info.reason = "truncated"
        return
    info.rows, info.cols = rows, cols
    info.algorithm = alg.decode("utf-8", "replace")
    info.scan_time = _scan_time(_header_value(header, b"DatHeader") or b"")
    info.masked, info.outliers = int(masked), int(outliers)
    expected = rows * cols
    need = off + n * 10 + (masked + outliers) * 4
    if n != expected or size < need:
        info.reason = "truncated"
        return
    info.valid, info.first_cell = True, off


def _binary_means(content: bytes, info: ScanInfo) -> Iterator[np.ndarray]:
    """Means of a binary scan's cells in their order, as many at once as a piece holds."""
    skip, left, held = info.first_cell, info.rows * info.cols, b""
    for piece in pieces(content):
        if skip >= len(piece):
            skip -= len(piece)
            continue
        held, skip = held + piece[skip:], 0
        n = min(len(held) // V4_CELL.itemsize, left)
        yield np.frombuffer(held, V4_CELL, n)["mean"].astype(np.float64)
        held, left = held[n * V4_CELL.itemsize:], left - n
        if not left:
            return


def _cells(content: bytes, info: ScanInfo) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Probes and means of a decodable scan, at most ``CELLS_PER_BATCH`` at once."""
    if info.format == "v3":
        for lo in range(0, info.means.size, CELLS_PER_BATCH):
            yield info.probes[lo:lo + CELLS_PER_BATCH], info.means[lo:lo + CELLS_PER_BATCH]
        return
    probe = 1
    for means in _binary_means(content, info):
        yield np.arange(probe, probe + means.size, dtype=np.int64), means
        probe += means.size


def inspect_scan(content: bytes | None, cells: bool = False) -> ScanInfo:
    """Classify one scan file; with ``cells``, also decode its intensities.

    The reason for an unusable file is the first of 'empty', 'bad_gzip',
    'unknown_format', 'truncated' that applies.
    """
    content = content or b""
    info = ScanInfo(compressed=content.startswith(GZIP_MAGIC))
    if len(content) == 0:
        info.reason = "empty"
        return info
    start, size, complete = _opening(content)
    if start.startswith(b"[CEL]"):
        _decode_v3(inflate(content)[0], info)
    elif size >= 8 and struct.unpack_from("<ii", start, 0) == (V4_MAGIC, 4):
        _decode_v4(start, size, info)
        if not info.valid and len(start) < size:  # the header may be longer than what was read of it
            _decode_v4(inflate(content)[0], size, info)
        if cells and complete and info.valid:
            info.means = np.concatenate([np.empty(0), *_binary_means(content, info)])
            info.probes = np.arange(1, info.means.size + 1, dtype=np.int64)
    else:
        info.format = None
    if not complete:
        info.valid, info.reason = False, "bad_gzip"
        info.means = info.probes = None
    elif info.format is None:
        info.valid, info.reason = False, "unknown_format"
    return info


SCAN_INFO_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("compressed", T.BooleanType()),
    T.StructField("format", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("cols", T.IntegerType()),
    T.StructField("rows", T.IntegerType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("scan_time", T.TimestampType()),
    T.StructField("masked", T.LongType()),
    T.StructField("outliers", T.LongType()),
])

CELL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("probe", T.LongType()),
    T.StructField("intensity_value", T.DoubleType()),
])


def _info_batches(batches):
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(SCAN_INFO_SCHEMA)
    for batch in batches:
        paths = batch.column("path").to_pylist()
        times = batch.column("modification_time")
        contents = batch.column("content")
        recs = {f.name: [] for f in SCAN_INFO_SCHEMA.fields}
        for i, p in enumerate(paths):
            info = inspect_scan(contents[i].as_py(), cells=False)
            recs["path"].append(p)
            recs["modification_time"].append(times[i].as_py())
            recs["compressed"].append(info.compressed)
            recs["format"].append(info.format)
            recs["version"].append({"v3": 3, "v4": 4}.get(info.format))
            recs["cols"].append(info.cols)
            recs["rows"].append(info.rows)
            recs["valid"].append(info.valid)
            recs["reason"].append(info.reason)
            recs["algorithm"].append(info.algorithm)
            recs["scan_time"].append(info.scan_time)
            recs["masked"].append(info.masked)
            recs["outliers"].append(info.outliers)
        yield pa.RecordBatch.from_pydict(recs, schema=schema)


def _cell_batches(batches):
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(CELL_SCHEMA)
    for batch in batches:
        paths = batch.column("path").to_pylist()
        times = batch.column("modification_time")
        contents = batch.column("content")
        for i, p in enumerate(paths):
            content = contents[i].as_py()
            info = inspect_scan(content)
            if not info.valid:
                continue
            for probes, means in _cells(content, info):
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(p, pa.string()), means.size),
                     pa.repeat(times[i], means.size).cast(schema.field(1).type),
                     pa.array(probes, type=pa.int64()),
                     pa.array(means, type=pa.float64())], schema=schema)


def basename(path_col: str = "path"):
    """Text after the last '/': the sample name of a scan or export file."""
    return F.substring_index(F.col(path_col), "/", -1)


def dealt(files: DataFrame) -> DataFrame:
    """Files (path, modification_time, content) in as many tasks as their bytes need."""
    size = F.col("length") if "length" in files.columns else F.octet_length("content")
    total = files.agg(F.sum(size)).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    return files.select("path", "modification_time", "content").repartition(tasks, "path")


def scan_info(files: DataFrame) -> DataFrame:
    """One row per file: format, size, header facts and whether it decodes (no cell data)."""
    out = dealt(files).mapInArrow(_info_batches, SCAN_INFO_SCHEMA)
    return out.withColumn("sample", basename())


def cel_file_check(files: DataFrame) -> DataFrame:
    """Validation report: compressed, format, cols, rows, cells, valid, reason, duplicate basenames."""
    info = scan_info(files)
    w = Window.partitionBy("sample")
    dup = F.sum(F.col("valid").cast("int")).over(w) - F.col("valid").cast("int") > 0
    return info.select(
        "path", "sample", "compressed", "format", "cols", "rows",
        F.when(F.col("valid"), F.col("cols").cast("long") * F.col("rows")).alias("cells"),
        "valid", "reason", dup.alias("duplicate"))


def chosen_scans(info: DataFrame, latest: bool = True) -> DataFrame:
    """Decodable files, one per sample: the latest (or earliest) modification time, ties by path."""
    if latest:
        order = [F.col("modification_time").desc(), F.col("path").desc()]
    else:
        order = [F.col("modification_time").asc(), F.col("path").asc()]
    w = Window.partitionBy("sample").orderBy(*order)
    return info.where("valid").withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def decoded_cells(files: DataFrame) -> DataFrame:
    """Cell rows (path, modification_time, sample, probe, intensity_value) of every decodable file."""
    cells = dealt(files).mapInArrow(_cell_batches, CELL_SCHEMA)
    return cells.withColumn("sample", basename())


def decode_cells(files: DataFrame) -> DataFrame:
    """Cell rows (sample, probe, intensity_value) of every decodable file in ``files``."""
    return decoded_cells(files).select("sample", "probe", "intensity_value")


def read_cel(files: DataFrame, latest: bool = True) -> DataFrame:
    """Decode scans into (sample, probe, intensity_value), one file per sample.

    Undecodable files emit no cells; among decodable files sharing a sample
    name the one with the latest (or earliest) modification time wins, ties by
    path.  Only files that share a name are inspected for this before they are
    decoded, so no cells are moved or sorted to make the choice.
    """
    named = files.where("path IS NOT NULL").withColumn("sample", basename())
    shared = named.groupBy("sample").count().where("count > 1").select("sample").persist()
    if not shared.take(1):
        return decode_cells(named)
    rivals = lookup_join(named, shared, "sample", "left_semi")
    chosen = shared.join(chosen_scans(scan_info(rivals), latest).select("sample", F.col("path").alias("_chosen")), "sample", "left")
    wanted = lookup_join(named, chosen.withColumn("_shared", F.lit(True)), "sample", "left") \
        .where(F.col("_shared").isNull() | (F.col("path") == F.col("_chosen")))
    return decode_cells(wanted)


def quarantine(files: DataFrame) -> DataFrame:
    """Files that cannot be decoded, with the reason."""
    return scan_info(files).where(~F.col("valid")).select("path", "sample", "modification_time", "reason")


def scan_headers(files: DataFrame) -> DataFrame:
    """Header facts of every decodable file: version, size, algorithm, scan time, masked, outliers."""
    info = scan_info(files).where("valid")
    return info.select("path", "sample", "version", "cols", "rows", "algorithm", "scan_time",
                       "masked", "outliers", F.col("modification_time").alias("arrival"))
