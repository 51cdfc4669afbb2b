"""SAS transport (XPORT v5) files as a Spark data source.

The survey agency publishes each component as a transport file: 80-byte header
records, one 140-byte descriptor per variable, then fixed-length observations with
numbers as big-endian IBM 370 floats.  Because observations have a fixed length, a
file splits into byte ranges of whole records, so large files are read by many
tasks in parallel; each task decodes its records with numpy into Arrow batches.

Missing values ('.', '._', '.A'..'.Z') read as NULL and an all-zero number as 0.0.
Only the first member of a file is read.  The ``columns`` option restricts decoding
to the named variables.

    spark.dataSource.register(XportDataSource)
    spark.read.format("xport").option("columns", "SEQN,RIDAGEYR").load("/landed/DEMO_J.XPT")
"""

from __future__ import annotations

import os
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

RECORD = 80
NAMESTR = 140
LIBRARY_MAGIC = b"HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!"
MEMBER_MAGIC = b"HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!"
NAMESTR_MAGIC = b"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!"
OBS_MAGIC = b"HEADER RECORD*******OBS     HEADER RECORD!!!!!!!"
MISSING_CODES = {0x2E, 0x5F} | set(range(0x41, 0x5B))


@dataclass(frozen=True)
class Variable:
    name: str
    numeric: bool
    length: int
    offset: int


@dataclass(frozen=True)
class Layout:
    variables: tuple[Variable, ...]
    record_length: int
    data_offset: int


def read_layout(path: str) -> Layout:
    """Parse the headers of a transport file; fail on anything that is not one."""
    with open(path, "rb") as fh:
        head = fh.read(RECORD)
        if not head.startswith(LIBRARY_MAGIC):
            raise ValueError(f"{path} is not a SAS transport file")
        pos = 3 * RECORD
        fh.seek(pos)
        if not fh.read(RECORD).startswith(MEMBER_MAGIC):
            raise ValueError(f"{path}: member header missing")
        pos += 4 * RECORD  # member, descriptor and two member data records
        fh.seek(pos)
        rec = fh.read(RECORD)
        if not rec.startswith(NAMESTR_MAGIC):
            raise ValueError(f"{path}: variable header missing")
        count = int(rec[54:58])
        pos += RECORD
        fh.seek(pos)
        raw = fh.read(count * NAMESTR)
        variables = []
        for i in range(count):
            d = raw[i * NAMESTR:(i + 1) * NAMESTR]
            ntype, _, length, _ = struct.unpack(">hhhh", d[0:8])
            name = d[8:16].decode("latin-1").strip()
            offset = struct.unpack(">i", d[84:88])[0]
            variables.append(Variable(name, ntype == 1, length, offset))
        pos += -(-count * NAMESTR // RECORD) * RECORD
        fh.seek(pos)
        if not fh.read(RECORD).startswith(OBS_MAGIC):
            raise ValueError(f"{path}: observation header missing")
        pos += RECORD
    return Layout(tuple(variables), sum(v.length for v in variables), pos)


def decode_ibm(block: np.ndarray) -> np.ndarray:
    """IBM 370 floats (n x k bytes, k <= 8, big-endian) to float64 with NaN for missing."""
    n, k = block.shape
    full = np.zeros((n, 8), dtype=np.uint8)
    full[:, :k] = block
    first = full[:, 0]
    rest_zero = ~full[:, 1:].any(axis=1)
    missing = np.isin(first, list(MISSING_CODES)) & rest_zero
    mant = np.zeros(n, dtype=np.uint64)
    for j in range(1, 8):
        mant = (mant << np.uint64(8)) | full[:, j].astype(np.uint64)
    sign = np.where(first & 0x80, -1.0, 1.0)
    exp = (first & 0x7F).astype(np.int64) - 64
    val = sign * mant.astype(np.float64) / float(2 ** 56) * np.power(16.0, exp)
    val[mant == 0] = 0.0
    val[missing] = np.nan
    return val


def encode_ibm(values) -> bytes:
    """float64 values (NaN as '.') to 8-byte IBM 370 floats."""
    out = bytearray()
    for v in values:
        if v is None or (isinstance(v, float) and np.isnan(v)):
            out += b"." + b"\x00" * 7
            continue
        if v == 0:
            out += b"\x00" * 8
            continue
        sign = 0x80 if v < 0 else 0
        a = abs(float(v))
        e = 0
        while a >= 1.0:
            a /= 16.0
            e += 1
        while a < 1.0 / 16.0:
            a *= 16.0
            e -= 1
        m = int(round(a * 2 ** 56))
        if m >= 2 ** 56:
            m //= 16
            e += 1
        out += bytes([sign | (e + 64)]) + m.to_bytes(7, "big")
    return bytes(out)


@dataclass
class _Split(InputPartition):
    path: str
    first: int
    count: int


class XportReader(DataSourceReader):
    def __init__(self, options, schema: StructType):
        self.paths = [p for p in options.get("path", "").split(",") if p]
        self.columns = [f.name for f in schema.fields]
        self.records_per_split = int(options.get("recordsPerPartition", 200_000))

    def partitions(self):
        parts = []
        for path in self.paths:
            lay = read_layout(path)
            n = (os.path.getsize(path) - lay.data_offset) // lay.record_length
            for first in range(0, max(n, 1), self.records_per_split):
                parts.append(_Split(path, first, min(self.records_per_split, n - first)))
        return parts

    def read(self, partition: _Split):
        lay = read_layout(partition.path)
        if partition.count <= 0:
            return
        with open(partition.path, "rb") as fh:
            fh.seek(lay.data_offset + partition.first * lay.record_length)
            raw = fh.read(partition.count * lay.record_length)
        n = len(raw) // lay.record_length
        rows = np.frombuffer(raw[:n * lay.record_length], dtype=np.uint8).reshape(n, lay.record_length)
        keep = ~(rows == 0x20).all(axis=1)  # blank padding after the last observation
        rows = rows[keep]
        by_name = {v.name: v for v in lay.variables}
        arrays = []
        for name in self.columns:
            v = by_name[name]
            cells = rows[:, v.offset:v.offset + v.length]
            if v.numeric:
                arrays.append(pa.array(decode_ibm(cells), from_pandas=True))
            else:
                texts = [bytes(r).decode("latin-1").rstrip() for r in cells]
                arrays.append(pa.array([t if t else None for t in texts], type=pa.string()))
        yield pa.RecordBatch.from_arrays(arrays, names=self.columns)


class XportDataSource(DataSource):
    """``spark.read.format("xport")``: SAS transport files (comma-separated paths)."""

    @classmethod
    def name(cls) -> str:
        return "xport"

    def schema(self) -> StructType:
        first = self.options.get("path", "").split(",")[0]
        lay = read_layout(first)
        wanted = [c.strip() for c in self.options.get("columns", "").split(",") if c.strip()]
        variables = [v for v in lay.variables if not wanted or v.name in wanted]
        return StructType([StructField(v.name, DoubleType() if v.numeric else StringType()) for v in variables])

    def reader(self, schema: StructType) -> DataSourceReader:
        return XportReader(self.options, schema)


def write_xport(path: str, columns: dict[str, list], member: str = "DATA") -> None:
    """Write a small transport file (numeric columns as doubles, text as fixed-width chars)."""
    names = list(columns)
    n = len(next(iter(columns.values()))) if columns else 0
    numeric = {c: all(v is None or isinstance(v, (int, float)) for v in columns[c]) for c in names}
    width = {c: 8 if numeric[c] else max([1] + [len((v or "").encode("latin-1")) for v in columns[c]])
             for c in names}

    def rec(text: bytes) -> bytes:
        return text.ljust(RECORD, b" ")[:RECORD]

    out = bytearray()
    out += rec(LIBRARY_MAGIC + b"000000000000000000000000000000")
    out += rec(b"SAS     SAS     SASLIB  9.4     X64_10PR" + b" " * 24 + b"01JAN26:00:00:00")
    out += rec(b"01JAN26:00:00:00")
    out += rec(MEMBER_MAGIC + b"000000000000000001600000000140")
    out += rec(b"HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!000000000000000000000000000000")
    out += rec(b"SAS     " + member.encode().ljust(8) + b"SASDATA 9.4     X64_10PR" + b" " * 24 + b"01JAN26:00:00:00")
    out += rec(b"01JAN26:00:00:00")
    out += rec(NAMESTR_MAGIC + b"000000" + f"{len(names):04d}".encode() + b"00000000000000000000")
    desc = bytearray()
    offset = 0
    for i, c in enumerate(names):
        d = struct.pack(">hhhh", 1 if numeric[c] else 2, 0, width[c], i + 1) + c.encode().ljust(8)[:8]
        d += b" " * 40 + b" " * 8 + struct.pack(">hhhh", 0, 0, 0, 0) + b" " * 8 + struct.pack(">hh", 0, 0)
        d += struct.pack(">i", offset) + b"\x00" * 52
        desc += d
        offset += width[c]
    desc += b" " * (-len(desc) % RECORD)
    out += desc
    out += rec(OBS_MAGIC + b"000000000000000000000000000000")
    data = bytearray()
    for r in range(n):
        for c in names:
            v = columns[c][r]
            if numeric[c]:
                data += encode_ibm([float("nan") if v is None else float(v)])
            else:
                data += (v or "").encode("latin-1").ljust(width[c])
    data += b" " * (-len(data) % RECORD)
    out += data
    with open(path, "wb") as fh:
        fh.write(bytes(out))


def read_component_xport(spark, path: str, component: str, cycle: str):
    """One landed component transport file as a typed component table.

    Variables the file lacks come back as NULL (tolerant projection); only the
    component's variables are decoded.
    """
    from pyspark.sql import functions as F

    from cohortlab import schema as S

    spark.dataSource.register(XportDataSource)
    wanted = ["SEQN"] + S.COMPONENTS[component]
    present = {v.name for v in read_layout(path.split(",")[0]).variables}
    cols = [c for c in wanted if c in present]
    df = spark.read.format("xport").option("columns", ",".join(cols)).load(path)
    out = [F.col("SEQN").cast("bigint").alias("SEQN"), F.lit(cycle).alias("cycle")]
    out += [F.col(c) if c in present else F.lit(None).cast("double").alias(c) for c in S.COMPONENTS[component]]
    return df.select(*out)
