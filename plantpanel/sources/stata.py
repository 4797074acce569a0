"""Stata data files as a Spark source and sink.

Reading: a folder of ``.dta`` files is listed with the ``binaryFile`` source
and each file is decoded in a Python worker with pandas' reader, keeping raw
numeric codes instead of value labels.  Files are decoded in parallel, one
per task; each must be under 2 GiB (the binary file limit).

Writing: each task writes its rows as one or more shards with pandas'
writer, sized so every shard stays under a byte budget; shard names carry the
partition and a random suffix, so a retried task never overwrites or doubles
another task's shard.  The job's output is the manifest of shards and row
counts; only shards of successful tasks appear in it.  The target folder must
be a shared, mounted path that Python workers can write.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpanel.functions.text import null_to_blank

MAX_NAME = 32
SHARD_BYTES = 256 << 20  # well under the 2 GiB file limit, and bounded task memory
STATA_VERSION = 118

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("rows", T.LongType())]
)


def legal_names(columns: list[str]) -> list[str]:
    """Stata-legal, unique names of at most 32 characters.

    Characters other than letters, digits and '_' become '_'; a clash gets a
    numeric suffix within the length limit.
    """
    out: list[str] = []
    used: set[str] = set()
    for c in columns:
        base = re.sub(r"[^A-Za-z0-9_]", "_", c)[:MAX_NAME] or "_"
        name, i = base, 1
        while name.lower() in used:
            suffix = f"_{i}"
            name = base[: MAX_NAME - len(suffix)] + suffix
            i += 1
        used.add(name.lower())
        out.append(name)
    return out


def _row_bytes(pdf: pd.DataFrame) -> int:
    width = 0
    for c in pdf.columns:
        s = pdf[c]
        if s.dtype == object:
            width += max(1, int(s.map(lambda v: len(str(v).encode("utf-8"))).max() or 1))
        else:
            width += 8
    return max(width, 1)


def _stata_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("int8")
        elif pd.api.types.is_integer_dtype(s) and s.isna().any():
            out[c] = s.astype("float64")
        elif pd.api.types.is_extension_array_dtype(s) and pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("int64")
    return out


def mounted_path(uri: str) -> tuple[str, str]:
    """(local path for Python workers, URI for Spark) of a folder on a mounted file system."""
    if uri.startswith("file:"):
        local = "/" + uri[len("file:"):].lstrip("/")
        return local, "file:" + local
    if "://" in uri:
        raise ValueError(
            f"Stata shards are written by Python workers and need a mounted path, not {uri}"
        )
    return uri, uri


def _shard_writer(folder: str, shard_bytes: int):
    local, uri = mounted_path(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        os.makedirs(local, exist_ok=True)
        written = []
        pending: list[pd.DataFrame] = []
        pending_bytes = 0

        def flush():
            nonlocal pending, pending_bytes
            if not pending:
                return
            frame = _stata_frame(pd.concat(pending, ignore_index=True))
            name = f"part-{part:05d}-{uuid.uuid4().hex}.dta"
            frame.to_stata(os.path.join(local, name), write_index=False, version=STATA_VERSION)
            written.append((f"{uri.rstrip('/')}/{name}", len(frame)))
            pending, pending_bytes = [], 0

        for pdf in batches:
            if pdf.empty:
                continue
            per_row = _row_bytes(pdf)
            start = 0
            while start < len(pdf):
                room = max(1, (shard_bytes - pending_bytes) // per_row)
                chunk = pdf.iloc[start : start + room]
                pending.append(chunk)
                pending_bytes += per_row * len(chunk)
                start += len(chunk)
                if pending_bytes + per_row > shard_bytes:
                    flush()
        flush()
        yield pd.DataFrame(written, columns=["file", "rows"])

    return write


def export_frame(df: DataFrame) -> DataFrame:
    """``df`` as it is stored: legal names, text NULL as empty text."""
    names = legal_names(df.columns)
    cols = []
    for field, name in zip(df.schema.fields, names):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = null_to_blank(c)
        elif isinstance(field.dataType, T.BooleanType):
            c = c.cast("int")
        cols.append(c.alias(name))
    return df.select(*cols)


def write_stata_shards(df: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write ``df`` as Stata shards into ``folder``; returns the lazy manifest (file, rows).

    Run an action on the manifest (for example write it) to perform the export.
    """
    return export_frame(df).mapInPandas(_shard_writer(folder, shard_bytes), MANIFEST_SCHEMA)


def _arrow_ready(pdf: pd.DataFrame, schema: T.StructType) -> pd.DataFrame:
    out = {}
    for f in schema.fields:
        s = pdf[f.name] if f.name in pdf.columns else pd.Series([None] * len(pdf))
        if isinstance(f.dataType, T.StringType):
            out[f.name] = s.astype(object).where(s.notna(), None)
        elif isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            out[f.name] = pd.to_numeric(s, errors="coerce").round().astype("Int64")
        else:
            out[f.name] = pd.to_numeric(s, errors="coerce").astype("float64")
    return pd.DataFrame(out)


def _decoder(schema: T.StructType, chunk_rows: int):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for content in pdf["content"]:
                reader = pd.read_stata(
                    io.BytesIO(content),
                    convert_categoricals=False,
                    convert_missing=False,
                    preserve_dtypes=True,
                    chunksize=chunk_rows,
                )
                with reader:
                    for chunk in reader:
                        yield _arrow_ready(chunk, schema)

    return decode


def read_stata(
    spark: SparkSession, path: str, schema: T.StructType, chunk_rows: int = 100_000
) -> DataFrame:
    """Read every ``.dta`` file under ``path`` (a folder, glob or file) as one table.

    Numeric codes stay numbers (value labels are not applied); Stata missing
    values become NULL; columns follow ``schema`` by name.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.dta")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("content")
    )
    return read_stata_contents(files, schema, chunk_rows)


def read_stata_contents(files: DataFrame, schema: T.StructType, chunk_rows: int = 100_000) -> DataFrame:
    """Decode a frame of file contents (column ``content``) into rows of ``schema``.

    The binary file source already makes each file one row, packed into
    partitions by size, so files decode in parallel without a shuffle.
    """
    return files.mapInPandas(_decoder(schema, chunk_rows), schema)


def read_stata_manifest(spark: SparkSession, manifest: DataFrame, schema: T.StructType) -> DataFrame:
    """Read exactly the shards listed in a manifest (column ``file``)."""
    paths = [r["file"] for r in manifest.select("file").collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    files = spark.read.format("binaryFile").load(paths).select("content")
    return read_stata_contents(files, schema)
