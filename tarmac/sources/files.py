"""File sources: a landing area with on-time CSVs, loose or in zip archives, and reference CSVs."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schemas import AIRLINE_SCHEMA, AIRPORT_SCHEMA, RAW_FLIGHT_COLUMNS, RAW_FLIGHT_FIELDS, RAW_FLIGHT_SCHEMA, SOURCE_FILE

#: Quotes inside a quoted value are doubled, and a value may hold line breaks.
CSV = {"header": True, "enforceSchema": True, "mode": "PERMISSIVE", "multiLine": True, "escape": '"'}
#: Lines of an archive member passed on at once.
CHUNK = 20_000


def read_flights_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """On-time CSV lines with the fixed 20-column schema, bound by position.

    The header row is skipped; empty or unparsable fields become NULL, short
    rows are padded and extra fields ignored.  The location of each line's file
    is kept as ``source_file``.
    """
    df = spark.read.csv(paths, schema=RAW_FLIGHT_SCHEMA, **CSV)
    location = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return df.select(location.alias(SOURCE_FILE), *RAW_FLIGHT_COLUMNS)


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Airport reference CSV: iata, name, city, latitude, longitude, no cleansing."""
    return spark.read.csv(path, schema=AIRPORT_SCHEMA, **CSV)


def read_airlines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Airline reference CSV: iata, name, no cleansing."""
    return spark.read.csv(path, schema=AIRLINE_SCHEMA, **CSV)


def _files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.option("pathGlobFilter", pattern).load(root)


def _members(archive: str, content: bytes) -> Iterator[tuple[zipfile.ZipFile, zipfile.ZipInfo]]:
    """The files in an archive; one that can't be read fails the load."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as opened:
            for info in opened.infolist():
                if not info.is_dir():
                    yield opened, info
    except (zipfile.BadZipFile, zipfile.zlib.error, EOFError) as broken:
        raise ValueError(f"unreadable archive: {archive}") from broken


LISTING = "path string, archive string, size_bytes long, modified_at timestamp_ntz"


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"path": pa.string(), "archive": pa.string(), "size_bytes": pa.int64(), "modified_at": pa.timestamp("us")}
    for batch in batches:
        for archive, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            rows = [
                {"path": i.filename, "archive": archive, "size_bytes": i.file_size, "modified_at": datetime(*i.date_time)}
                for _, i in _members(archive, content.as_buffer())
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds.items()))


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of all files under ``root`` at any depth, loose ones and those inside zip archives.

    ``path`` is relative to ``root`` or the name within ``archive``, which is null for
    loose files; then ``file_name``, ``size_bytes`` and ``modified_at``.  Archives
    themselves are not listed.  Loose files are not opened.
    """
    loose = _files(spark, root, "*").where(~F.col("path").endswith(".zip")).select(
        F.substring("path", len(_qualified(spark, root)) + 2, 1 << 20).alias("path"),
        F.lit(None).cast("string").alias("archive"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    packed = _files(spark, root, "*.zip").select("path", "content").mapInArrow(_list_members, LISTING)
    listed = loose.unionByName(packed.withColumn("modified_at", F.col("modified_at").cast("timestamp")))
    return listed.withColumn("file_name", F.substring_index("path", "/", -1))


def _qualified(spark: SparkSession, path: str) -> str:
    """The path as Spark reports it, with its file system."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["archive", SOURCE_FILE, *RAW_FLIGHT_COLUMNS]
    width = len(RAW_FLIGHT_COLUMNS)

    def chunk(archive: str, member: str, rows: list[list[str]]) -> pa.RecordBatch:
        columns = zip(*((r + [None] * width)[:width] for r in rows), strict=True)
        labels = [[archive] * len(rows), [member] * len(rows)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in [*labels, *columns]], names=names)

    for batch in batches:
        for archive, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            for opened, info in _members(archive, content.as_buffer()):
                if not info.filename.endswith(".csv"):
                    continue
                with io.TextIOWrapper(opened.open(info), "utf-8", errors="replace", newline="") as file:
                    reader = csv.reader(file)
                    next(reader, None)
                    rows = []
                    for row in reader:
                        if row:
                            rows.append(row)
                        if len(rows) == CHUNK:
                            yield chunk(archive, info.filename, rows)
                            rows = []
                    if rows:
                        yield chunk(archive, info.filename, rows)


def read_flights_zip(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the CSV files in all zip archives under ``root``, as ``read_flights_csv`` gives them, with their ``archive``.

    Archives are spread over tasks and unpacked there in chunks of lines.  An
    archive is one value of at most 2 GB.  Names inside archives are only
    labels, never used as paths.
    """
    text = ", ".join(f"{c} string" for c in ["archive", SOURCE_FILE, *RAW_FLIGHT_COLUMNS])
    lines = _files(spark, root, "*.zip").select("path", "content").mapInArrow(_lines, text)
    typed = [F.when(F.col(c) != "", F.col(c)).try_cast(t).alias(c) for c, t in RAW_FLIGHT_FIELDS]
    return lines.select("archive", SOURCE_FILE, *typed)


def read_landed_flights(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Lines of the chosen ``files`` of a landing area (rows of ``discover_files``), with their ``source_file``."""
    chosen = files.select("path", "archive")
    packed = read_flights_zip(spark, root)
    same = (packed["archive"] == chosen["archive"]) & (packed[SOURCE_FILE] == chosen["path"])
    packed = packed.join(chosen, same, "left_semi").drop("archive")
    base = _qualified(spark, root)
    loose = [f"{base}/{r.path}" for r in chosen.where("archive is null").collect()]  # the files of one load
    if not loose:
        return packed
    lines = read_flights_csv(spark, loose)
    return packed.unionByName(lines.withColumn(SOURCE_FILE, F.substring(SOURCE_FILE, len(base) + 2, 1 << 20)))
