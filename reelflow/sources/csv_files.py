"""Landing raw CSV files as text-only bronze rows.

Each input row is one whole CSV file (``file_name, batch_id, landed_at, content``).  The
file is split into records and cells with JVM-side regular expressions, so a file never
leaves its task and no Python runs per row:

* a leading byte-order mark is dropped; the first record is the header;
* a cell in double quotes may hold commas, line breaks and doubled quotes (one quote
  each); an unquoted empty cell is null, a quoted empty cell the empty string;
* ``line_no`` is a record's 1-based position after the header, short records counted.

Records with as many cells as the header become bronze rows; the others go to a
quarantine with the file name, record number and raw text.  Both are written as Parquet
partitioned by ``batch_id`` and ``source_file`` with dynamic partition overwrite, so
landing a file again replaces exactly that file's earlier rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quoted cell: quotes around any text in which quotes come in pairs.  Repeats are
# possessive: a plain repeat of a group takes stack space for every doubled quote.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'[^,"\r\n]*'
_CELL = f"(?:{_QUOTED}|{_PLAIN})"
RECORD_PATTERN = f"{_CELL}(?:,{_CELL})*+(?:\\r\\n|\\n|\\r|$)"
# Cells are matched with their leading comma (records get one prepended), so no cell
# match is empty: Java's find() skips a character after an empty match.
CELL_PATTERN = f",({_QUOTED}|{_PLAIN})"

LANDING_SCHEMA_TAIL = [
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
]
LANDINGS_SCHEMA = "source_file string, number bigint, landing string"
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("cells", T.IntegerType()),
    T.StructField("expected_cells", T.IntegerType()),
    T.StructField("raw_record", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])


def _cell_value(raw):
    """Unquote one raw cell: quoted text loses its quotes and halves doubled quotes;
    an unquoted empty cell is null."""
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.startswith('"'), inner).when(raw == "", F.lit(None).cast("string")).otherwise(raw)


def _cells(record):
    """Raw cell texts of one record (without its line break)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), 1)


def split_records(files: DataFrame) -> DataFrame:
    """One row per record after the header: file columns, ``line_no``, ``header``
    (the header's cell names), ``cells`` (raw cell texts) and ``raw_record``."""
    content = F.regexp_replace(F.col("content"), "^﻿", "")
    records = F.filter(
        F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 0), lambda r: r != ""
    )
    with_records = files.select(
        F.col("file_name").alias("source_file"), "batch_id", "landed_at", records.alias("_records")
    )
    header = F.transform(
        _cells(F.regexp_replace(F.col("_records")[0], r"[\r\n]+$", "")),
        lambda raw: F.regexp_replace(F.regexp_replace(raw, '^"|"$', ""), '""', '"'),
    )
    body = with_records.select(
        "source_file", "batch_id", "landed_at", header.alias("header"),
        F.posexplode(F.slice(F.col("_records"), 2, F.greatest(F.size("_records") - 1, F.lit(0)))).alias("_pos", "raw"),
    )
    raw_record = F.regexp_replace(F.col("raw"), r"(\r\n|\n|\r)$", "")
    return body.select(
        "source_file", "batch_id", "landed_at", "header",
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        raw_record.alias("raw_record"),
        _cells(raw_record).alias("cells"),
    )


def parse_csv_files(files: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split raw CSV files into landed rows and quarantined records.

    ``columns`` are the expected header names; landed rows carry them as text (named by
    the file's header, so a file with its columns in another order still lands right),
    then ``batch_id, source_file, line_no, landed_at``.
    """
    recs = split_records(files)
    complete = F.size("cells") == F.size("header")
    values = F.map_from_arrays(F.col("header"), F.transform(F.col("cells"), _cell_value))
    landed = recs.where(complete).select(
        *[values[c].alias(c) for c in columns],
        F.col("batch_id").cast("bigint").alias("batch_id"),
        "source_file", "line_no",
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )
    quarantined = recs.where(~complete).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "source_file", "line_no",
        F.size("cells").alias("cells"), F.size("header").alias("expected_cells"),
        "raw_record", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )
    return landed, quarantined


def landed_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns] + LANDING_SCHEMA_TAIL)


def land_csv_files(spark: SparkSession, files: DataFrame, columns: Sequence[str], bronze_path: str,
                   quarantine_path: str, rows_per_file: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Parse ``files`` and write landed rows and quarantined records.

    Both outputs are partitioned by ``batch_id`` and only ever added to.  Each landing has
    a number, and a list of landings, written last, names the files it brought.  Readers
    take every file's rows from its newest landing, so landing a file again replaces all
    it held before, even if it now has no complete or no short record, and a landing that
    stopped part-way is not seen.  ``rows_per_file`` bounds the size of written files.
    Returns the landed rows and the quarantine as read back from storage, restricted to
    the files just landed.
    """
    names = files.select(F.col("file_name").alias("source_file"))
    landed, quarantined = parse_csv_files(files, columns)
    for df, path in ((landed, bronze_path), (quarantined, quarantine_path)):
        number = (_landings(spark, path).agg(F.max("number")).first()[0] or 0) + 1
        # A landing that stopped before may have left rows of the same number, not of this id.
        landing = uuid.uuid4().hex
        writer = df.withColumn("landing", F.lit(landing)).write.mode("append").option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy("batch_id").parquet(f"{path}/records")
        brought = names.distinct().select("source_file", F.lit(number).cast("bigint").alias("number"), F.lit(landing).alias("landing"))
        brought.write.mode("append").parquet(f"{path}/landings")
    # Only the partitions of these files' batches are read back, however much has landed before.
    first, last = files.agg(F.min("batch_id").cast("bigint"), F.max("batch_id").cast("bigint")).first()
    here = F.col("batch_id").between(F.lit(first), F.lit(last)) | F.col("batch_id").isNull()
    landed_back = read_landed(spark, bronze_path, columns).where(here)
    quarantine_back = read_quarantine(spark, quarantine_path).where(here)
    return (
        landed_back.join(names, "source_file", "left_semi").select(*landed_back.columns),
        quarantine_back.join(names, "source_file", "left_semi").select(*quarantine_back.columns),
    )


def _landings(spark: SparkSession, path: str) -> DataFrame:
    """The files that each landing brought; empty where nothing has landed."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/landings")
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(LANDINGS_SCHEMA).parquet(folder.toString())
    return spark.createDataFrame([], LANDINGS_SCHEMA)


def _newest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every file's records from its newest landing."""
    records = spark.read.schema(T.StructType([*schema, T.StructField("landing", T.StringType())])).parquet(f"{path}/records")
    newest = _landings(spark, path).groupBy("source_file").agg(F.max_by("landing", "number").alias("landing"))
    return records.join(newest, ["source_file", "landing"], "left_semi").select(*schema.fieldNames())


def read_landed(spark: SparkSession, bronze_path: str, columns: Sequence[str]) -> DataFrame:
    """All landed rows under a bronze folder, with the landing schema."""
    return _newest(spark, bronze_path, landed_schema(columns))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _newest(spark, path, QUARANTINE_SCHEMA)
