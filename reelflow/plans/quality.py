"""Data-quality reports over the landed feeds; they read the feeds and change nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.parse import (
    DECIMAL_TEXT,
    json_array,
    json_readable,
    read_date,
    read_int,
    trimmed,
)
from reelflow.sources.feeds import credit_csv_files, credit_feed, movie_csv_files, movie_feed
from reelflow.specs import CAST, CREW, MOVIE_CHILDREN

REPORT_SCHEMA = "batch_id bigint, column_name string, problem string, rows bigint"


def _missing(c):
    return F.col(c).isNull() | (trimmed(c) == "")


def _problem_counts(df: DataFrame, checks: list[tuple[str, str, object]]) -> DataFrame:
    """Sum, per batch, each (column_name, problem, value) check; a condition counts its rows.

    All checks are counted in one aggregation over the feed, then unpivoted; zero counts
    are dropped.  A ``rows`` total per batch is added under column '*'.
    """
    aggs = [F.count(F.lit(1)).alias("c0")] + [
        F.coalesce(F.sum(value.cast("bigint")), F.lit(0)).alias(f"c{i + 1}") for i, (_, _, value) in enumerate(checks)
    ]
    per_batch = df.groupBy("batch_id").agg(*aggs)
    labels = [("*", "rows")] + [(c, p) for c, p, _ in checks]
    long = per_batch.select(
        "batch_id",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("problem"), F.col(f"c{i}").alias("rows"))
            for i, (c, p) in enumerate(labels)
        ])).alias("_p"),
    ).select("batch_id", "_p.column_name", "_p.problem", F.col("_p.rows").cast("bigint").alias("rows"))
    return long.where(F.col("rows") > 0)


def validate_movie_feed_of(feed: DataFrame) -> DataFrame:
    """Per batch and column: cells missing, or not readable as the movies table's type."""
    checks = []

    def add(c, readable):
        checks.append((c, "missing", _missing(c)))
        checks.append((c, "unreadable", ~_missing(c) & ~readable))

    add("id", trimmed("id").rlike("^[0-9]+$"))
    for c in ("budget", "revenue", "popularity", "vote_average"):
        add(c, trimmed(c).rlike(DECIMAL_TEXT))
    for c in ("runtime", "vote_count"):
        add(c, read_int(c).isNotNull())
    add("release_date", read_date("release_date").isNotNull())
    for spec in MOVIE_CHILDREN:
        add(spec.json_column, F.coalesce(json_readable(spec.json_column, spec.element), F.lit(False)))
    return _problem_counts(feed, checks)


def validate_movie_feed(spark, folder):
    """Missing and unreadable movie_feed cells per batch and column, with batch sizes."""
    return validate_movie_feed_of(movie_feed(spark, folder))


def validate_credit_feed_of(feed: DataFrame) -> DataFrame:
    """Per batch: bad movie ids and cast/crew cells, and elements lacking ids."""
    # Person ids must be JSON integers: a quoted number parses as text here and so
    # counts as missing an integer id.
    checks = [("movie_id", "missing", _missing("movie_id"))]
    for spec in (CAST, CREW):
        c = spec.json_column
        parsed = json_array(c, spec.element)
        readable = F.coalesce(json_readable(c, spec.element), F.lit(False))
        checks += [
            (c, "missing", F.col(c).isNull()),
            (c, "unreadable", F.col(c).isNotNull() & ~readable),
            (c, "empty", readable & (F.size(parsed) == 0)),
        ]
        els = F.when(readable, parsed)
        checks += [
            (c, "no_credit_id", F.size(F.filter(els, lambda x: x["credit_id"].isNull()))),
            (c, "no_person_id", F.size(F.filter(els, lambda x: x["id"].isNull()))),
        ]
    return _problem_counts(feed, checks)


def validate_credit_feed(spark, folder):
    """Credit rows with missing ids or bad cells, and elements lacking ids, per batch."""
    return validate_credit_feed_of(credit_feed(spark, folder))


def malformed_json_cells(feed: DataFrame) -> DataFrame:
    """Cells of the five JSON columns that are non-null and not a JSON array of objects."""
    cells = []
    for spec in MOVIE_CHILDREN:
        c = spec.json_column
        bad = F.col(c).isNotNull() & ~F.coalesce(json_readable(c, spec.element), F.lit(False))
        cells.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell"))))
    found = feed.select("source_file", "line_no", "batch_id", "id", F.explode(F.array_compact(F.array(*cells))).alias("_c"))
    out = found.select("source_file", "line_no", "_c.column_name", "batch_id", "id", "_c.cell")
    return out.dropDuplicates(["source_file", "line_no", "column_name"])


def quarantine_malformed_json(spark, folder):
    """Write the unreadable JSON cells of movie_feed to a quarantine table and return it."""
    from reelflow.session import fresh_folder

    path = fresh_folder(spark, "json-quarantine")
    malformed_json_cells(movie_feed(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def _files(feed: DataFrame, name: str) -> DataFrame:
    return feed.groupBy("source_file").agg(
        F.lit(name).alias("feed"), F.max("batch_id").alias("batch_id"), F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
    )


def late_files_of(movie: DataFrame, credit: DataFrame) -> DataFrame:
    """Files that landed after a file of a later batch of the same feed.

    A file is late if the earliest landing of all later batches, a running minimum over
    the feed's batches, came before its own.  Only late files are then joined to the
    batches that overtook them.
    """
    files = _files(movie, "movies").unionByName(_files(credit, "credits"))
    first_landing = files.groupBy("feed", F.col("batch_id").alias("other_batch")).agg(
        F.min("landed_at").alias("other_first")
    )
    later = Window.partitionBy("feed").orderBy(F.desc("other_batch")).rowsBetween(Window.unboundedPreceding, -1)
    overtaken = first_landing.select("feed", F.col("other_batch").alias("batch_id"), F.min("other_first").over(later).alias("_next"))
    late = files.join(overtaken, ["feed", "batch_id"]).where(F.col("_next") < F.col("landed_at"))
    cond = (
        (F.col("f.feed") == F.col("o.feed"))
        & (F.col("o.other_batch") > F.col("f.batch_id"))
        & (F.col("o.other_first") < F.col("f.landed_at"))
    )
    j = late.alias("f").join(first_landing.alias("o"), cond)
    return j.groupBy("f.feed", "f.source_file", "f.batch_id", "f.landed_at", "f.rows").agg(
        F.countDistinct("o.other_batch").alias("overtaken_by")
    ).select("feed", "source_file", "batch_id", "landed_at", "overtaken_by", "rows")


def late_file_report(spark, folder):
    """Landed chunk files that arrived after a file of a later batch of their feed."""
    return late_files_of(movie_feed(spark, folder), credit_feed(spark, folder))


def _arrivals(feed: DataFrame, name: str, id_col: str) -> DataFrame:
    return feed.groupBy("batch_id").agg(
        F.lit(name).alias("feed"),
        F.countDistinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(id_col).alias("distinct_movies"),
        (F.count(F.lit(1)) - F.countDistinct("source_file", "line_no")).alias("repeated_rows"),
        F.count_if(F.col(id_col).isNull()).alias("null_ids"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    ).select("feed", "batch_id", "files", "rows", "distinct_movies", "repeated_rows", "null_ids", "first_landed", "last_landed")


def batch_arrival_summary(spark, folder):
    """Per feed and batch: files, rows, distinct movies, repeats, null ids, landing span."""
    return _arrivals(movie_feed(spark, folder), "movies", "id").unionByName(
        _arrivals(credit_feed(spark, folder), "credits", "movie_id")
    )


def load_lag_of(*landed: DataFrame, first_day: str = "2026-01-01") -> DataFrame:
    """Per batch, the days from the batch's own day to the landing of its last file.

    Batches are days, and batch 1 is ``first_day``.  ``landed`` are tables with a
    ``batch_id`` and a ``landed_at``.
    """
    last = None
    for files in landed:
        part = files.select("batch_id", "landed_at")
        last = part if last is None else last.unionByName(part)
    last = last.groupBy("batch_id").agg(F.max("landed_at").alias("last_landed"))
    day = F.date_add(F.lit(first_day).cast("date"), (F.col("batch_id") - 1).cast("int"))
    return last.select(
        "batch_id", day.alias("batch_day"), "last_landed", F.date_diff(F.col("last_landed").cast("date"), day).alias("lag_days")
    )


def load_lag_by_batch(spark, folder):
    """How long after its day each batch was complete, over both feeds and the raw CSV files."""
    return load_lag_of(*[read(spark, folder) for read in (movie_feed, credit_feed, movie_csv_files, credit_csv_files)])
