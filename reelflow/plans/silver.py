"""Jobs over the eight silver tables: build, refresh, describe, expose in SQL, profile.

Every job takes ``(spark, folder)`` where ``folder`` holds the input tables as
``<name>.parquet``; jobs that write put their tables in a new folder under the
session's checkpoint root (see :mod:`reelflow.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.plans.loads import refresh
from reelflow.plans.tables import build_table, empty_like
from reelflow.session import fresh_folder
from reelflow.sources.feeds import credit_feed, movie_feed
from reelflow.sources.warehouse import Warehouse
from reelflow.specs import ALL_TABLES, CREDIT_TABLES, MOVIE_TABLES, SCHEMAS


def built_tables(spark: SparkSession, folder: str, names=ALL_TABLES) -> dict[str, DataFrame]:
    """The named silver tables as their builders compute them from the feeds (unwritten)."""
    mf, cf = movie_feed(spark, folder), credit_feed(spark, folder)
    return {n: build_table(n, mf, cf) for n in names}


def _build_and_write(spark: SparkSession, folder: str, name: str) -> DataFrame:
    wh = Warehouse(spark, fresh_folder(spark, f"build-{name}"))
    wh.write(name, built_tables(spark, folder, [name])[name])
    return wh.read(name)


def build_movies_table(spark, folder):
    """Typed movies, one row per movie id from its latest delivered record (written)."""
    return _build_and_write(spark, folder, "movies")


def build_genres_table(spark, folder):
    return _build_and_write(spark, folder, "genres")


def build_keywords_table(spark, folder):
    return _build_and_write(spark, folder, "keywords")


def build_production_companies_table(spark, folder):
    return _build_and_write(spark, folder, "production_companies")


def build_production_countries_table(spark, folder):
    return _build_and_write(spark, folder, "production_countries")


def build_spoken_languages_table(spark, folder):
    return _build_and_write(spark, folder, "spoken_languages")


def build_cast_table(spark, folder):
    return _build_and_write(spark, folder, "cast")


def build_crew_table(spark, folder):
    return _build_and_write(spark, folder, "crew")


def refresh_movie_tables(spark, folder, warehouse: Warehouse | None = None):
    """Rebuild the six movie tables from all of movie_feed; ``(table_name, rows)``."""
    wh = warehouse or Warehouse(spark, fresh_folder(spark, "refresh-movies"))
    return refresh(spark, wh, movie_feed=movie_feed(spark, folder), tables=MOVIE_TABLES)


def refresh_credit_tables(spark, folder, warehouse: Warehouse | None = None):
    """Rebuild cast and crew from all of credit_feed; ``(table_name, rows)``."""
    wh = warehouse or Warehouse(spark, fresh_folder(spark, "refresh-credits"))
    return refresh(spark, wh, credit_feed=credit_feed(spark, folder), tables=CREDIT_TABLES)


def refreshed_warehouse(spark, folder) -> Warehouse:
    """A new warehouse holding all eight tables rebuilt from the feeds."""
    wh = Warehouse(spark, fresh_folder(spark, "silver"))
    refresh_movie_tables(spark, folder, wh).collect()
    refresh_credit_tables(spark, folder, wh).collect()
    return wh


_TYPE_NAMES = {"StringType": "string", "IntegerType": "int", "DoubleType": "double",
               "FloatType": "float", "DateType": "date"}


def describe_tables(spark: SparkSession, warehouse: Warehouse, tables=ALL_TABLES) -> DataFrame:
    """Stored column names, types and nullability of tables, read back from storage."""
    rows = []
    for t in tables:
        schema = spark.read.parquet(warehouse.current(t).path).schema
        declared = SCHEMAS[t]
        for i, f in enumerate(schema.fields, start=1):
            nullable = f.nullable and declared[f.name].nullable
            rows.append((t, i, f.name, _TYPE_NAMES.get(type(f.dataType).__name__, f.dataType.simpleString()), nullable))
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string, nullable boolean"
    )


def describe_silver_schemas(spark, folder):
    """Column names, types and nullability of the eight tables after a full build."""
    return describe_tables(spark, refreshed_warehouse(spark, folder))


def create_silver_tables(spark, folder, warehouse: Warehouse | None = None):
    """Empty the eight tables, which keep their declared columns; by default those of a full build."""
    wh = warehouse or refreshed_warehouse(spark, folder)
    for t in ALL_TABLES:
        wh.write(t, empty_like(spark, t))
    return describe_tables(spark, wh).drop("nullable")


def register_silver_views(spark, folder):
    """Register the eight written tables as SQL views; ``(view_name, rows)`` per view."""
    wh = refreshed_warehouse(spark, folder)
    wh.register_views(ALL_TABLES)
    counts = None
    for t in ALL_TABLES:
        part = spark.sql(f"SELECT '{t}' AS view_name, COUNT(*) AS rows FROM {t}")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, rows, nulls, null_share)`` for every column.

    One aggregate pass per table counts the rows and every column's nulls together.
    """
    out = None
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = agg.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("rows"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])).alias("_c"),
        ).select(
            "table_name", F.col("_c.column_name").alias("column_name"), "rows",
            F.col("_c.nulls").cast("bigint").alias("nulls"),
            F.when(F.col("rows") > 0, F.col("_c.nulls") / F.col("rows")).alias("null_share"),
        )
        out = long if out is None else out.unionByName(long)
    return out


def silver_null_profile(spark, folder):
    """Rows, nulls and null share of every column of the eight built tables."""
    return null_profile(built_tables(spark, folder))
