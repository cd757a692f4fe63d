"""Queries against their reference SQL, run in DuckDB over the same input tables."""

import math
import os

import duckdb
import pytest

from reelflow.plans import analytics, batches, history, linking, quality, reference_sql, silver

CASES = [
    ("build_movies_table", silver.build_movies_table, reference_sql.MOVIES_TABLE),
    ("movies_as_of_batch", history.movies_as_of_batch, reference_sql.MOVIES_AS_OF_BATCH_45),
    ("revenue_by_release_period", analytics.revenue_by_release_period, reference_sql.REVENUE_BY_RELEASE_YEAR),
    ("runtime_histogram", analytics.runtime_histogram, reference_sql.RUNTIME_HISTOGRAM_10),
    ("popularity_rank_within_year", analytics.popularity_rank_within_year, reference_sql.POPULARITY_RANK_WITHIN_YEAR_10),
    ("weighted_rating_top_movies", analytics.weighted_rating_top_movies, reference_sql.WEIGHTED_RATING_TOP_20),
    ("batch_arrival_summary", quality.batch_arrival_summary, reference_sql.BATCH_ARRIVAL_SUMMARY),
    ("late_file_report", quality.late_file_report, reference_sql.LATE_FILE_REPORT),
    ("credits_without_movie", linking.credits_without_movie, reference_sql.CREDITS_WITHOUT_MOVIE),
    ("movies_missing_credits", linking.movies_missing_credits, reference_sql.MOVIES_MISSING_CREDITS),
    ("scan_bronze_batches", batches.scan_bronze_batches, reference_sql.ALL_MOVIE_FEED_ROWS),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 3)
    return v


def _sorted_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, job, sql, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in ("movie_feed", "credit_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = job(spark, folder).collect()
    assert _sorted_rows(got) == _sorted_rows(expected)
