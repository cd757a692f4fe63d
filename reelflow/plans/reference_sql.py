"""Reference SQL for queries whose result plain SQL can state without JSON parsing.

The statements run in DuckDB over the input tables registered as views under their
names (``movie_feed``, ``credit_feed``, ...).  Tests compare each query's rows with its
statement; the SQL shares no code with the Spark implementation.
"""

_DECIMAL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _trim(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _double(c: str) -> str:
    return f"CASE WHEN regexp_matches({_trim(c)}, {_DECIMAL}) THEN CAST({_trim(c)} AS DOUBLE) END"


def _float(c: str) -> str:
    return f"CASE WHEN regexp_matches({_trim(c)}, {_DECIMAL}) THEN CAST({_trim(c)} AS FLOAT) END"


def _int(c: str) -> str:
    d = _double(c)
    return f"CASE WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END"


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({c} AS DATE) "
        f"WHEN regexp_matches({c}, '^[0-9]{{4}}$') THEN make_date(CAST({c} AS INTEGER), 1, 1) END"
    )


def _movies_from(rows: str) -> str:
    return f"""
SELECT id AS movie_id, title, {_double('budget')} AS budget, homepage, original_language, original_title,
       overview, {_float('popularity')} AS popularity, {_date('release_date')} AS release_date,
       {_double('revenue')} AS revenue, {_int('runtime')} AS runtime, status, tagline,
       {_float('vote_average')} AS vote_average, {_int('vote_count')} AS vote_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, landed_at DESC, source_file DESC, line_no DESC) AS rn
  FROM ({rows}) WHERE id IS NOT NULL
) WHERE rn = 1"""


#: The typed movies table: each id's latest record in delivery order.
MOVIES_TABLE = _movies_from("SELECT * FROM movie_feed")

#: The movies table after batch 45.
MOVIES_AS_OF_BATCH_45 = _movies_from("SELECT * FROM movie_feed WHERE batch_id <= 45")

#: Movies, total and mean revenue per release year.
REVENUE_BY_RELEASE_YEAR = f"""
SELECT strftime(release_date, '%Y') AS period, COUNT(*) AS n_movies,
       SUM(revenue) AS total_revenue, AVG(revenue) AS avg_revenue
FROM ({MOVIES_TABLE}) WHERE release_date IS NOT NULL GROUP BY 1"""

#: Movies and mean rating per 10-minute runtime bucket.
RUNTIME_HISTOGRAM_10 = f"""
SELECT CAST(floor(runtime / 10) * 10 AS INTEGER) AS bucket_start, COUNT(*) AS n_movies,
       AVG(vote_average) AS avg_vote_average
FROM ({MOVIES_TABLE}) WHERE runtime IS NOT NULL AND runtime <> 0 GROUP BY 1"""

#: Movies ranked at most 10 by popularity within their release year, ties kept.
POPULARITY_RANK_WITHIN_YEAR_10 = f"""
SELECT year, CAST(rnk AS INTEGER) AS rank, movie_id, title, popularity FROM (
  SELECT year(release_date) AS year, movie_id, title, popularity,
         rank() OVER (PARTITION BY year(release_date) ORDER BY popularity DESC) AS rnk
  FROM ({MOVIES_TABLE}) WHERE release_date IS NOT NULL AND popularity IS NOT NULL
) WHERE rnk <= 10"""

#: The 20 movies with the highest vote-shrunk rating (q = 0.9).
WEIGHTED_RATING_TOP_20 = f"""
WITH rated AS (SELECT * FROM ({MOVIES_TABLE}) WHERE vote_average IS NOT NULL AND vote_count IS NOT NULL),
stats AS (SELECT AVG(vote_average) AS c, quantile_disc(vote_count, 0.9) AS m FROM rated),
scored AS (
  SELECT movie_id, title, vote_count, vote_average,
         CASE WHEN vote_count + m = 0 THEN c
              ELSE vote_count / (vote_count + m) * vote_average + m / (vote_count + m) * c END AS score
  FROM rated, stats WHERE vote_count >= m)
SELECT CAST(row_number() OVER (ORDER BY score DESC, movie_id) AS INTEGER) AS rank, movie_id, title,
       vote_count, vote_average, score
FROM scored QUALIFY rank <= 20"""

#: Files, rows, distinct movies, repeats, null ids and landing span per feed and batch.
BATCH_ARRIVAL_SUMMARY = """
SELECT 'movies' AS feed, batch_id, COUNT(DISTINCT source_file) AS files, COUNT(*) AS rows,
       COUNT(DISTINCT id) AS distinct_movies, COUNT(*) - COUNT(DISTINCT (source_file, line_no)) AS repeated_rows,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids, MIN(landed_at) AS first_landed, MAX(landed_at) AS last_landed
FROM movie_feed GROUP BY batch_id
UNION ALL
SELECT 'credits', batch_id, COUNT(DISTINCT source_file), COUNT(*), COUNT(DISTINCT movie_id),
       COUNT(*) - COUNT(DISTINCT (source_file, line_no)), COUNT(*) FILTER (WHERE movie_id IS NULL),
       MIN(landed_at), MAX(landed_at)
FROM credit_feed GROUP BY batch_id"""

#: Chunk files that landed after a file of a later batch of the same feed.
LATE_FILE_REPORT = """
WITH files AS (
  SELECT 'movies' AS feed, source_file, MAX(batch_id) AS batch_id, MAX(landed_at) AS landed_at, COUNT(*) AS rows
  FROM movie_feed GROUP BY source_file
  UNION ALL
  SELECT 'credits', source_file, MAX(batch_id), MAX(landed_at), COUNT(*) FROM credit_feed GROUP BY source_file)
SELECT f.feed, f.source_file, f.batch_id, f.landed_at, COUNT(DISTINCT o.batch_id) AS overtaken_by, f.rows
FROM files f JOIN files o ON o.feed = f.feed AND o.batch_id > f.batch_id AND o.landed_at < f.landed_at
GROUP BY f.feed, f.source_file, f.batch_id, f.landed_at, f.rows"""

#: Credit records whose movie id never appears in the movie feed.
CREDITS_WITHOUT_MOVIE = """
SELECT movie_id, arg_max(title, (batch_id, landed_at, source_file, line_no)) AS title, COUNT(*) AS rows,
       MIN(batch_id) AS first_batch, MAX(batch_id) AS last_batch
FROM credit_feed
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM movie_feed WHERE id IS NOT NULL)
GROUP BY movie_id"""

#: Catalogue movies with no credit record ever delivered.
MOVIES_MISSING_CREDITS = f"""
SELECT m.movie_id, m.title, f.first_batch
FROM ({MOVIES_TABLE}) m
JOIN (SELECT id, MIN(batch_id) AS first_batch FROM movie_feed GROUP BY id) f ON f.id = m.movie_id
WHERE m.movie_id NOT IN (SELECT movie_id FROM credit_feed WHERE movie_id IS NOT NULL)"""

#: Every movie_feed row, unchanged (the scan of all batches).
ALL_MOVIE_FEED_ROWS = "SELECT * FROM movie_feed"
