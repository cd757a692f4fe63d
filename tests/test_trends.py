"""Weekly gains against the state as of each week's end, and rivals against all pairs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from reelflow.plans.history import movies_as_of
from reelflow.plans.trends import competition, weekly_revenue_gains
from reelflow.sources.feeds import movie_feed
from reelflow.specs import SCHEMAS


def test_gains_equal_the_states_at_each_weeks_end(spark, odd_dir):
    feed = movie_feed(spark, odd_dir).cache()
    found = {(r.week, r.movie_id): (r.title, r.gain, r["rank"]) for r in weekly_revenue_gains(spark, odd_dir).collect()}
    before, expected = {}, {}
    last = feed.agg(F.max("batch_id")).first()[0]
    for week in range(1, -(-last // 7) + 1):
        now = {r.movie_id: r for r in movies_as_of(feed, 7 * week).select("movie_id", "title", "revenue").collect()}
        gains = {
            k: r.revenue - before[k].revenue
            for k, r in now.items()
            if k in before and r.revenue is not None and before[k].revenue is not None and r.revenue > before[k].revenue
        }
        for k, gain in gains.items():
            expected[week, k] = (now[k].title, gain, 1 + sum(other > gain for other in gains.values()))
        before = now
    assert found == expected and found


def test_rivals_equal_a_loop_over_all_pairs(spark):
    """Movies made up for the test, many of them on the same days and in several genres."""
    rng = random.Random(2)
    films = {str(n): (dt.date(2020, 1, 1) + dt.timedelta(rng.randint(0, 40)) if n % 9 else None, rng.choice([None, 0.0, 5.0, 1e9])) for n in range(120)}
    sets = {k: set(rng.sample(range(6), rng.randint(0, 4))) for k in films}
    names = SCHEMAS["movies"].names
    movies = [tuple({"movie_id": k, "release_date": day, "revenue": revenue}.get(name) for name in names) for k, (day, revenue) in films.items()]
    genres = [(k, g, name) for k, own in sets.items() for g in own for name in ("a", "b")] + [(k, -9999, None) for k, own in sets.items() if not own]
    found = competition(spark.createDataFrame(movies, SCHEMAS["movies"]), spark.createDataFrame(genres, SCHEMAS["genres"]), 3)
    result = {r.movie_id: tuple(r)[1:] for r in found.collect()}
    for k, (day, revenue) in films.items():
        if day is None:
            assert k not in result
            continue
        rivals = [o for o, (other, _) in films.items() if o != k and other and abs((other - day).days) <= 3 and sets[o] & sets[k]]
        assert result[k] == (day, revenue, len(rivals), sum(films[o][1] or 0.0 for o in rivals)), k
