"""reelflow: a Spark-native ingest and analytics library for a movie catalogue.

Raw movie and credit deliveries ("bronze" feeds and raw CSV files) are turned into
eight typed "silver" tables -- movies, genres, keywords, production_companies,
production_countries, spoken_languages, cast and crew -- which are then loaded by full
refresh or keyed upsert and queried by analysts.

Everything is expressed with the DataFrame API so Catalyst plans it: scans are pruned
to the columns each step needs, the JSON cells are parsed once per record, and every
grouping is partial-aggregated before its shuffle.
"""

__all__ = ["specs", "session"]
