"""Declarative specs of the eight silver tables.

One spec per table: its columns and types, the JSON column it is exploded from, the fill
values of its placeholder fields, the element fields whose equality collapses rows
(first occurrence in array order wins) and the merge key used by keyed upserts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, I, D, F32, DT = T.StringType(), T.IntegerType(), T.DoubleType(), T.FloatType(), T.DateType()

#: Delivery order of feed rows: a row later in this order supersedes an earlier one.
DELIVERY_ORDER = ("batch_id", "landed_at", "source_file", "line_no")

#: Fill for a credit whose credit_id is absent or null.
CREDIT_SENTINEL = "0000000000"
#: Fill for an integer child id that is absent, null or not a 32-bit JSON integer.
ID_SENTINEL = -9999
#: Fill for an absent or null country or language code.
CODE_SENTINEL = "XX"


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MOVIES_SCHEMA = struct(
    ("movie_id", S), ("title", S), ("budget", D), ("homepage", S), ("original_language", S),
    ("original_title", S), ("overview", S), ("popularity", F32), ("release_date", DT),
    ("revenue", D), ("runtime", I), ("status", S), ("tagline", S), ("vote_average", F32),
    ("vote_count", I),
)

#: The fourteen typed movie attributes (everything but the key).
MOVIE_ATTRIBUTES = tuple(f.name for f in MOVIES_SCHEMA.fields[1:])

MOVIE_FEED_COLUMNS = (
    "id", "budget", "genres", "homepage", "keywords", "original_language", "original_title",
    "overview", "popularity", "production_companies", "production_countries", "release_date",
    "revenue", "runtime", "spoken_languages", "status", "tagline", "title", "vote_average",
    "vote_count",
)
CREDIT_FEED_COLUMNS = ("movie_id", "title", "cast", "crew")
LANDING_COLUMNS = ("batch_id", "source_file", "line_no", "landed_at")


@dataclass(frozen=True)
class ChildSpec:
    """A child table exploded from one JSON-array column of a feed."""

    name: str
    feed: str  # "movies" or "credits"
    json_column: str
    element: T.StructType  # fields as parsed from JSON, in JSON order
    columns: tuple[str, ...]  # element fields in output order
    fills: dict = field(default_factory=dict)
    distinct_on: tuple[str, ...] = ()  # element fields that identify a row
    merge_key: tuple[str, ...] = ()
    carries_title: bool = False

    @property
    def schema(self) -> T.StructType:
        types = {f.name: f.dataType for f in self.element.fields}
        parents = [("movie_id", S)] + ([("title", S)] if self.carries_title else [])
        return struct(*parents, *[(c, types[c]) for c in self.columns])


def _id_name(name: str, json_column: str, element_order=("id", "name")) -> ChildSpec:
    types = {"id": I, "name": S}
    return ChildSpec(
        name=name, feed="movies", json_column=json_column,
        element=struct(*[(f, types[f]) for f in element_order]),
        columns=("id", "name"), fills={"id": ID_SENTINEL}, distinct_on=("id", "name"),
        merge_key=("movie_id", "id"),
    )


def _code_name(name: str, code: str) -> ChildSpec:
    return ChildSpec(
        name=name, feed="movies", json_column=name, element=struct((code, S), ("name", S)),
        columns=(code, "name"), fills={code: CODE_SENTINEL}, distinct_on=(code,),
        merge_key=("movie_id", code),
    )


GENRES = _id_name("genres", "genres")
KEYWORDS = _id_name("keywords", "keywords")
PRODUCTION_COMPANIES = _id_name("production_companies", "production_companies", ("name", "id"))
PRODUCTION_COUNTRIES = _code_name("production_countries", "iso_3166_1")
SPOKEN_LANGUAGES = _code_name("spoken_languages", "iso_639_1")

CAST = ChildSpec(
    name="cast", feed="credits", json_column="cast",
    element=struct(("cast_id", I), ("character", S), ("credit_id", S), ("gender", I), ("id", I), ("name", S)),
    columns=("cast_id", "character", "credit_id", "gender", "id", "name"),
    fills={"credit_id": CREDIT_SENTINEL},
    distinct_on=("cast_id", "character", "credit_id", "id", "name"),
    merge_key=("movie_id", "credit_id"), carries_title=True,
)
CREW = ChildSpec(
    name="crew", feed="credits", json_column="crew",
    element=struct(("credit_id", S), ("department", S), ("gender", I), ("id", I), ("job", S), ("name", S)),
    columns=("credit_id", "department", "gender", "id", "job", "name"),
    fills={"credit_id": CREDIT_SENTINEL}, distinct_on=("id", "credit_id"),
    merge_key=("movie_id", "credit_id"), carries_title=True,
)

MOVIE_CHILDREN = (GENRES, KEYWORDS, PRODUCTION_COMPANIES, PRODUCTION_COUNTRIES, SPOKEN_LANGUAGES)
CREDIT_CHILDREN = (CAST, CREW)
CHILDREN = {s.name: s for s in MOVIE_CHILDREN + CREDIT_CHILDREN}

MOVIE_TABLES = ("movies",) + tuple(s.name for s in MOVIE_CHILDREN)
CREDIT_TABLES = tuple(s.name for s in CREDIT_CHILDREN)
ALL_TABLES = MOVIE_TABLES + CREDIT_TABLES

#: The column of each feed that names the movie.
FEED_KEYS = {"movies": "id", "credits": "movie_id"}


def feed_of(table: str) -> str:
    """The feed that a table derives from: ``"movies"`` or ``"credits"``."""
    return "movies" if table == "movies" else CHILDREN[table].feed


SCHEMAS = {"movies": MOVIES_SCHEMA, **{n: s.schema for n, s in CHILDREN.items()}}
MERGE_KEYS = {"movies": ("movie_id",), **{n: s.merge_key for n, s in CHILDREN.items()}}
