"""Plain-Python versions of the table builders, used as the reference in tests.

They read the feeds with pandas and loop over records one at a time, sharing no code
with the Spark implementation.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import math
import re

import numpy as np
import pandas as pd

DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def latest(df: pd.DataFrame, key: str) -> pd.DataFrame:
    df = df[df[key].notna()]
    df = df.sort_values(["batch_id", "landed_at", "source_file", "line_no"])
    return df.groupby(key, sort=False).tail(1)


def number(text):
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return None
    t = text.strip()
    return float(t) if DECIMAL.match(t) else None


def float32(text):
    d = number(text)
    return None if d is None else float(np.float32(text.strip()))


def integer(text):
    d = number(text)
    if d is None or not (-(2**31) - 1 < d < 2**31):
        return None
    return int(d)


def date(text):
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    if re.fullmatch(r"[0-9]{4}", text):
        return dt.date(int(text), 1, 1) if int(text) > 0 else None
    return None


def json_array(text):
    """The list of dict elements of a JSON-array cell, or None when unreadable."""
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return None
    t = text.strip()
    if not t.startswith("["):
        return None
    try:
        value = json.loads(t)
    except ValueError:
        try:
            value = ast.literal_eval(t.replace("null", "None").replace("true", "True").replace("false", "False"))
        except (ValueError, SyntaxError):
            return None
    if not isinstance(value, list) or any(not isinstance(v, dict) for v in value if v is not None):
        return None
    return [v for v in value if v is not None]


def int32(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def movies(feed: pd.DataFrame) -> set[tuple]:
    out = set()
    for r in latest(feed, "id").itertuples():
        out.add((
            r.id, r.title, number(r.budget), r.homepage, r.original_language, r.original_title, r.overview,
            float32(r.popularity), date(r.release_date), number(r.revenue), integer(r.runtime), r.status,
            r.tagline, float32(r.vote_average), integer(r.vote_count),
        ))
    return out


def id_name_child(feed: pd.DataFrame, column: str) -> set[tuple]:
    out = set()
    for r in latest(feed, "id").itertuples():
        els = json_array(getattr(r, column)) or []
        if not els:
            out.add((r.id, -9999, None))
        for e in els:
            i = int32(e.get("id"))
            out.add((r.id, -9999 if i is None else i, text(e.get("name"))))
    return out


def code_child(feed: pd.DataFrame, column: str, code: str) -> set[tuple]:
    out = set()
    for r in latest(feed, "id").itertuples():
        els = json_array(getattr(r, column)) or []
        if not els:
            out.add((r.id, "XX", None))
        seen = set()
        for e in els:
            c = e.get(code)
            c = "XX" if c is None else text(c)
            if c not in seen:
                seen.add(c)
                out.add((r.id, c, text(e.get("name"))))
    return out


def cast(feed: pd.DataFrame) -> set[tuple]:
    out = {}
    for r in latest(feed, "movie_id").itertuples():
        els = json_array(r.cast) or []
        if not els:
            out[(r.movie_id, r.title, None, None, "0000000000", None, None)] = None
        for e in els:
            cid = e.get("credit_id")
            key = (r.movie_id, r.title, int32(e.get("cast_id")), text(e.get("character")),
                   "0000000000" if cid is None else text(cid), int32(e.get("id")), text(e.get("name")))
            if key not in out:
                out[key] = int32(e.get("gender"))
    return {(k[0], k[1], k[2], k[3], k[4], g, k[5], k[6]) for k, g in out.items()}


def crew(feed: pd.DataFrame) -> set[tuple]:
    out = {}
    for r in latest(feed, "movie_id").itertuples():
        els = json_array(r.crew) or []
        if not els:
            out[(r.movie_id, None, "0000000000")] = (r.title, None, None, None, None)
        for e in els:
            cid = e.get("credit_id")
            key = (r.movie_id, int32(e.get("id")), "0000000000" if cid is None else text(cid))
            if key not in out:
                out[key] = (r.title, text(e.get("department")), int32(e.get("gender")), text(e.get("job")), text(e.get("name")))
    return {(k[0], v[0], k[2], v[1], v[2], k[1], v[3], v[4]) for k, v in out.items()}
