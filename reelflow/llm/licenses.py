"""Finding license notices in documents."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.groups import staged
from reelflow.llm.slices import once

#: Licenses with versions, by SPDX identifier; notices word the version in several ways.
VERSIONED = (
    ("Apache-2.0", "Apache License", "2.0"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("MPL-2.0", "Mozilla Public License", "2.0"),
    ("EPL-1.0", "Eclipse Public License", "1.0"),
    ("EPL-2.0", "Eclipse Public License", "2.0"),
)
#: Licenses whose names are so short that a notice is told by the words before them, too.
SHORT = (("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD", "BSD License"), ("GPL-2.0", "GPL v2"), ("GPL-3.0", "GPL v3"))
#: Creative Commons licenses by the short and the long form of their terms.
COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
#: Notices that consist of the words that name the license: its SPDX identifier and the words.
#: Each has five words or more, as shorter ones are no shingle.
NAMES = (
    *((name, f"{lead} the {title}{form}{version}") for name, title, version in VERSIONED for lead in ("under", "terms of") for form in (", version ", " v", " v. ", " ")),
    *((name, f"version {version} of the {title}") for name, title, version in VERSIONED),
    *((name, f"{lead} the {title}") for name, title in SHORT for lead in ("licensed under", "released under", "distributed under", "available under", "terms of")),
    *((f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms, _ in COMMONS[1:]),
    *(("CC-BY-4.0", f"{lead} CC BY 4.0") for lead in ("under", "a", "the")),
    *((f"CC-{terms}-4.0", f"Creative Commons {title} 4.0 International") for terms, title in COMMONS),
    ("MIT", "The MIT License (MIT) Copyright"),
    ("BSD", "under the BSD 2-Clause License"),
    ("BSD", "under the BSD 3-Clause License"),
    ("CC0-1.0", "licensed under CC0 1.0"),
    ("CC0-1.0", "under CC0 1.0 Universal"),
    ("CC0-1.0", "the CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons Zero v1.0 Universal"),
    ("Unlicense", "is licensed under the Unlicense"),
    ("Unlicense", "is released under the Unlicense"),
    # Titles of license texts.
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    # Passages in which a license text speaks of another license.
    ("GPL-3.0", "under version 3 of the GNU Affero General Public License into a single combined work"),
    ("AGPL-3.0", "under version 3 of the GNU General Public License into a single combined work"),
    ("AGPL-3.0", "will remain governed by version 3 of the GNU General Public License"),
    ("LGPL-3.0", "the terms and conditions of version 3 of the GNU General Public License, supplemented by"),
    ("LGPL-3.0", "the GNU GPL refers to version 3 of the GNU General Public License"),
)
#: Longer notices, which may be worded a little differently: the license, the words that must
#: be there as they stand, and the whole notice.
PASSAGES = (
    ("MIT", "permission is hereby granted, free of charge, to any person", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "with or without fee is hereby granted", "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD", "redistribution and use in source and binary forms", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("Unlicense", "is free and unencumbered software", "This is free and unencumbered software released into the public domain"),
    *(
        (license, f"{title} as published by the Free Software Foundation, {version}", f"free software: you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation, {version}{rest}")
        for name, title, number in VERSIONED
        if title.startswith("GNU")
        for license, version, rest in (
            (f"{name}-or-later", f"either version {number}", " of the License, or (at your option) any later version"),
            (name, f"version {number}", " of the License"),
        )
    ),
)
#: Words of notices that many other texts have, too.
COMMON = frozenset("a and any available by distributed either free hereby in is it may not of or permission provided released terms that the this to under version with".split())
NGRAM, CONTAINMENT = 5, 0.8
#: A window has this many shingles (8 words); every second half overlaps the next window.
WINDOW = 4
#: One MinHash value per band.  The permutations order hashes by their distance (XOR) from
#: seeds whose first five bits differ, so each shingle of a window is nearest to some seed
#: unless two shingles agree in those bits, and then 1 + 31 random choices decide.  A
#: notice that shares a single shingle with a window is missed with a chance below 0.001.
BANDS = 32
_RANDOM = random.Random(3)
SEEDS = [((band << 59 | _RANDOM.getrandbits(59)) + 2**63) % 2**64 - 2**63 for band in range(BANDS)]


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_shingles(df: DataFrame, text: str) -> DataFrame:
    """Add ``_shingles``: hashes of all runs of five words, in text order.

    Shorter texts have one of all their words, texts without words none.  Words are runs
    of letters and digits in lower case.
    """
    split = df.withColumn("_words", once(words(F.col(text))))
    last = F.greatest(F.size("_words") - NGRAM, F.lit(0))
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(NGRAM)]))
    shingles = F.when(F.size("_words") > 0, runs).otherwise(F.array().cast("array<bigint>"))
    return split.withColumn("_shingles", once(shingles)).drop("_words")


def telling_words(namings: list[list[str]]) -> list[str]:
    """Words of which a text must hold one to hold any of ``namings`` (lists of words).

    Words that many of them use are taken, so that few words tell them all.
    """
    uses = Counter(word for naming in namings for word in set(naming))
    return sorted({min(naming, key=lambda w: (w in COMMON or w.isdigit(), -uses[w], -len(w), w)) for naming in namings if naming})


def band_values(step: int) -> Column:
    """MinHash values of windows that begin at every ``step``-th shingle, one per band and window.

    A value is the nearest shingle's distance from the band's seed.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("_shingles") - 1, F.lit(0)), F.lit(step))

    def values(start: Column) -> Column:
        near = [F.get("_shingles", start + k) for k in range(WINDOW)]
        return F.array(*[F.least(*[x.bitwiseXOR(F.lit(seed)) for x in near]) for seed in SEEDS])

    return F.flatten(F.transform(starts, values))


def places(naming: str) -> Column:
    """Where the shingles of ``naming`` stand in ``_shingles``, one after the other."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("_shingles") - F.size(naming), F.lit(0)))
    return F.filter(starts, lambda i: (F.get("_shingles", i) == F.get(naming, F.lit(0))) & (F.slice("_shingles", i + 1, F.size(naming)) == F.col(naming)))


def license_notices(spark: SparkSession) -> DataFrame:
    """``template_id, license, naming, text`` of the notices above."""
    notices = [*((name, text, text) for name, text in NAMES), *PASSAGES]
    rows = [F.struct(F.lit(n).alias("template_id"), *[F.lit(value).alias(column) for column, value in zip(("license", "naming", "text"), notice)]) for n, notice in enumerate(notices)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def license_matches(docs: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Notices found in documents: ``key, template_id, license, containment``, a row for each.

    ``templates`` has ``template_id, license, naming, text``.  A template is found where its
    ``naming``, the part of its text that tells the license and version, stands word for
    word, and at least 0.8 of its five-word shingles occur in the document
    (``containment``).  Where the naming of one template is a part of another's, only the
    longer one counts, so each place names one license.  A license text that shows a sample
    notice holds that notice, too.

    Only templates that share a MinHash value of a window with the document are compared.
    Whole texts are read, in built-in expressions.  Texts without any of the words that
    a match cannot lack are not cut into windows.  Templates are a curated list; their MinHash
    values, 32 for each word of a naming at most, become a part of the plan.

    Templates without words are never found, and no templates or documents give no rows.  A
    null or empty text holds nothing.  Rows that repeat both a key and a text are matched
    once.  Other columns are ignored.
    """
    named = with_shingles(templates, "naming").where(F.size("_shingles") > 0)
    bands = staged(named.select("template_id", F.explode(F.array_distinct(band_values(1))).alias("_band")), "license-bands")
    known = with_shingles(named.withColumnRenamed("_shingles", "_naming"), "text").select("template_id", "license", "_naming", F.array_distinct("_shingles").alias("_wanted"))
    known = staged(known.where(F.size("_wanted") > 0), "licenses")
    values = [row["_band"] for row in bands.select("_band").distinct().collect()]

    told = telling_words([row[0] for row in templates.select(words(F.col("naming"))).collect()])
    may_hold = F.col("_lower").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(told)})(?![\p{{L}}\p{{N}}])") if told else F.lit(False)
    lower = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), once(F.lower(text)).alias("_lower"))
    texts = lower.where(may_hold).select("_key", "_text", F.xxhash64("_text").alias("_hash"))
    hit = F.filter(band_values(WINDOW), lambda value: value.isin(values))
    hits = with_shingles(texts, "_text").select("_key", "_hash", "_shingles", once(F.array_distinct(hit)).alias("_hits"))
    near = hits.select("_key", "_hash", "_shingles", F.explode("_hits").alias("_band")).join(F.broadcast(bands), "_band").join(F.broadcast(known), "template_id")
    containment = F.size(F.array_intersect("_wanted", "_shingles")) / F.size("_wanted")
    alike = near.withColumn("containment", containment).where(F.col("containment") >= CONTAINMENT)
    found = alike.select("_key", "_hash", "template_id", "license", "containment", F.size("_naming").alias("_length"), F.explode(places("_naming")).alias("_start")).distinct()

    # A naming is a part of another if one that starts no later ends no earlier.
    end = F.col("_start") + F.col("_length")
    before = Window.partitionBy("_key", "_hash").orderBy("_start", F.desc("_length"), F.desc("containment"), "template_id").rowsBetween(Window.unboundedPreceding, -1)
    longest = found.withColumn("_reached", F.max(end).over(before)).where(F.col("_reached").isNull() | (F.col("_reached") < end))
    return longest.select("_key", "_hash", "template_id", "license", "containment").distinct().drop("_hash").withColumnRenamed("_key", key)
