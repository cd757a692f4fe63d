"""License notices in documents, against a plain search through all templates."""

import random
import re

from reelflow.llm.licenses import license_matches, license_notices

RANDOM = random.Random(8)
SCHEMA = "doc_id long, text string"
FSF = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
#: Standard headers, as files carry them.
HEADERS = {
    "GPL-2.0-or-later": FSF.format("program", ";", "General Public License", ";", "2"),
    "GPL-3.0-or-later": FSF.format("program", ":", "General Public License", ",", "3"),
    "LGPL-2.1-or-later": FSF.format("library", ";", "Lesser General Public\n * License", ";", "2.1"),
    "LGPL-3.0-or-later": FSF.format("library", ":", "Lesser General Public License", ",", "3"),
    "AGPL-3.0-or-later": FSF.format("program", ":", "Affero General Public License", ",", "3"),
    "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3 of the License.",
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.',
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
    "MIT": "MIT License\n\nCopyright (c) 2020 A. Nobody\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
    "BSD": "Copyright (c) 2020, A. Nobody\nRedistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
}
#: Passages of license texts that speak of another license.
MENTIONS = {
    "GPL-3.0": "you have permission to link or combine any covered work with a work licensed under version 3 of the GNU Affero General Public License into a single combined work, and to convey the resulting work.",
    "AGPL-3.0": "but the work with which it is combined will remain governed by version 3 of the GNU General Public License.",
    "LGPL-3.0": "incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
}


def filler(n):
    return " ".join("".join(RANDOM.choices("aeiourstn", k=RANDOM.randint(2, 7))) for _ in range(n))


def licenses(spark, texts):
    found = license_matches(spark.createDataFrame(list(enumerate(texts)), SCHEMA), license_notices(spark)).collect()
    return [{row.license for row in found if row.doc_id == n} for n in range(len(texts))]


def split(text):
    return [word for word in re.split(r"[\W_]+", (text or "").lower()) if word]


def search(text, templates):
    """Templates in a text, by looking at every place for every template."""
    read = split(text)
    runs = {tuple(read[i : i + 5]) for i in range(max(len(read) - 4, 1))}
    spans = []
    for template in templates:
        naming, whole = split(template.naming), split(template.text)
        wanted = {tuple(whole[i : i + 5]) for i in range(max(len(whole) - 4, 1))}
        if len(wanted & runs) >= 0.8 * len(wanted):
            spans += [(i, i + len(naming), template.template_id) for i in range(len(read)) if read[i : i + len(naming)] == naming]
    return {name for start, end, name in spans if not any(a <= start and end <= b and b - a > end - start for a, b, _ in spans)}


def test_standard_headers_give_one_license(spark):
    names = [*HEADERS, *MENTIONS]
    texts = [f"{filler(30)}. {text} {filler(30)}" for text in (*HEADERS.values(), *MENTIONS.values())]
    assert licenses(spark, texts) == [{name} for name in names]


def test_a_notice_counts_beside_a_mention(spark):
    both = f"{MENTIONS['GPL-3.0']} {filler(20)} It is licensed under version 3 of the GNU Affero General Public License."
    assert licenses(spark, [both]) == [{"GPL-3.0", "AGPL-3.0"}]


def test_wrong_versions_and_loose_words_name_nothing(spark):
    texts = ["licensed under the Apache License, Version 1.1", "either version 3 of the License, or (at your option) any later version", "the licensed license", "under the GNU General Public License, version", None, "", filler(50)]
    assert licenses(spark, texts) == [set()] * len(texts)


def test_matches_equal_a_search_through_all_templates(spark):
    templates = license_notices(spark).collect()
    pieces = [t.text for t in templates]
    texts = [None, "", *pieces, *(" ".join(x for _ in range(4) for x in (filler(RANDOM.randint(0, 9)), RANDOM.choice(pieces))) for _ in range(60)), filler(40_000) + " " + pieces[0]]
    # Texts made up for the test: notices that lack a word here and there.
    texts += [" ".join(w for w in text.split() if RANDOM.random() > 0.03) for text in texts[-61:-1]]
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(*row, "x", 1) for row in rows + rows[:20]], f"{SCHEMA}, license string, template_id int")
    found = license_matches(table, license_notices(spark)).collect()
    assert len(found) == len({(r.doc_id, r.template_id) for r in found})
    assert {(r.doc_id, r.template_id) for r in found} == {(n, name) for n, text in rows for name in search(text, templates)}
    assert license_matches(table.limit(0), license_notices(spark)).count() == 0
    assert license_matches(table, license_notices(spark).limit(0)).count() == 0


def test_common_wordings_name_their_license(spark):
    # Notices made up for the test.
    wordings = {
        "Licensed under the MIT License": "MIT",
        "This software is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under the GNU General Public License, version 3": "GPL-3.0",
        "You may use it under the terms of the GNU General Public License v2.": "GPL-2.0",
        "Licensed under the Apache License, Version 2.0 (the License)": "Apache-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0": "MPL-2.0",
        "It is made available under the Eclipse Public License 2.0": "EPL-2.0",
        "Our tool is distributed under the ISC License": "ISC",
        "This work is licensed under CC0 1.0": "CC0-1.0",
        "The code is released under the Unlicense": "Unlicense",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    table = spark.createDataFrame([(text, f"{filler(20)} {text} {filler(20)}") for text in wordings], "doc_id string, text string")
    found = {(r.doc_id, r.license) for r in license_matches(table, license_notices(spark)).collect()}
    assert found == set(wordings.items())
