"""License notices in made-up documents."""

import random

from retailstar.llm.license_notices import NOTICES
from retailstar.llm.licenses import license_notices


def test_finds_every_notice_where_it_stands(spark):
    rng = random.Random(8)
    filler = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(120)))
    rows, expected = [], set()
    for i in range(600):
        text = filler()
        if i % 3 == 0:
            name, notice = NOTICES[i // 3 % len(NOTICES)]
            text += "\n"
            expected.add((i, name, len(text)))
            text += (notice.upper() if i % 2 else notice.replace(",", " ,")) + " " + filler()
        rows.append((i, text))
    found = license_notices(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {(r.doc_id, r.license, r.start) for r in found.collect()} == expected


def test_headers_and_full_texts(spark):
    texts = dict(NOTICES)
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    expected = {1: "GPL-3.0", 2: "GPL-2.0", 3: "ISC"}
    rows = [(1, gpl), (2, gpl.replace("version 3", "version 2")), (3, isc)]
    full = ["AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "MPL-2.0", "Unlicense"]
    for i, name in enumerate(full, start=10):
        # Made up: one word in a hundred differs, as between editions of a text.
        given = texts[name].split()
        given[50::100] = ["other"] * len(given[50::100])
        rows.append((i, "Some words before. " + " ".join(given)))
        expected[i] = name
    found = license_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted(expected.items())


def test_altered_notice_and_odd_rows(spark):
    notice = NOTICES[4][1].replace("software", "data")
    rows = [(1, notice, "x"), (1, notice, "x"), (2, None, None), (3, "", "x"), (4, "Released under", "x"), (None, "Released under the MIT License", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, license string")
    assert sorted((r.doc_id or 0, r.license) for r in license_notices(df, containment=0.6).collect()) == [(0, "MIT"), (1, "MIT"), (1, "MIT")]
    assert {r.doc_id for r in license_notices(df, containment=0.95).collect()} == {None}
    assert license_notices(df.limit(0)).count() == 0
