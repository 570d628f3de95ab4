"""Find license notices in texts.

Overlapping windows of words are compared with templates by MinHash: a window and a template that share the minimum of
one of several hash functions are a candidate, and the share of the template's five-word shingles that the window holds
decides. A window is at most half as long again as its template, so a notice with at least 80 % of the shingles has a
Jaccard similarity of at least 0.47 with its window, and 24 single-row bands miss it with a probability below one in a
million. A template of fewer than five words is one shingle of its whole length. Only windows around telling words are hashed: a template's telling words are its longest ones, enough of them
that a text without any holds less than 80 % of the shingles. So the choice of windows loses nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftline.llm.labelled import read_table

SHINGLE = 5
BANDS = 24

# Licenses by the names that notices give them: SPDX identifier, family, wordings.
NAMED = (
    ("MIT", "MIT", "under the MIT License"),
    ("Apache-2.0", "Apache", "under the Apache License 2.0", "under the Apache 2.0 License"),
    ("BSD", "BSD", "under the BSD License"),
    ("BSD-2-Clause", "BSD", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD", "BSD 3-Clause License"),
    ("ISC", "ISC", "under the ISC License"),
    ("Unlicense", "Unlicense", "under the Unlicense"),
    ("MPL-2.0", "MPL", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    ("EPL-1.0", "EPL", "Eclipse Public License 1.0", "Eclipse Public License, version 1.0"),
    ("EPL-2.0", "EPL", "Eclipse Public License 2.0", "Eclipse Public License, version 2.0"),
    ("LGPL-2.1", "GPL", "GNU Lesser General Public License, version 2.1", "under the LGPL 2.1"),
    ("LGPL-3.0", "GPL", "GNU Lesser General Public License, version 3", "under the LGPL 3.0"),
    ("AGPL-3.0", "GPL", "GNU Affero General Public License, version 3", "under the AGPL 3.0"),
    ("CC0-1.0", "CC0", "under CC0", "CC0 1.0"),
    ("CC-BY-ND-4.0", "CC", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "CC", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "CC", "Licensed under CC BY-NC-ND 4.0."),
)
SPDX = (
    "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense", "MPL-2.0", "EPL-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
    "AGPL-3.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-ND-4.0", "CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0",
)

# License notices: SPDX identifier, family, wording. Of one family only the wordings that fit a place best are reported.
TEMPLATES = (
    ("MIT", "MIT", "Released under the MIT License."),
    ("MIT", "MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    ("Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "GPL", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL",
        "GPL header",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    ("CC-BY-NC-4.0", "CC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "CC", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "CC", "Licensed under CC BY-SA 4.0."),
    (
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    ("MPL-2.0", "MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("All rights reserved", "reserved", "All rights reserved."),
    ("LGPL", "GPL header", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("AGPL", "GPL header", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("ISC", "ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC0-1.0", "CC0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("EPL-2.0", "EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("Unlicense", "Unlicense", "This is free and unencumbered software released into the public domain."),
    *((name, family, wording) for name, family, *wordings in NAMED for wording in wordings),
    *((name, "SPDX", f"SPDX-License-Identifier: {name}") for name in SPDX),
)


def template_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def telling_words(words: list[str], containment: float) -> list[str]:
    """The longest words of a template, until more of its shingles hold one than a notice may lack; everyday words come last."""
    size = min(SHINGLE, len(words))
    runs = [set(words[i : i + size]) for i in range(len(words) - size + 1)]
    chosen: list[str] = []
    for word in sorted(set(words), key=lambda w: (w in ("under", "general"), -len(w), w)):
        if sum(any(w in run for w in chosen) for run in runs) > (1 - containment) * len(runs) + 1e-9:
            break
        chosen.append(word)
    return chosen


def shingles(words: Column, size: int | Column = SHINGLE) -> Column:
    """Hashes of the runs of ``size`` words; none for fewer words."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(words, i, size)))


def min_hashes(hashes: Column) -> Column:
    """The least value of each of the hash functions, one a band."""

    def low(band: Column) -> Column:
        return F.struct(band.alias("band"), F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, band))).alias("low"))

    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), low)


def windows_around(words: Column, length: int, telling: list[str]) -> Column:
    """Windows for templates of ``length`` words that hold a telling word, as structs of length, place and hashes."""
    size = min(SHINGLE, length)
    step = max(1, (length - size + 1) // 2)
    width = length + step - 1
    spots = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(telling))

    def holding(spot: Column) -> Column:
        return F.sequence(F.greatest(F.lit(0), F.ceil((spot - width + 1) / step).cast("int")), F.floor(spot / step).cast("int"))

    places = F.array_distinct(F.flatten(F.transform(spots, holding)))
    return F.transform(
        places,
        lambda place: F.struct(F.lit(length).alias("length"), (place * step).alias("start"), shingles(F.slice(words, place * step + 1, width), size).alias("held")),
    )


def license_notices(documents: DataFrame, containment: float = 0.8) -> DataFrame:
    """The licenses that texts mention: doc_id, license, containment, for every row of ``documents`` (doc_id, text).

    ``containment`` is the best share of a template's shingles found in one place, at least the one asked for. Null,
    empty and unlicensed texts give no row. Words are runs of a-z and 0-9 in any case.
    """
    spark = documents.sparkSession
    known = [(name, family, template_words(text)) for name, family, text in TEMPLATES]
    by_length: dict[int, set[str]] = {}
    for _, _, words in known:
        by_length.setdefault(len(words), set()).update(telling_words(words, containment))
    templates = (
        spark.createDataFrame(known, "license string, family string, words array<string>")
        .select("license", "family", F.size("words").alias("length"), shingles(F.col("words"), F.least(F.lit(SHINGLE), F.size("words"))).alias("wanted"))
        .select("license", "family", "length", "wanted", F.explode(min_hashes(F.col("wanted"))).alias("hash"))
    )
    text = F.lower("text")
    telling = sorted(set().union(*by_length.values()))
    some = text.contains(telling[0])
    for word in telling[1:]:
        some = some | text.contains(word)
    words = F.filter(F.split(text, "[^a-z0-9]+"), lambda w: w != "")
    likely = documents.where(some).select("doc_id", words.alias("words"))
    around = F.concat(*[windows_around(F.col("words"), length, sorted(telling)) for length, telling in sorted(by_length.items())])
    windows = likely.select("doc_id", F.explode(around).alias("window")).select("doc_id", "window.*").where(F.size("held") > 0)
    hashed = windows.select("doc_id", "length", "start", "held", F.explode(min_hashes(F.col("held"))).alias("hash"))
    met = hashed.join(F.broadcast(templates), ["length", "hash"])
    shared = F.size(F.array_intersect("held", "wanted"))
    fit = F.struct((shared / F.size(F.array_distinct("wanted"))).alias("containment"), shared.alias("shared"))
    hits = F.filter(F.sequence(F.lit(0), F.size("held") - 1), lambda i: F.array_contains("wanted", F.get("held", i)))
    found = met.withColumn("fit", fit).where(F.col("fit.containment") >= containment)
    found = found.select("doc_id", "license", "family", "fit", (F.col("start") + F.array_min(hits)).alias("first"), (F.col("start") + F.array_max(hits)).alias("last"))
    # A wording gives way to a better one of its family that covers its middle.
    covered = found.distinct().withColumn("place", F.explode(F.sequence("first", "last")))
    covered = covered.withColumn("best", F.max("fit").over(Window.partitionBy("doc_id", "family", "place")))
    fitting = covered.where((F.col("place") == F.floor((F.col("first") + F.col("last")) / 2)) & (F.col("fit") == F.col("best")))
    return fitting.groupBy("doc_id", "license").agg(F.max("fit.containment").alias("containment"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licenses it mentions, in alphabetical order."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = license_notices(documents).groupBy("doc_id").agg(F.sort_array(F.collect_list("license")).alias("licenses"))
    return documents.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))
