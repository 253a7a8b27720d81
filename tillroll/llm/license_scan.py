"""Find licence notices in texts.

Templates and texts are compared as sets of word shingles.  A text is read in
overlapping windows, sized so that a notice always lies whole in one of them.  The
smallest shingle hashes of a window, under many hash functions, retrieve the
templates that share one; with 32 functions a notice that fills a quarter of its
window is found with probability 0.9999.  What was retrieved is confirmed by the
exact share of the template's shingles in the window, and by the words that tell
it from its relatives.

Most texts are not read that closely.  For each template there are a few long words
of which every match has one, and a text without any of them is left alone.  Windows
without any shingle of a template are passed over too.  Both only skip what cannot
match.  Everything is built-in column functions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import corpus_table, worked_out_once

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 80
HASHES = 32

# Notices that state a licence, as they are usually written; each line is a wording of its own.
# What stands in braces tells licences and versions apart and must be there word for word.
TEMPLATES = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-notice": (
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met"
    ),
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to",
    "EPL-1.0": "made available under the terms of {the Eclipse Public License v1.0}",
    "EPL-2.0": (
        "made available under the terms of {the Eclipse Public License 2.0}\n"
        "made available under the terms of {the Eclipse Public License v. 2.0}\n"
        "made available under the terms of {the Eclipse Public License v2.0}"
    ),
    "GPL-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "{the GNU General Public License} as published by the Free Software Foundation"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "MIT": "Released under the MIT License.\nLicensed under the MIT License.",
    "MIT-notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of {the Mozilla Public License, v. 2.0}.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
for _name, _kind, _version in (
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
):
    TEMPLATES[_name] = (
        f"This work is licensed under the {{GNU {_kind} Public License, version {_version}}}.\n"
        f"Licensed under the {{GNU {_kind} Public License v{_version}}}."
    )
    TEMPLATES[f"{_name}-notice"] = (
        "is free software: you can redistribute it and/or modify it under the terms of "
        f"{{the GNU {_kind} Public License}} as published by the Free Software Foundation, "
        f"either {{version {_version} of the License}}"
    )
# Tags that name a licence in source files, and the titles of the full texts.
TEMPLATES["SPDX"] = "\n".join(
    f"SPDX-License-Identifier: {tag}"
    for tag in (
        "MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "EPL-2.0", "MPL-2.0",
        "Unlicense", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0",
    )
)
TEMPLATES["Licence-title"] = (
    "Apache License Version 2.0, January 2004\n"
    "GNU General Public License Version 2, June 1991\n"
    "GNU General Public License Version 3, 29 June 2007\n"
    "GNU Lesser General Public License Version 3, 29 June 2007\n"
    "GNU Affero General Public License Version 3, 19 November 2007\n"
    "Mozilla Public License Version 2.0\n"
    "The MIT License (MIT)\n"
    "MIT License Copyright (c)"
)
for _name, _kind in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
        _title = _kind.replace("NoDerivatives", "NoDerivs") if _version == "3.0" else _kind
        TEMPLATES[f"CC-{_name}-{_version}"] = (
            f"This work is licensed under a {{Creative Commons {_title} {_version}}} {_scope} License.\n"
            f"Licensed under CC {_name} {_version}."
        )


def _words(text: Column) -> Column:
    spaced = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    return F.split(F.trim(spaced), " ")


def _template_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _runs(text: str, size: int) -> list[tuple[str, ...]]:
    words = _template_words(text)
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


class Wording(NamedTuple):
    """One wording of a notice as hashes: its distinct shingles, those a text must have, and its minima."""

    name: str
    shingles: list[int]
    required: list[int]
    minima: list[int]


def telling_words(shingles: list[tuple[str, ...]], contained_percent: int) -> set[str]:
    """Long words of which every text that holds ``contained_percent`` of the shingles has one."""
    chosen: set[str] = set()
    words = sorted({word for shingle in shingles for word in shingle}, key=lambda word: (-len(word), word))
    for word in words:
        chosen.add(word)
        if 100 * sum(chosen.isdisjoint(shingle) for shingle in shingles) < contained_percent * len(shingles):
            break
    return chosen


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + n) for n in range(1, size)]))


def _minima(shingles: Column) -> Column:
    """The smallest hash under each hash function; these differ by a mask, so each shingle is hashed once."""
    masks = F.array(*[F.xxhash64(F.lit(seed)) for seed in range(HASHES)])
    return F.transform(masks, lambda mask: F.array_min(F.transform(shingles, lambda s: s.bitwiseXOR(mask))))


def _classes(
    spark: SparkSession, templates: Mapping[str, str]
) -> tuple[dict[tuple[int, int], list[Wording]], list[list[tuple[str, ...]]]]:
    """The wordings by shingle size and window width, and the word runs of each."""
    rows, keys, runs_of = [], [], []
    for name, notice in templates.items():
        for wording in notice.split("\n"):
            size = min(SHINGLE_WORDS, len(_template_words(wording)))
            runs = _runs(wording, size)
            required = [run for part in re.findall(r"\{(.*?)\}", wording) for run in _runs(part, size)]
            rows.append((name, wording.replace("{", "").replace("}", ""), size, [" ".join(run) for run in required]))
            # Two shingles fill a quarter of the windows for four.
            keys.append((size, max(4, 1 << (len(runs) - 1).bit_length())))
            runs_of.append(required or runs)
    hashed = lambda size: F.array_distinct(_shingles(_words(F.lower("wording")), size))
    own = F.transform("required", lambda run: F.get(_shingles(F.split(run, " "), SHINGLE_WORDS), 0))
    by_size = F.coalesce(*[F.when(F.col("size") == size, hashed(size)) for size in sorted({size for size, _ in keys})])
    table = spark.createDataFrame(rows, "name string, wording string, size int, required array<string>").coalesce(1)
    classes: dict[tuple[int, int], list[Wording]] = defaultdict(list)
    found = table.select("name", by_size.alias("shingles"), own.alias("required")).select("*", _minima(F.col("shingles")))
    for key, row in zip(keys, found.collect()):  # one row for each wording
        classes[key].append(Wording(*row))
    return classes, runs_of


def _matches(shingles: Column, width: int, members: Sequence[Wording], contained_percent: int) -> Column:
    """Names of the templates that some window of ``2 * width`` shingles holds, and nulls for the others."""
    known = sorted({s for member in members for s in member.shingles})
    literals = lambda values: F.array(*[F.lit(value) for value in values])

    def name_if_held(windows: Column, member: Wording) -> Column:
        def held(window: Column) -> Column:
            shared = lambda part: F.size(F.array_intersect(window["shingles"], literals(part)))
            retrieved = F.arrays_overlap(window["minima"], literals(member.minima))
            enough = 100 * shared(member.shingles) >= contained_percent * len(member.shingles)
            return retrieved & enough & (shared(member.required) == len(member.required) if member.required else F.lit(True))

        return F.when(F.exists(windows, held), F.lit(member.name))

    starts = F.sequence(F.lit(1), F.greatest(F.size(shingles), F.lit(1)), F.lit(width))
    windows = F.filter(
        F.transform(starts, lambda start: F.slice(shingles, start, 2 * width)),
        lambda window: F.exists(window, lambda s: s.isin(known)),
    )
    signed = F.transform(windows, lambda window: F.struct(window.alias("shingles"), _minima(window).alias("minima")))
    names = worked_out_once(signed, lambda held: F.array(*[name_if_held(held, member) for member in members]))
    return F.when(F.exists(shingles, lambda s: s.isin(known)), names).otherwise(F.array().cast("array<string>"))


def find_licenses(
    documents: DataFrame, templates: Mapping[str, str] = TEMPLATES, contained_percent: int = CONTAINED_PERCENT
) -> DataFrame:
    """``doc_id, licenses`` for each row of ``documents(doc_id, text)``.

    ``licenses`` has the names of the templates of which some window holds at least
    ``contained_percent`` of the shingles, in order.  Each line of a template is a
    wording of its own, and runs of five or more words in braces must be there as they
    are.  A wording of fewer than five words counts as one shingle.  Null and empty
    texts have none; other columns are ignored, repeated rows are judged alike, and an
    empty table gives an empty result.
    """
    classes, runs_of = _classes(documents.sparkSession, templates)
    telling = set().union(*[telling_words(runs, contained_percent) for runs in runs_of])
    # A word that contains another one needs no search of its own.
    telling = sorted(word for word in telling if not any(other in word for other in telling - {word}))
    text = F.lower("text")
    possible = reduce(or_, [text.contains(word) for word in telling])
    read = documents.select("doc_id", F.when(possible, _words(text)).alias("words"))
    sizes = sorted({size for size, _ in classes})

    def names(words: Column) -> Column:
        return F.concat(*[
            worked_out_once(_shingles(words, size), lambda shingles: F.concat(*[
                _matches(shingles, width, members, contained_percent)
                for (own, width), members in classes.items() if own == size
            ]))
            for size in sizes
        ])

    found = F.when(
        F.col("words").isNotNull(), F.sort_array(F.array_distinct(F.array_compact(worked_out_once(F.col("words"), names))))
    )
    return read.select("doc_id", F.coalesce(found, F.array().cast("array<string>")).alias("licenses"))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the whole corpus."""
    return find_licenses(corpus_table(spark, data_dir, "documents"))
