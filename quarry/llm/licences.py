"""Recognising licence texts and notices inside documents.

Each line, sentence, paragraph and whole text is reduced to lower-case words and
compared with licence templates by the Dice coefficient of their word pairs: twice
the number of distinct pairs in common, by the sum of both numbers of distinct
pairs.  So is each run of as many words as a template has that begins with one of
its pairs, which finds notices inside longer sentences.  The coefficient can only
reach the threshold if both numbers are close and the text has most of a
template's pairs, which rules out most comparisons; texts without any of the
templates' telling words are passed over at once.  Everything is a chain of SQL functions over one row.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.sources.tables import table_path

THRESHOLD = 0.8

#: Public licence notices and short licence texts, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
)


def template_pairs(text: str) -> list[str]:
    """The distinct word pairs of a template."""
    words = re.findall(r"[^\W_]+", text.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def telling_words(text: str, threshold: float) -> set[str]:
    """Words of which every part that matches the template has one at least.

    A match lacks only so many of the template's pairs; the longest words are
    taken until they occur in more pairs than that.
    """
    pairs, chosen, covered = template_pairs(text), set(), 0
    spare = len(pairs) * (1 - threshold / (2 - threshold))
    for word in sorted({w for pair in pairs for w in pair.split()}, key=lambda w: (-len(w), w)):
        if covered > spare:
            break
        chosen.add(word)
        covered = sum(not chosen.isdisjoint(pair.split()) for pair in pairs)
    return chosen


def parts_of(text: Column) -> Column:
    """Distinct lines, sentences and paragraphs (between empty lines) of a text, and the text itself."""
    return F.array_distinct(F.concat(
        F.split(text, r"[\r\n]+"), F.split(text, r"(?<=[.!?:;])\s+"), F.split(text, r"\r?\n[ \t]*\r?\n"), F.array(text)))


def word_pairs(text: Column) -> Column:
    """All pairs of neighbouring words of a text, in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.flatten(F.transform(F.array(words), lambda own: F.zip_with(  # the array has the words split only once
        F.slice(own, 1, F.greatest(F.size(own) - 1, F.lit(0))), F.slice(own, 2, F.size(own)),
        lambda a, b: F.concat_ws(" ", a, b))))


def licence_matches(text: Column, templates=TEMPLATES, threshold: float = THRESHOLD) -> Column:
    """Array of (score, licence, template) of the parts that reach the threshold."""
    pairs = [template_pairs(template) for _, template in templates]
    # 2 |A & B| / (|A| + |B|) >= t needs |A| between these multiples of |B|
    narrow, wide = threshold / (2 - threshold), (2 - threshold) / threshold
    least = min(map(len, pairs)) * narrow
    known = F.array(*(F.struct(
        F.lit(licence).alias("licence"), F.lit(i).alias("template"), F.lit(len(own)).alias("size"),
        F.lit(len(re.findall(r"[^\W_]+", templates[i][1])) - 1).alias("run"),
        F.array(*map(F.lit, own)).alias("pairs")) for i, ((licence, _), own) in enumerate(zip(templates, pairs))))

    def match(own: Column, template: Column) -> Column:
        common = F.size(F.array_intersect(own, template["pairs"]))
        return F.struct((2 * common / (F.size(F.array_distinct(own)) + template["size"])).alias("score"),
                        template["licence"].alias("licence"), template["template"].alias("template"))

    def runs(own: Column, template: Column) -> Column:
        begins = F.filter(F.sequence(F.lit(1), F.size(own)),
                          lambda i: F.array_contains(template["pairs"], F.element_at(own, i)))
        return F.transform(begins, lambda i: match(F.slice(own, i, template["run"]), template))

    def matches(own: Column, likely: Column) -> Column:
        inside = F.flatten(F.transform(likely, lambda t: runs(own, t)))
        sets = F.filter(F.transform(parts_of(text), lambda part: F.array_distinct(word_pairs(part))),
                        lambda part: F.size(part) >= least)
        parts = F.flatten(F.transform(sets, lambda part: F.transform(
            F.filter(likely, lambda t: F.size(part).between(t["size"] * narrow, t["size"] * wide)),
            lambda t: match(part, t))))
        return F.when(F.size(likely) > 0, F.concat(inside, parts))

    # arrays of one item have the text's pairs, and the templates of which it has enough, found only once
    scored = F.transform(F.array(word_pairs(text)), lambda own: F.transform(
        F.array(F.filter(known, lambda t: F.size(F.array_intersect(own, t["pairs"])) >= t["size"] * narrow)),
        lambda likely: matches(own, likely))[0])[0]
    found = F.array_distinct(F.filter(scored, lambda found: found["score"] >= threshold))
    telling = sorted(set().union(*(telling_words(template, threshold) for _, template in templates)))
    return F.when(reduce(or_, (F.contains(F.lower(text), F.lit(word)) for word in telling)), found)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the licences it names or quotes, the best match and its score.

    ``licences`` is sorted and empty where nothing reaches the threshold; then
    ``licence`` and ``score`` are null.  A null text has none.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = docs.select("doc_id", F.coalesce(licence_matches(F.col("text")), F.array()).alias("found"))
    best = F.array_max("found")
    return found.select(
        "doc_id", best["licence"].alias("licence"), best["score"].alias("score"),
        F.array_sort(F.array_distinct(F.transform("found", lambda m: m["licence"]))).alias("licences"))
