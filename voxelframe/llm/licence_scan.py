"""Licence notices in texts, with DataFrame operations only.

Texts are normalised to lower-case words, and windows of them are compared with licence templates by
the Dice coefficient of their word bigrams: twice the shared bigrams over the bigrams of both. Only
bigrams that a template has can begin or end its best window, so the few places where they stand are
all that is looked at.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of a Creative Commons licence's identifier, and how its full name writes them.
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
_COMMONS_NOTICES = [
    "Licensed under {{CC {part} {version}}}.",
    "This work is licensed under {{CC {part} {version}}}.",
    "Licensed under the Creative Commons {{{name} {version}}} License.",
    "This work is licensed under a Creative Commons {{{name} {version}}} {scope} License.",
]

#: GNU licences: identifier, kind and version.
_GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
_GNU_NOTICES = [
    "This work is licensed under the {{GNU {kind}}} Public License, {{version {version}}}.",
    "Licensed under the {{GNU {kind}}} Public {{License v{version}}}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {kind}}} Public License as published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any later version.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {kind}}} Public License, {{version {version}}}, as published by the Free Software Foundation.",
]

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"

#: Notices and characteristic paragraphs of common licences, by SPDX identifier. Parts in braces tell a
#: licence from its siblings: a passage without them is none of its notices.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the {Apache License}, Version {2.0}."),
    ("Apache-2.0", "Licensed under the {Apache License 2.0}."),
    ("Apache-2.0", "Licensed under the {Apache License}, Version {2.0} (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("BSD-2-Clause", "Licensed under the {BSD 2-Clause} License."),
    ("BSD-2-Clause", _BSD + " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the {distribution. THIS SOFTWARE} IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""),
    ("BSD-3-Clause", _BSD),
    ("BSD-3-Clause", "Licensed under the {BSD 3-Clause} License."),
    *((f"CC-{part}-{version}", notice.format(part=part, name=name if version == "4.0" else name.replace("Derivatives", "Derivs"), version=version, scope=scope))
      for part, name in _COMMONS.items() for version, scope in _COMMONS_VERSIONS.items() for notice in _COMMONS_NOTICES),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    *((licence, notice.format(kind=kind, version=version)) for licence, kind, version in _GNU for notice in _GNU_NOTICES),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


#: Words so frequent in any text that they would rule nothing out.
_FREQUENT = {"a", "an", "and", "any", "as", "at", "by", "for", "in", "is", "it", "not", "of", "on", "or", "that", "the", "this", "to", "was", "with", "you"}


def bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def marks(template: str) -> list[str]:
    """Bigrams of the parts in braces."""
    return [p for part in re.findall(r"\{(.*?)\}", template) for p in bigrams(part)]


def anchor_words(pairs: list[str], least: float) -> set[str]:
    """Words of which every passage that reaches ``least`` has one.

    Such a passage lacks at most n - n * least / (2 - least) of the template's n bigrams, so words that
    take part in more than that many can't all be missing. The longest, which are rare, come first and
    frequent words last.
    """
    spare, chosen = len(pairs) - len(pairs) * least / (2 - least), set()
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (w in _FREQUENT, -len(w), w)):
        if sum(bool(chosen & {*p.split()}) for p in pairs) > spare + 1e-9:
            break
        chosen.add(word)
    return chosen


def _find(words: Column, table: Column, known: list[str], least: float) -> Column:
    """Notices in an array of words: windows that reach ``least``, the best of those that overlap.

    A window starts and ends with bigrams of its template and holds the template's marks. The best has the
    most shared bigrams after those of one side only are taken off.
    """
    named = lambda value, then: F.get(F.transform(F.array(value), then), F.lit(0))  # a one-row transform names a value that is used often
    pairs = F.transform(words, lambda w, i: F.struct(i.alias("at"), F.concat_ws(" ", w, F.get(words, i + 1)).alias("pair")))

    def window(rest: Column, t: Column, x: Column, i: Column) -> Column:
        start, size = F.get(rest, F.lit(0))["at"], F.size(t["bigrams"])
        return named(F.struct(F.least(i + 1, size).alias("shared"), (x["at"] - start + 1 + size).alias("both")), lambda n: F.when(
            2 * n["shared"] >= least * n["both"], F.struct((3 * n["shared"] - n["both"]).alias("rank"), (2 * n["shared"] / n["both"]).alias("dice"),
                                                           t["licence"].alias("licence"), start.alias("start"), x["at"].alias("end"))))

    def from_first(rest: Column, t: Column) -> Column:
        marks_at = F.transform(t["marks"], lambda m: F.array_position(rest["pair"], m))
        return named(marks_at, lambda at: F.when(~F.array_contains(at, 0), named(F.coalesce(F.array_max(at), F.lit(0)), lambda need: F.array_max(
            F.transform(rest, lambda x, i: F.when(i + 1 >= need, window(rest, t, x, i)))))))

    def of_template(own: Column, t: Column) -> Column:
        best = F.transform(own, lambda x, i: F.when(F.get(own, i + t["fewest"] - 1)["at"] - x["at"] < t["longest"],
                                                    named(F.slice(own, i + 1, t["longest"]), lambda rest: from_first(rest, t))))
        beaten = lambda x, other: F.coalesce(other["rank"] > x["rank"], F.lit(False))
        return named(best, lambda b: F.filter(b, lambda x, i: x.isNotNull() & ~beaten(x, F.get(b, i - 1)) & ~beaten(x, F.get(b, i + 1))))

    def of(hits: Column) -> Column:
        possible = F.filter(table, lambda t: (F.size(hits) >= t["fewest"]) & (F.size(F.array_except(t["marks"], hits["pair"])) == 0))
        windows = F.flatten(F.transform(possible, lambda t: named(F.filter(hits, lambda x: F.array_contains(t["bigrams"], x["pair"])), lambda own: of_template(own, t))))
        return named(F.sort_array(windows, asc=False), lambda ranked: F.aggregate(ranked, F.slice(ranked, 1, 0), lambda kept, x: F.when(
            F.exists(kept, lambda k: (k["start"] <= x["end"]) & (x["start"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(x)))))

    return F.array_distinct(F.transform(named(F.filter(pairs, lambda x: x["pair"].isin(known)), of), lambda x: F.struct(
        x["dice"].alias("dice"), x["licence"].alias("licence"), F.array_join(F.slice(words, x["start"] + 1, x["end"] - x["start"] + 2), " ").alias("passage"))))


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """(id, notices): for each row of ``docs`` its distinct passages that reach ``least``.

    A notice is (dice, licence, passage). Passages are runs of words anywhere in the text, over line
    ends as well, and don't overlap; ties go to the name that sorts last. Null and empty texts have no
    notices; repeated rows are scanned each and other columns are not read.
    """
    split = lambda pairs: F.split(F.lit("|".join(pairs)), r"\|") if pairs else F.array().cast("array<string>")
    known = [(name, bigrams(t), marks(t)) for name, t in templates]
    anchors = "|".join(sorted(set().union(*(anchor_words(m, 1.0) if m else anchor_words(b, least) for _, b, m in known))))
    share = least / (2 - least)  # of a template's bigrams, the fewest that a window needs; its inverse bounds the window's length
    table = F.array(*(F.struct(F.lit(n).alias("licence"), split(b).alias("bigrams"), split(m).alias("marks"), F.lit(math.ceil(len(b) * share - 1e-9)).alias("fewest"),
                               F.lit(math.floor(len(b) / share + 1e-9)).alias("longest")) for n, b, m in known))
    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    words = F.split(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]++", " ")), " ")
    found = F.get(F.transform(F.array(words), lambda w: _find(w, table, sorted({p for _, b, _ in known for p in b}), least)), F.lit(0))
    none = F.array().cast("array<struct<dice:double,licence:string,passage:string>>")
    return docs.select(F.col(id_col), F.when(text.rlike(rf"(?<![a-z])(?:{anchors})(?![a-z])"), found).otherwise(none).alias("notices"))
