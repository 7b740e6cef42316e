"""Licence notices and texts in documents, found by comparing passages with templates.

Document and template are lower-cased, stripped of punctuation and compared as
sets of word bigrams by the Dice coefficient.  Line breaks count as spaces, so a
notice may be wrapped or stand inside a longer line.

A passage that reaches the threshold can lack only some of a template's
bigrams.  So it has at least one of the template's anchors, its most telling
bigrams, which are one more than it can lack.  Each anchor in a document says
where the template would lie; only the words there are compared.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.licence_texts import TEXTS

#: Short notices that name a licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright to this work under CC0 1.0.",
}
#: Other common wordings.
WORDINGS = {
    "Apache-2.0": ("Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 license"),
    "BSD-2-Clause": ("under the BSD 2-Clause License", "under the 2-Clause BSD License"),
    "BSD-3-Clause": ("under the BSD 3-Clause License", "under the 3-Clause BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License",),
    "GPL-2.0": ("under the GNU GPL version 2", "under the GPL v2"),
    "GPL-3.0": ("under the GNU GPL version 3", "under the GPL v3"),
    "MIT": ("under the MIT License", "under the terms of the MIT License"),
    "MPL-2.0": ("under the Mozilla Public License 2.0",),
}
TEMPLATES = {
    name: ((NOTICES[name],) if name in NOTICES else ()) + WORDINGS.get(name, ()) + TEXTS.get(name, ())
    for name in sorted({*NOTICES, *WORDINGS, *TEXTS})
}
_COMMON = frozenset(
    "a all an and any are as at be by for from if in is it its may not of on or other that the this to under use was with you your".split()
)
#: Words that tell licences apart.  A short notice counts only with all of these that its template has.
_NAMES = frozenset(
    "2 3 4 affero apache attribution bsd cc cc0 gnu gpl lesser license mit mozilla nc noncommercial sa sharealike".split()
)
SHORT = 30


def bigrams(text: str) -> list[str]:
    """The word bigrams of a template, in order."""
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def anchors(grams: list[str], threshold: float) -> list[str]:
    """The most telling bigrams, one more than a passage can lack that reaches the threshold."""
    different = list(dict.fromkeys(grams))
    needed = len(different) * threshold / (2 - threshold)
    telling = lambda g: (sum(w in _COMMON for w in g.split()), grams.count(g), -len(g))
    return sorted(different, key=telling)[: len(different) - math.ceil(needed - 1e-9) + 1]


def _names(grams: list[str]) -> list[str]:
    return sorted(_NAMES.intersection(" ".join(grams).split())) if len(grams) < SHORT else []


def _list(items: list[str]) -> Column:
    return F.split(F.lit("|".join(items)), "[|]") if items else F.array().cast("array<string>")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` reads it."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def _line_of_words(plain: Column) -> Column:
    lines = F.transform(
        F.split(plain, "\n"), lambda line, i: F.transform(F.filter(F.split(line, " "), lambda w: w != ""), lambda w: i)
    )
    return F.flatten(lines)


def find_licences(
    docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``licences`` (identifiers, sorted) and ``matches``.

    A match is ``line`` (from 0) where it starts, ``licence`` and ``dice``.  Of
    overlapping matches the one sharing most bigrams with its template stays,
    then the most similar, then the first identifier.  A null text has none.
    """
    known, wanted = [], set()
    for name, texts in sorted(templates.items()):
        for grams in map(bigrams, texts):
            own = anchors(grams, threshold)
            wanted.update(own)
            known.append(
                F.struct(
                    F.lit(name).alias("licence"),
                    _list(grams).alias("order"),
                    _list(list(dict.fromkeys(grams))).alias("grams"),
                    _list(own).alias("anchors"),
                    _list(_names(grams)).alias("names"),
                )
            )
    known, wanted = F.array(*known), _list(sorted(wanted))
    least, most = threshold / (2 - threshold), (2 - threshold) / threshold
    kind = "array<struct<common:int,dice:double,licence:string,start:int,end:int>>"
    nothing = F.array().cast(kind)

    def places(grams: Column, present: Column) -> Column:
        """Template number and where its first word would be, for every anchor."""
        at = F.filter(
            F.transform(grams, lambda g, i: F.when(F.array_contains(present, g), F.struct(g.alias("gram"), i.alias("at")))),
            lambda x: x.isNotNull(),
        )
        of_one = lambda x: F.filter(
            F.transform(
                known,
                lambda t, k: F.when(
                    F.array_contains(t["anchors"], x["gram"]),
                    F.struct(k.alias("k"), (x["at"] - F.array_position(t["order"], x["gram"]) + 1).cast("int").alias("start")),
                ),
            ),
            lambda p: p.isNotNull(),
        )
        return F.array_distinct(F.flatten(F.transform(at, of_one)))

    def compared(grams: Column, t: Column, start: Column, size: Column) -> Column:
        """The part of a window from its first to its last bigram of the template, or null if too few are there."""
        low = F.greatest(start, F.lit(0))
        n = F.size(t["grams"])

        def trimmed(window: Column, common: Column) -> Column:
            hits = F.transform(window, lambda g, i: F.when(F.array_contains(t["grams"], g), i))
            passage = lambda e: F.slice(window, e["a"] + 1, e["b"] - e["a"] + 1)
            named = lambda part: F.size(F.array_except(t["names"], F.split(F.array_join(part, " "), " "))) == 0
            scored = lambda e, part: F.struct(
                common.alias("common"),
                (2.0 * common / (n + F.size(F.array_distinct(part)))).alias("dice"),
                t["licence"].alias("licence"),
                (low + e["a"]).alias("start"),
                (low + e["b"] + 1).alias("end"),
            )
            return _let(
                F.struct(F.array_min(hits).alias("a"), F.array_max(hits).alias("b")),
                lambda e: _let(passage(e), lambda part: F.when(named(part), scored(e, part))),
            )

        return _let(
            F.slice(grams, low + 1, F.greatest(start + size - low, F.lit(0))),
            lambda window: _let(
                F.size(F.array_intersect(window, t["grams"])),
                lambda common: F.when(common >= least * n - 1e-9, trimmed(window, common)),
            ),
        )

    def around(grams: Column, place: Column) -> Column:
        """The window of the template's own size, and one with room for as many added words as the threshold allows."""

        def both(t: Column) -> Column:
            size = F.size(t["order"])
            room = F.ceil(size * (most - 1)).cast("int")
            return F.array(
                compared(grams, t, place["start"], size), compared(grams, t, place["start"] - room, size + 2 * room)
            )

        return _let(F.get(known, place["k"]), both)

    def apart(found: Column) -> Column:
        """The best matches that do not overlap."""
        ranked = F.array_sort(
            F.transform(found, lambda x: F.struct((-x["common"]).alias("c"), (-x["dice"]).alias("d"), x["licence"].alias("l"), x.alias("x")))
        )
        return F.aggregate(
            ranked,
            nothing,
            lambda kept, r: F.when(
                F.exists(kept, lambda k: (k["start"] <= r["x"]["end"]) & (r["x"]["start"] <= k["end"])), kept
            ).otherwise(F.concat(kept, F.array(r["x"]).cast(kind))),
        )

    def matches(grams: Column) -> Column:
        search = lambda present: F.when(F.size(present) == 0, nothing).otherwise(
            apart(
                F.filter(
                    F.flatten(F.transform(places(grams, present), lambda p: around(grams, p))),
                    lambda x: x.isNotNull() & (x["dice"] >= threshold),
                )
            )
        )
        return _let(F.array_intersect(grams, wanted), search)

    plain = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), "[^a-z0-9\\n]+", " ")
    words = F.split(F.trim(F.regexp_replace("plain", "\\s+", " ")), " ")
    grams = _let(words, lambda w: F.transform(F.slice(w, 2, F.size(w)), lambda x, i: F.concat(F.get(w, i), F.lit(" "), x)))
    found = docs.select("doc_id", plain.alias("plain")).select("doc_id", "plain", _let(grams, matches).alias("found"))
    placed = _let(
        _line_of_words(F.col("plain")),
        lambda line: F.transform(
            F.array_sort(F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["licence"].alias("licence"), x["dice"].alias("dice")))),
            lambda x: F.struct(F.get(line, x["start"]).alias("line"), x["licence"].alias("licence"), x["dice"].alias("dice")),
        ),
    )
    none = F.array().cast("array<struct<line:int,licence:string,dice:double>>")
    return found.select("doc_id", F.when(F.size("found") > 0, placed).otherwise(none).alias("matches")).select(
        "doc_id", F.array_sort(F.array_distinct(F.col("matches")["licence"])).alias("licences"), "matches"
    )
