"""Licence notices in texts, by the Dice coefficient of word bigrams with known notices.

Texts are normalised to lower-case words. A notice of m bigrams can only reach a coefficient t with a
passage of t/(2-t) m to (2-t)/t m bigrams, so lines, paragraphs and whole texts of other sizes are never
compared with it. Inside longer passages, such as comment blocks, a window as long as the notice is laid
wherever one of its longest bigrams stands. All of it runs as SQL expressions within a row.
"""

from __future__ import annotations

import math
import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.secrets import with_value

#: Notices as they appear in files, by SPDX identifier (or a plain name where there is none).
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("all-rights-reserved", "All rights reserved."),
    ("LGPL", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."""),
    ("AGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License version 2 as published by the Free Software Foundation."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
        "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial
        or non-commercial, and by any means."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
        for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose,
        including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"""),
)
_BREAKS = r"[^\p{L}\p{N}]+"


def _in_order(text: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _bigrams(text: str) -> list[str]:
    return sorted(set(_in_order(text)))


def _templates(templates) -> Column:
    return F.array(*(F.struct(F.lit(name).alias("license"), F.lit(_bigrams(text)).alias("bigrams")) for name, text in templates))


def _anchors(text: str, least: float) -> list[str]:
    """So many of a notice's bigrams, those with the longest words, that no passage reaches ``least``
    without one of them."""
    bigrams = _bigrams(text)
    may_lack = len(bigrams) - math.ceil(len(bigrams) * least / (2 - least) - 1e-9)
    return sorted(bigrams, key=lambda b: (-max(map(len, b.split())), b))[: may_lack + 1]


def _either(bigrams: list[str]) -> str:
    """A pattern for texts with any of the bigrams, grouped by first letter and first word so that most
    words fail at once."""
    def grouped(items, key, body):
        return "(?:" + "|".join(re.escape(k) + body(list(same)) for k, same in groupby(sorted(items), key)) + ")"

    def after(pairs):
        return grouped(pairs, lambda p: p[0][1:], lambda same: r"[^\p{L}\p{N}]+(?:" + "|".join(re.escape(b) for _, b in same) + ")")

    return r"(?i)(?<![\p{L}\p{N}])" + grouped([b.split() for b in bigrams], lambda p: p[0][0], after) + r"(?![\p{L}\p{N}])"


def notice_windows(text: Column, templates=TEMPLATES, least: float = 0.8) -> Column:
    """Structs (dice, license) of the notices found by windows at their anchors, wherever lines break."""
    places = [(b, at, i) for i, (_, t) in enumerate(templates) for b in _anchors(t, least) for at, x in enumerate(_in_order(t)) if x == b]
    anchors = sorted({b for b, *_ in places})
    hint = _either(anchors)
    known = F.array(*(F.struct(F.lit(b).alias("bigram"), F.lit(at).alias("at"), F.lit(i).alias("notice")) for b, at, i in places))
    notices = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(_bigrams(t)).alias("bigrams"), F.lit(len(_in_order(t))).alias("length"))
                        for name, t in templates))

    def search(pairs: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda b, i: F.when(b.isin(anchors), F.struct(b.alias("bigram"), i.alias("at")))), lambda h: h.isNotNull())
        # Start and notice as one number, as Spark tells distinct numbers apart by hashing.
        laid = F.array_distinct(F.flatten(F.transform(hits, lambda h: F.transform(
            F.filter(known, lambda k: k["bigram"] == h["bigram"]),
            lambda k: F.greatest(h["at"] - k["at"], F.lit(0)).cast("long") * len(templates) + k["notice"]))))

        def compare(window: Column, notice: Column) -> Column:
            return F.struct((2.0 * F.size(F.array_intersect(window, notice["bigrams"])) / (F.size(window) + F.size(notice["bigrams"]))).alias("dice"),
                            notice["license"].alias("license"))

        return F.transform(laid, lambda w: with_value(F.element_at(notices, (w % len(templates)).cast("int") + 1), lambda n: with_value(
            F.array_distinct(F.slice(pairs, F.floor(w / len(templates)).cast("int") + 1, n["length"])), lambda window: compare(window, n))))

    words = F.filter(F.split(F.lower(text), _BREAKS), lambda w: w != "")
    pairs = with_value(words, lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))
    return F.when(text.rlike(hint), F.filter(with_value(pairs, search), lambda m: m["dice"] >= least)).otherwise(
        F.array().cast("array<struct<dice:double,license:string>>"))


def license_matches(text: Column, templates=TEMPLATES, least: float = 0.8) -> Column:
    """Structs (dice, license) of the notices in a text, best first, one per licence."""
    passages = F.array_distinct(F.concat(F.split(text, r"\n"), F.split(text, r"\n\s*\n"), F.array(text)))
    sizes = [len(_bigrams(t)) for _, t in templates]
    low, high = min(sizes) * least / (2 - least), max(sizes) * (2 - least) / least
    words = F.transform(passages, lambda p: F.filter(F.split(F.lower(p), _BREAKS), lambda w: w != ""))
    # Repeated bigrams count once, so a passage may have more words than the largest notice allows.
    words = F.filter(words, lambda w: F.size(w) > low)
    pairs = F.transform(words, lambda w: F.array_distinct(F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.concat_ws(" ", a, b))))
    sized = F.filter(pairs, lambda b: F.size(b).between(low, high))

    def compare(b: Column) -> Column:
        near = F.filter(_templates(templates), lambda t: (F.size(t["bigrams"]) >= F.size(b) * (least / (2 - least))) &
                        (F.size(t["bigrams"]) <= F.size(b) * ((2 - least) / least)))
        return F.transform(near, lambda t: F.struct(
            (2.0 * F.size(F.array_intersect(b, t["bigrams"])) / (F.size(b) + F.size(t["bigrams"]))).alias("dice"), t["license"].alias("license")))

    whole = F.filter(F.flatten(F.transform(sized, compare)), lambda m: m["dice"] >= least)
    return with_value(F.array_distinct(F.concat(whole, notice_windows(text, templates, least))), lambda found: F.sort_array(F.filter(
        found, lambda m: ~F.exists(found, lambda o: (o["license"] == m["license"]) & (o["dice"] > m["dice"]))), asc=False))


def licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates=TEMPLATES, least: float = 0.8) -> DataFrame:
    """Per row: the id, the best ``license`` and its ``dice`` (null if none reaches ``least``), and
    all ``matches``, best first.

    Null and empty texts match nothing; of equal coefficients the later name comes first. Repeated
    rows are judged each by itself; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col), license_matches(text, templates, least).alias("matches"))
    return rows.select(id_col, F.try_element_at("matches", F.lit(1))["license"].alias("license"),
                       F.try_element_at("matches", F.lit(1))["dice"].alias("dice"), "matches")


def licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every text of ``documents``."""
    return licenses(spark.read.parquet(f"{folder}/documents.parquet"))
