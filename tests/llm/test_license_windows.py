"""Licence notices inside longer lines, comment blocks and prose."""

from __future__ import annotations

from reelspark.llm.licenses import TEMPLATES, _anchors, _bigrams, licenses


def test_notices_are_found_wherever_lines_break(spark):
    full = max((t for name, t in TEMPLATES if name == "MIT"), key=len).split()
    block = "/*\n * Copyright A. Person\n *\n * " + "\n * ".join(" ".join(full[i : i + 9]) for i in range(0, len(full), 9)) + "\n */\nint main() {}"
    bsd = next(t for name, t in TEMPLATES if name == "BSD-3-Clause")
    rows = ["A small tool. Released under the MIT License. Have fun with it and tell your friends.", block, f"before {bsd.upper()} after " * 3,
            "a permit to reserve the rights of a mit licence in a software", "reserved", "word " * 50_000 + "all rights reserved " + "word " * 10, None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, license int")
    got = {r.doc_id: r for r in licenses(docs).collect()}
    assert [got[i].license for i in range(8)] == ["MIT", "MIT", "BSD-3-Clause", None, None, "all-rights-reserved", None, None]
    assert got[1].dice > 0.95 and all(len({m.license for m in r.matches}) == len(r.matches) for r in got.values())


def test_no_passage_reaches_the_threshold_without_an_anchor():
    for _, text in TEMPLATES:
        m, rest = len(_bigrams(text)), len(set(_bigrams(text)) - set(_anchors(text, 0.8)))
        assert 2 * rest / (m + rest) < 0.8
