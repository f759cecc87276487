"""Licence texts and notices in many spellings."""

from pkgutil import get_data

from huddle.llm import licences
from huddle.llm.licence_texts import IN_FILES, MIT


def found(spark, texts, known=None):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted((r["doc_id"], r["licence"], r["line"]) for r in licences.find_licences(docs, known).collect())


def test_spellings_of_one_text(spark):
    texts = [
        MIT,
        "Copyright (c) 1999 Some Body\nAll rights reserved.\n\n" + MIT.upper(),
        "© 2001 Anyone\n" + MIT.replace("\n", "  \n ").replace('"', "'").replace("sublicense", "sub-licence"),
        MIT.replace("free of charge", "for a fee"),
        "An essay. " + MIT,
    ]
    assert [x for x in found(spark, texts) if x[2] is None] == [(0, "MIT", None), (1, "MIT", None), (2, "MIT", None)]


def test_long_licences(spark):
    whole = [get_data("huddle.llm", f"whole_licences/{name}.txt").decode() for name in IN_FILES]
    apache, gpl = whole[0], whole[2]
    texts = [*whole, *(t.upper().replace("\n", "\r\n") for t in whole), apache.split("   APPENDIX")[0], apache.replace("[yyyy] [name of copyright owner]", "2001 Anyone"),
             gpl.replace("https:", "http:"), "\n\n".join(" ".join(p.split()) for p in gpl.split("\n\n")), gpl.replace("You may", "You may not")]
    expected = [*IN_FILES, *IN_FILES, "Apache-2.0", "Apache-2.0", "GPL-3.0", "GPL-3.0"]
    assert [x for x in found(spark, texts) if x[2] is None] == [(i, name, None) for i, name in enumerate(expected)]


def test_notices_by_line_and_odd_rows(spark):
    texts = [None, "", "\n\n", "Text.\nLicensed under the Apache License, Version 2.0.\nMore.", "licenced under the APACHE licence version 2.0",
             "This is not licensed under the Apache License, Version 2.0.", "word " * 200_000 + "\nReleased under the MIT License.",
             "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: MIT"]
    assert found(spark, texts) == [(3, "Apache-2.0", 2), (4, "Apache-2.0", 1), (6, "MIT", 2), (7, "MIT", 1), (7, "MIT", 2)]


def test_own_list_and_empty_tables(spark):
    known = spark.createDataFrame([("House", "Do as you like.", 1), ("House", "do as you LIKE", 2), ("None", None, 3)], "licence string, text string, line int")
    assert found(spark, ["Do as you like!", "Do as you please."], known) == [(0, "House", 1)]
    assert found(spark, ["Do as you like!"], known.limit(0)) == []
    assert licences.find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
