"""Editions of a licence are found, other texts are not."""

from __future__ import annotations

import hashlib
import re
import textwrap

from paylens.llm import licences
from paylens.llm.licence_texts import FULL, known_texts, long_texts


def test_editions_and_notices(spark, make_docs, prose):
    mit = FULL["MIT"]
    docs = make_docs(
        [
            (1, mit),
            (2, "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace('"', "'")),
            (3, mit + " More words."),
            (4, "First line\nLicensed under CC BY-NC 4.0.\nlast\nreleased under the MIT licence"),
            (5, None),
            (6, ""),
            (7, "\n\n"),
            (8, prose(3000, 1)),
            (9, "This work is licensed under the GNU General Public License, version 3."),
            (10, FULL["ISC"].replace("\n", "\r\n * ")),
            (11, "not Licensed under CC BY-NC 4.0."),
        ]
    )
    known = spark.createDataFrame(known_texts() + [("none", ""), ("none", None)], "licence string, text string")
    got = {(r.doc_id, r.line, r.licence) for r in licences.find_licences(docs, known).collect()}
    assert got == {(1, 0, "MIT"), (2, 0, "MIT"), (4, 2, "CC-BY-NC-4.0"), (4, 4, "MIT"), (9, 0, "GPL-3.0"), (10, 0, "ISC")}
    assert licences.find_licences(make_docs([]), known).count() == 0


def test_whole_licence_files(spark, make_docs):
    """As they lie in source folders: with title and copyright line, lines broken anywhere."""
    holder = "Copyright (c) 2020 Some Body"
    files = [
        ("MIT", f"MIT License\n\n{holder}\n\n{FULL['MIT']}\n"),
        ("MIT", f"The MIT License (MIT)\n{holder}\n{FULL['MIT']}"),
        ("ISC", f"ISC License\n\n{holder}\n\n{FULL['ISC']}"),
        ("BSD-2-Clause", f"BSD 2-Clause License\n\n{holder}\nAll rights reserved.\n\n{FULL['BSD-2-Clause']}"),
        ("BSD-3-Clause", f"{holder}\n\n" + re.sub(r"[1-3]\. (?=Redis|Neither)", "* ", FULL["BSD-3-Clause"])),
    ]
    for licence, text in long_texts().items():
        paragraphs = re.split(r"\n\s*\n", text)
        for width in (50, 97):
            broken = [p if re.search(r"(?m)^\s*Copyright (\(C\)|\[)", p) else textwrap.fill(p, width, break_long_words=False) for p in paragraphs]
            files.append((licence, "\n\n".join(broken)))
        files += [(licence, text), (licence, "\n\n".join(re.split(r"\n\s*\n", text.strip())[1:]))]
    apache = long_texts()["Apache-2.0"]
    files.append(("Apache-2.0", apache[: apache.index("APPENDIX")]))
    known = spark.createDataFrame(known_texts(), "licence string, text string")
    found = licences.find_licences(make_docs([(i, t) for i, (_, t) in enumerate(files)]), known)
    got = {r.doc_id: r.licence for r in found.where("line = 0").collect()}
    assert [(i, k) for i, (k, _) in enumerate(files) if got.get(i) != k] == []
    assert {k for k, _ in files} >= {"GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "Apache-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0"}


def test_lookup_matches_plain_python(spark, make_docs, prose):
    """Texts without copyright lines, so that the plain form needs letters and digits only."""
    names = {f"L{i}": prose(12, i) for i in range(30)}
    docs = [(i, "\n".join([f"  * {prose(12, i % 40).upper()}!", "other words", prose(12, i % 7).replace(" ", ",  ")])) for i in range(90)]
    form = lambda text: " ".join(re.findall(r"[^\W_]+", text.lower()))
    digests = {hashlib.sha256(form(t).encode()).digest(): name for name, t in names.items()}
    want = set()
    for i, text in docs:
        for line, one in enumerate([text, *text.split("\n")]):
            name = digests.get(hashlib.sha256(form(one).encode()).digest())
            want |= {(i, line, name)} if name else set()
    known = spark.createDataFrame(list(names.items()), "licence string, text string")
    assert {tuple(r) for r in licences.find_licences(make_docs(docs), known).collect()} == want
