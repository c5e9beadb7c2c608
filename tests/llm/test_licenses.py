"""Licence scan over a small made-up tree."""

from jobsight.llm.licenses import licence_texts, scan_licences


def test_own_notice_then_nearest_directory(spark):
    prose = "this text speaks of many other things and has no notice at all. " * 5
    files = {
        "LICENSE": "Released under the MIT License.",
        "a/LICENSE": "Licensed under the Apache License, Version 2.0.",
        "a/b/x.txt": prose,
        "a/b/y.txt": prose + "\nThis work is licensed under the GNU General Public License, version 3.\n" + prose,
        "a/b/w.txt": prose + "\nThis work is licensed under the GNU General Public License, version 2.\n" + prose,
        "ab/x.txt": prose + "The driver's licence was lost, and the copyright of it too.",
        "c/d/e.txt": None,
        "c/d/f.txt": "",
    }
    rows = [(i, p, t, "x") for i, (p, t) in enumerate(files.items())] + [(99, None, prose, "x"), (0, "LICENSE", files["LICENSE"], "x")]
    table = spark.createDataFrame(rows, "doc_id long, path string, text string, licence string")
    got = {r.path: (r.licence, r.source) for r in scan_licences(table).collect()}
    assert got == {
        "LICENSE": ("MIT", "LICENSE"), "a/LICENSE": ("Apache-2.0", "a/LICENSE"), "a/b/x.txt": ("Apache-2.0", "a"),
        "a/b/y.txt": ("GPL-3.0", "a/b/y.txt"), "a/b/w.txt": ("GPL-2.0", "a/b/w.txt"), "ab/x.txt": ("MIT", ""),
        "c/d/e.txt": ("MIT", ""), "c/d/f.txt": ("MIT", ""), None: (None, None)}
    assert scan_licences(table.limit(0)).count() == 0


HEADER = """This {work} is free software; you can redistribute it and/or
modify it under the terms of the GNU {kind}
License as published by the Free Software Foundation; either
version {version} of the License, or (at your option) any later version.

This {work} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY."""


def test_headers_in_comments_and_who_passes_a_licence_on(spark):
    kinds = {"GPL-2.0": ("program", "General Public", "2"), "GPL-3.0": ("program", "General Public", "3"),
             "LGPL-2.1": ("library", "Lesser General Public", "2.1")}
    marks = {"c": ("/*\n", " * ", "\n */\n"), "py": ("", "# ", "\n"), "cpp": ("", "// ", "\n")}
    files = {}
    for name, (work, kind, version) in kinds.items():
        for ending, (start, mark, end) in marks.items():
            lines = HEADER.format(work=work, kind=kind, version=version).split("\n")
            files[f"{name}/x.{ending}"] = start + "\n".join(mark + line for line in lines) + end + "int x = 1;\n" * 3
    # A short text with a notice is no licence file.
    files |= {"d/1.txt": "Two lines.\nThis work is licensed under the GNU General Public License, version 3.", "d/2.txt": "other"}
    table = spark.createDataFrame([(i, *file) for i, file in enumerate(files.items())], "doc_id long, path string, text string")
    got = {r.path: r.licence for r in scan_licences(table).collect()}
    assert got == {path: path.split("/")[0] for path in files if "PL" in path} | {"d/1.txt": "GPL-3.0", "d/2.txt": None}


def test_full_texts_pass_on_and_identifiers_count(spark):
    texts = licence_texts()
    owner = "Copyright (c) 2020 Some Person\n\n"  # made up for the test
    files = {
        "m/LICENSE": owner + texts["MIT"], "m/src/x.py": "x = 1", "a/LICENSE": texts["Apache-2.0"], "a/src/x.py": "x = 1",
        "g/COPYING": texts["GPL-3.0"], "g/x.c": "int x;", "b/LICENSE": owner + texts["BSD-3-Clause"], "b/x.c": "int x;",
        "m/y.py": "# SPDX-License-Identifier: Apache-2.0 OR MIT\n" + "y = 1\n" * 50,
        "m/z.c": "/* SPDX-License-Identifier: GPL-2.0-only */\n" + "int z;\n" * 50,
    }
    table = spark.createDataFrame([(i, *file) for i, file in enumerate(files.items())], "doc_id long, path string, text string")
    got = {r.path: (r.licence, r.source) for r in scan_licences(table).collect()}
    assert got == {
        "m/LICENSE": ("MIT", "m/LICENSE"), "m/src/x.py": ("MIT", "m"),
        "a/LICENSE": ("Apache-2.0", "a/LICENSE"), "a/src/x.py": ("Apache-2.0", "a"),
        "g/COPYING": ("GPL-3.0", "g/COPYING"), "g/x.c": ("GPL-3.0", "g"),
        "b/LICENSE": ("BSD-3-Clause", "b/LICENSE"), "b/x.c": ("BSD-3-Clause", "b"),
        "m/y.py": ("Apache-2.0 OR MIT", "m/y.py"), "m/z.c": ("GPL-2.0", "m/z.c")}


def test_one_large_directory_among_many_small_ones(spark):
    texts = licence_texts()
    rows = [(f"big/{i}.txt", "text") for i in range(1500)] + [(None, "text")] * 700 + [("big/LICENSE", texts["MIT"])]
    rows += [(f"small/{i}/x.txt", "text") for i in range(1500)]
    rows += [(f"small/{i}/LICENSE", texts["Apache-2.0"]) for i in range(0, 1500, 100)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, path string, text string")
    got = {r.doc_id: (r.path, r.licence) for r in scan_licences(table).collect()}
    apache = {f"small/{i}" for i in range(0, 1500, 100)}
    assert got == {i: (path, path and ("MIT" if path.startswith("big/") else
                                       "Apache-2.0" if path.rsplit("/", 1)[0] in apache else None))
                   for i, (path, _) in enumerate(rows)}
