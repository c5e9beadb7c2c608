"""Which licence each file of a tree is under.

Every licence-like sentence is compared with known notices by the cosine of
their TF-IDF vectors, and the file as a whole with full licence texts by the
runs of words that both have.  SPDX identifiers are taken at their word.  Files
without a notice of their own inherit from the nearest directory above them that
holds a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as package_files
from math import log, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.batches import Rows, map_rows
from jobsight.session import save_table

# Notices as they stand in file headers, and the opening words of licence texts.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted provided that the following conditions are met"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    *((name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
             f"Public License as published by the Free Software Foundation, either version {version} of the License, "
             "or (at your option) any later version")
      for name, work, kind, version in (
          ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
          ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
          ("AGPL-3.0", "program", "Affero General", "3"))),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("Proprietary", "All rights reserved"),
)
LEAST_COSINE = 0.6
# Full licence texts are compared by their runs of this many words.
RUN_WORDS = 3
# A licence file consists of notices or a licence text to this share of its words.
LICENCE_FILE_SHARE = 0.5
# Directories with at least one in so many of all files; there can be no more of them than this.
LARGE_DIRECTORIES = 1000

_SIGNS = re.compile(r"licen[cs]e|copyright|rights reserved|permission is hereby|redistribution and use"
                    r"|public domain")
_SPDX = re.compile(r"spdx-license-identifier:\s*(\(*[\w.+:-]*[\w+]\)*(?:\s+(?:and|or|with)\s+\(*[\w.+:-]*[\w+]\)*)*)", re.I)
# A file passes its licence on to its directory only if it has such a name.
LICENCE_FILES = r"(?i)(^|/)(licen[cs]es?|copying|unlicense|copyright|notice)([._-][^/]*)?$"
# Comment marks before and after a line.
_COMMENT = re.compile(r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|;+|--+|<!--|%+|dnl\b)?[ \t]*|[ \t]*(?:\*+/|-->)[ \t]*$")
_SENTENCES = re.compile(r"\n|(?<=[.!?])\s+")
_TERMS = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_VOCABULARY = frozenset(term for _, notice in NOTICES for term in _TERMS.findall(notice.lower()))


def _sentences(text: str) -> dict[str, None]:
    """Sentences of single lines, and those that go on over several lines of a paragraph or comment."""
    paragraphs = re.split(r"\n\s*\n", _COMMENT.sub("", text))
    joined = [" ".join(paragraph.split("\n")) for paragraph in paragraphs if "\n" in paragraph and _SIGNS.search(paragraph.lower())]
    return dict.fromkeys(sentence for part in (text, *joined) for sentence in _SENTENCES.split(part))


def _runs(text: str) -> set[str]:
    terms = _TERMS.findall(text.lower())
    return {" ".join(terms[at:at + RUN_WORDS]) for at in range(len(terms) - RUN_WORDS + 1)}


def licence_texts() -> dict[str, str]:
    """Full licence texts by name."""
    folder = package_files("jobsight.llm") / "licence_texts"
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir()}
    # The Affero licence is the general one but for its name and one section.
    affero = re.sub("(?i)GNU General", "GNU Affero General", texts["GPL-3.0"])
    return dict(sorted(texts.items())) | {"AGPL-3.0": affero}


def document_frequencies(files: DataFrame, text: str = "text") -> tuple[int, dict[str, int]]:
    """The number of texts, and how many of them hold each term of the notices."""
    def count(rows: Rows) -> Iterator[tuple]:
        seen: Counter = Counter()
        for (value,) in rows:
            seen.update(_VOCABULARY.intersection(word.strip(".,;:") for word in (value or "").lower().split()))
            seen[""] += 1
        yield from seen.items()

    found = map_rows(files.select(text), "term string, n long", count).groupBy("term").agg(F.sum("n"))
    counts = {row[0]: row[1] for row in found.collect()}  # no more rows than terms in the notices
    return counts.pop("", 0), counts


class NoticeMatcher:
    """Compares sentences with the notices, terms weighted by how rare they are in the corpus."""

    def __init__(self, texts: int, frequencies: dict[str, int]):
        self._rarest = log(texts + 1) + 1
        self._idf = {term: log((texts + 1) / (frequencies.get(term, 0) + 1)) + 1 for term in _VOCABULARY}
        self._notices = [(name, self._vector(notice)) for name, notice in NOTICES]
        self._sizes, self._names = {}, {}  # runs in each licence text, and the licences with each run
        for name, text in licence_texts().items():
            runs = _runs(text)
            self._sizes[name] = len(runs)
            for run in runs:
                self._names[run] = (*self._names.get(run, ()), name)

    def _vector(self, sentence: str) -> dict[str, float]:
        terms = Counter(_TERMS.findall(sentence.lower()))
        vector = {term: n * self._idf.get(term, self._rarest) for term, n in terms.items()}
        length = sqrt(sum(v * v for v in vector.values())) or 1.0
        return {term: v / length for term, v in vector.items()}

    def best(self, sentence: str) -> tuple[float, str]:
        """The highest cosine and its licence; of equal ones the first notice's."""
        own = self._vector(sentence)
        cosines = [sum(v * own.get(term, 0.0) for term, v in notice.items()) for _, notice in self._notices]
        score = max(cosines)
        return score, self._notices[cosines.index(score)][0]

    def whole(self, text: str) -> tuple[float, str | None, dict[str, float]]:
        """Cosine and name of the licence text most like ``text``, and the share of ``text`` that is in each."""
        runs = _runs(text)
        common = Counter(name for run in self._names.keys() & runs for name in self._names[run])
        cosines = {name: n / sqrt(len(runs) * self._sizes[name]) for name, n in common.items()}
        name = max(sorted(cosines), key=cosines.get, default=None)
        return cosines.get(name, 0.0), name, {name: n / len(runs) for name, n in common.items()}

    def read(self, text: str | None) -> tuple[str | None, float | None, float]:
        """Licence and cosine of the clearest notice, and the share of words that are in notices or its text."""
        if not text or not _SIGNS.search(text.lower()):
            return None, None, 0.0
        score, name, shares = self.whole(text)
        if score >= LEAST_COSINE:
            return name, score, shares[name]
        name, highest, covered = None, None, 0
        for sentence in _sentences(text):
            if _SIGNS.search(sentence.lower()):
                if stated := _SPDX.search(sentence):
                    score, licence = 1.0, stated[1].replace("-only", "")
                else:
                    score, licence = self.best(sentence)
                if score >= LEAST_COSINE:
                    covered += len(sentence.split())
                    if highest is None or score > highest:
                        name, highest = licence, score
        # The texts of licences also hold the longer notices that they ask for.
        return name, highest, max(covered / max(1, len(text.split())), shares.get(name, 0.0))


def scan_licences(files: DataFrame, key: str = "doc_id", path: str = "path", text: str = "text") -> DataFrame:
    """(key, path, licence, cosine, source) for every row of ``files``.

    ``source`` is the file's own path if it has a notice, else the directory it
    inherits from; all three are NULL where neither has any.  Of several licence
    files in a directory the clearest counts, and of equally clear ones the first
    by path.  NULL and empty texts can only inherit, and rows without a path
    cannot.  The path parts are separated by slashes.
    """
    matcher = NoticeMatcher(*document_frequencies(files, text))

    def read(rows: Rows) -> Rows:
        for *names, value in rows:
            yield *names, *matcher.read(value)

    kind = files.schema[key].dataType.simpleString()
    found = save_table(map_rows(files.select(F.col(key).alias("key"), F.col(path).alias("path"), text),
                     f"key {kind}, path string, licence string, cosine double, covered double", read))
    found = found.withColumn("directory", F.regexp_extract("path", r"(?s)^(.*)/", 1))
    clearest = F.min(F.struct((-F.col("cosine")).alias("order"), "path", "licence", "cosine"))
    stated = (found.where((F.col("covered") >= LICENCE_FILE_SHARE) & F.col("path").rlike(LICENCE_FILES)).groupBy(F.col("directory").alias("above"))
              .agg(clearest.alias("file"))
              .select("above", F.struct("file.licence", "file.cosine", F.col("above").alias("source")).alias("inherited")))
    parts = F.split("directory", "/")
    below_root = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = F.array_union(F.array(F.lit("")), below_root)
    sizes = found.groupBy("directory").agg(F.count(F.lit(1)).alias("files"))
    nearest = (sizes.select("directory", F.explode(above).alias("above")).join(stated, "above")
               .groupBy("directory").agg(F.max_by("inherited", F.length("above")).alias("inherited")))
    # Directories with a large share of all files are few enough to be sent to every task.
    large = save_table(sizes.where(F.col("files") * LARGE_DIRECTORIES >= F.lit(found.count()))
                       .join(nearest, "directory", "left").select(F.col("directory").alias("large"), "inherited"))
    in_large = F.col("directory").eqNullSafe(F.col("large"))
    found = (found.join(F.broadcast(large), in_large).drop("large").unionByName(
        found.join(F.broadcast(large), in_large, "left_anti").join(nearest, "directory", "left")))
    own = F.when(F.col("licence").isNotNull(), F.struct("licence", "cosine", F.col("path").alias("source")))
    return (found.withColumn("told", F.coalesce(own, "inherited"))
            .select(F.col("key").alias(key), F.col("path").alias(path), "told.*"))
