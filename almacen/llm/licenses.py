"""Licence scans: notices found by TF-IDF cosine, inherited from the nearest directory that has one.

Each line of a text is compared with the templates as a sparse vector of
words, weighted by how rare a word is among all texts.  A file without a
notice of its own takes that of the nearest directory above it in which a
licence file states one.  A text that reserves all rights has a notice too, so
it takes no licence from above.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.session import stored

#: SPDX identifiers and the usual wording of their notices and opening lines.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license", "BSD 3-Clause License"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2", "GNU General Public License Version 2, June 1991"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007"),
    "LGPL-3.0": ("This library is licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License Version 3, 29 June 2007"),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
}
SIMILARITY = 0.75
#: What a text without a licence counts as when it reserves all rights.
RESERVED = "LicenseRef-All-Rights-Reserved"
#: Names of files that speak for their directory.
LICENSE_FILES = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"

#: The last word of each phrase is looked for first, which is much faster.
_RESERVES = {
    "reserved": re.compile(r"\ball\s+rights\s+reserved\b"),
    "vorbehalten": re.compile(r"\balle\s+rechte\s+vorbehalten\b"),
    "réservés": re.compile(r"\btous\s+droits\s+réservés\b"),
    "reservados": re.compile(r"\btodos\s+los\s+derechos\s+reservados\b"),
}
_LINES = re.compile(r"[\r\n]|<[^>]*>")
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")


def _reserves_rights(text: str) -> bool:
    text = text.lower()
    return any(word in text and phrase.search(text) for word, phrase in _RESERVES.items())


def _words(line: str) -> list[str]:
    return _WORD.findall(line.lower())


class NoticeMatcher:
    """Compares lines with templates; ``texts_with`` counts the texts that have a template's word."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], n_texts: int, texts_with: Mapping[str, int]) -> None:
        self.weights = {
            word: 1 + math.log((1 + n_texts) / (1 + texts_with.get(word, 0)))
            for notices in templates.values() for notice in notices for word in _words(notice)
        }
        self.other = min(self.weights.values(), default=1.0)
        #: For each word, the templates that have it and its weight there.
        self.index: dict[str, list[tuple[str, int, float]]] = {}
        for name, notices in templates.items():
            for i, notice in enumerate(notices):
                for word, weight in self._vector(notice).items():
                    self.index.setdefault(word, []).append((name, i, weight))

    def _vector(self, line: str) -> dict[str, float]:
        """Unit weights of the words; words that no template has count as the commonest that one has."""
        raw = {word: n * self.weights.get(word, self.other) for word, n in Counter(_words(line)).items()}
        norm = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        return {word: x / norm for word, x in raw.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The template most similar to any line of the text, and the cosine."""
        found: tuple[str | None, float] = (None, 0.0)
        for line in set(_LINES.split(text)):
            cosines: dict[tuple[str, int], float] = {}
            for word, x in self._vector(line).items():
                for name, i, weight in self.index.get(word, ()):
                    cosines[name, i] = cosines.get((name, i), 0.0) + x * weight
            for (name, _), cosine in cosines.items():
                if (cosine, name) > (found[1], found[0] or ""):
                    found = (name, cosine)
        return found


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
    similarity: float = SIMILARITY,
    license_files: str = LICENSE_FILES,
    path_column: str = "path",
    text_column: str = "text",
    keep: tuple[str, ...] = (),
    common_root: bool = True,
) -> DataFrame:
    """The columns ``keep``, ``path``, ``license``, ``similarity`` and ``inherited_from`` for every row of ``files``.

    ``license`` is that of the file's own notice, else ``RESERVED`` if the
    file reserves all rights, else the one stated in the nearest directory
    above, whose path is then ``inherited_from``, else null.  ``similarity``
    is that of the closest template.  ``license_files`` matches the names of
    files that speak for their directory; where several do, the smallest path
    counts.  Without ``common_root`` the first folders of the paths have no
    directory above them in common, as with hosts.  Rows may repeat paths.
    Null texts have no notice and null paths inherit nothing.
    """
    texts = files.select(*keep, F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    vocabulary = sorted({word for notices in templates.values() for notice in notices for word in _words(notice)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = frozenset(vocabulary), Counter()
        for batch in batches:
            total[""] += batch.num_rows
            for text in batch.column(0).to_pylist():
                total.update(known.intersection(_words(text or "")))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    # One row per word of the templates, whatever the number of texts.
    counts = texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n"))
    texts_with = dict(map(tuple, counts.collect()))
    matcher = NoticeMatcher(templates, texts_with.pop("", 0), texts_with)

    def match(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("license", pa.string()), ("similarity", pa.float64())])
        for column in columns:
            found = []
            for text in column.to_pylist():
                name, cosine = matcher.best(text or "")
                if cosine < similarity:
                    name = RESERVED if _reserves_rights(text or "") else None
                found.append({"license": name, "similarity": cosine})
            yield pa.array(found, kind)

    run = F.arrow_udf(match, "struct<license: string, similarity: double>").asNondeterministic()
    own = stored(texts.withColumn("own", run("text")).select(*keep, "path", "own.license", "own.similarity"), "notices")
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    stated = (
        own.filter(F.col("license").isNotNull() & F.regexp_extract("path", r"([^/]*)$", 1).rlike(license_files))
        .groupBy(folder.alias("folder"))
        .agg(F.min_by("license", "path").alias("stated"))
    )
    # Only distinct folders are joined with the folders above them.
    folders = own.filter("license is null and path is not null").select(folder.alias("below")).distinct()
    steps = F.split("below", "/")
    above = folders.select(
        "below",
        F.explode(F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("folder"),
    ).union(folders.filter("below <> ''").select("below", F.lit("").alias("folder")))
    if not common_root:
        above = above.filter("folder <> ''")
    nearest = above.join(stated, "folder").groupBy("below").agg(F.max_by(F.struct("stated", "folder"), F.length("folder")).alias("found"))
    return own.join(nearest, folder == F.col("below"), "left").select(
        *keep,
        "path",
        F.coalesce("license", "found.stated").alias("license"),
        "similarity",
        F.when(F.col("license").isNull(), F.col("found.folder")).alias("inherited_from"),
    )
