"""Licences of files, from headers, licence files or the folders above.

Every licence file, every header and every notice inside a text is compared
with licence texts, usual headers and usual notices by the cosine of their
TF-IDF vectors, where the document frequencies of the templates' terms come
from all files.  A file without a licence of its own takes that of the nearest
folder above it that has a licence file.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import keep

# Whole licence texts, in files named by SPDX identifier.
TEXTS = Path(__file__).parent / "license_texts"
# Usual notices of one line by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause Simplified License",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause New License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0",
    "Unlicense": "Released into the public domain under the Unlicense",
}
# The header that GNU licences recommend, and those of Apache and Mozilla.
GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.

You should have received a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
HEADERS = {
    "GPL-2.0": GNU_HEADER.format(name="General Public License", version="2"),
    "GPL-3.0": GNU_HEADER.format(name="General Public License", version="3"),
    "LGPL-2.1": GNU_HEADER.format(name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": GNU_HEADER.format(name="Lesser General Public License", version="3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
# All templates have one of these, so other texts, paragraphs and lines can't match well.
MARK = "(?i)licen[cs]|redistribution and use|permission to use|public domain"
LICENSE_FILE = r"(?i)^(un)?licen[cs]e([.-].*)?$|^copying([.-].*)?$"
LEAST_COSINE = 0.75
# A title or first paragraph with so many terms names its licence alone.
TITLE_TERMS = 5
# A comment in signs around it, after one line such as an interpreter's name.
_ENCLOSED = r'(?s)^\s*(?:(?:#|<\?)[^\n]*\n\s*)?(?:/\*.*?\*/|<!--.*?-->|""".*?""")'
_COMMENT_LINE = r"^\s*(?:#|//|--|;|%|\*|$)"


def _terms(text: Column) -> Column:
    """Words and numbers in lower case; a version is one term with its number."""
    joined = F.regexp_replace(F.lower(text), "version[^a-z0-9]+(?=[0-9])", "version")
    return F.filter(F.split(joined, "[^a-z0-9]+"), lambda t: t != "")


def default_templates() -> list[tuple[str, str]]:
    """Licences with whole texts, their first paragraphs, headers, the first
    paragraphs of these, and notices."""
    whole = [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))] + list(HEADERS.items())
    first = [(license, text.strip().split("\n\n")[0]) for license, text in whole]
    return whole + [(license, text) for license, text in first if len(text.split()) >= TITLE_TERMS] + list(NOTICES.items())


def _header(text: Column) -> Column:
    """The comment that a file begins with; empty if there is none."""
    enclosed, lines = F.regexp_extract(text, _ENCLOSED, 0), F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(_COMMENT_LINE)), False)
    leading = F.when(code == 0, text).otherwise(F.array_join(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0)).cast("int")), "\n"))
    return F.when(enclosed != "", enclosed).otherwise(F.trim(leading))


def _passages(text: Column, name: Column) -> Column:
    """What may state a file's licence, as structs of ``rank`` and ``passage``:
    the header, and the whole text of a licence file or a file without header
    (0), then paragraphs (1) and lines (2)."""
    marked = lambda parts: F.filter(parts, lambda part: part.rlike(MARK))
    ranked = lambda rank, parts: F.transform(marked(parts), lambda part: F.struct(F.lit(rank).alias("rank"), part.alias("passage")))
    whole = F.transform(F.array(_header(text)), lambda header: F.array(header, F.when((F.trim(header) == "") | name.rlike(LICENSE_FILE), text).otherwise("")))
    return F.concat(ranked(0, F.flatten(whole)), ranked(1, F.split(text, r"\n[ \t#*/;%-]*\n")), ranked(2, F.split(text, "\n")))


def _weights(texts: DataFrame, keys: list[str], rarity: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors, one row for each key and term of the templates."""
    known = texts.select(*keys, F.explode("terms").alias("term")).join(F.broadcast(rarity), "term")
    weighed = known.groupBy(*keys, "term").agg(((1 + F.log(F.count("*"))) * F.first("rarity")).alias("weight"))
    norms = weighed.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighed.join(norms, keys).select(*keys, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def license_scan(files: DataFrame, path: str = "path", text: str = "text", templates: list[tuple[str, str]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """For each row of ``files``: ``path``, ``license`` (NULL if unknown),
    ``cosine`` of what states it and ``found_in``, the file or folder it is
    from.

    Paths have parts divided by ``/``.  A header or whole licence file counts
    before a paragraph, and that before a line; then the closest counts, then
    the first identifier.  ``templates`` are pairs of licence and text, by
    default the usual ones.  NULL and empty texts state nothing, and a file
    without a path has no folder.  Rows that repeat a path share the licence
    found in any of them.  An empty table gives no rows.
    """
    spark = files.sparkSession
    data = files.select(F.col(path).alias("path"), F.regexp_replace(F.col(text), "\r\n?", "\n").alias("text"))
    pairs = [(number, *pair) for number, pair in enumerate(default_templates() if templates is None else templates)]
    notices = spark.createDataFrame(pairs, "template int, license string, text string").select("template", "license", _terms(F.col("text")).alias("terms"))
    vocabulary = sorted({t for (terms,) in notices.select("terms").collect() for t in terms})
    words = F.split(F.lit(" ".join(vocabulary)), " ")
    # One row for each term of the templates comes back.
    seen = data.select(F.explode(F.concat(F.array_intersect(_terms(F.col("text")), words), F.array(F.lit("")))).alias("term"))
    counts = dict(seen.groupBy("term").agg(F.count("*")).collect())
    total = counts.get("", 0)
    rarity = spark.createDataFrame([(t, math.log((total + 1) / (counts.get(t, 0) + 1)) + 1) for t in vocabulary], "term string, rarity double")

    marked = data.where(F.col("text").rlike(MARK) & F.col("path").isNotNull())
    passages = marked.select("path", F.inline(_passages(F.col("text"), F.regexp_extract("path", "([^/]*)$", 1))))
    passages = passages.select("path", "rank", F.md5("passage").alias("passage"), _terms(F.col("passage")).alias("terms")).dropDuplicates(["path", "rank", "passage"])
    found = _weights(keep(passages), ["path", "rank", "passage"], rarity)
    known = F.broadcast(_weights(notices, ["template", "license"], rarity).withColumnRenamed("weight", "of_notice"))
    cosines = found.join(known, "term").groupBy("path", "rank", "passage", "template", "license").agg(F.sum(F.col("weight") * F.col("of_notice")).alias("cosine")).where(F.col("cosine") >= least)
    best = F.min(F.struct("rank", (-F.round("cosine", 9)).alias("far"), "license")).alias("best")
    own = keep(cosines.groupBy("path").agg(best).select("path", F.col("best.license").alias("license"), (-F.col("best.far")).alias("cosine")))

    folder, name = F.regexp_extract("path", "^(.*)/", 1), F.regexp_extract("path", "([^/]*)$", 1)
    licensed = own.where(name.rlike(LICENSE_FILE)).groupBy(folder.alias("above")).agg(F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("best"))
    # Each different folder looks for its nearest ancestor once, for all its files.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    folders = data.where("path is not null").select(folder.alias("folder")).distinct()
    nearest = folders.select("folder", F.inline(above)).join(licensed, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "best")).alias("up"))
    result = data.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    return result.select(
        "path", F.coalesce("license", "up.best.license").alias("license"), F.coalesce("cosine", -F.col("up.best.far")).alias("cosine"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("up.above")).alias("found_in"),
    )
