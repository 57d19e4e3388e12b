"""Licence detection by canonical digests.

A notice is brought to one canonical form (lower case, no punctuation, no
copyright lines or title, one spelling for equivalent words) and looked up whole, by
digest, in a table of known licence texts. A document's full text and each of its
lines count as texts of their own, so both licence files and the one-line notices
below an article are found.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.llm.text import bind
from registry_geo.session import bounded_broadcast, read_table

#: Equivalent spellings: what is replaced in the lower-cased text, and by what.
SPELLINGS = [
    (r"\b(licence|licences|licenses)\b", "license"),
    (r"\blicenced\b", "licensed"),
    (r"\b(version |v\.? ?)(?=[0-9])", ""),
    (r"\bcreative commons\b", "cc"),
    (r"\battribution\b", "by"),
    (r"\b(noncommercial|non commercial)\b", "nc"),
    (r"\b(sharealike|share alike)\b", "sa"),
    (r"\b(noderivatives|noderivs|no derivatives)\b", "nd"),
    (r"\bgnu general public license\b", "gpl"),
    (r"\bgnu lesser general public license\b", "lgpl"),
    (r"\b(this (work|text|article|file|document|page|content|software|project) is|released|available|distributed|published) "
     r"(?=(licensed )?under\b)", ""),
    (r"^(licensed )?under (the terms of )?(the |a )?", "licensed under "),
    (r"\b(international|unported)\b", ""),
    (r"\b([0-9]+)\.0\b", "$1"),
    (r"\bneither the name of .{1,100}? nor the names of (its|the|any) contributors\b", "neither the name nor contributors"),
    (r"\bcopyright (owner|owners|holders) or contributors\b", "copyright holder or contributors"),
]

#: Names that one-line notices give licences, after "licensed under".
NOTICES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0 License", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0 Unported License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
}

BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Whole licence texts. The long ones are files of the folder ``licenses``.
TEXTS = {
    "BSD-2-Clause": BSD_START + BSD_END,
    "BSD-3-Clause": BSD_START + BSD_NAMES + BSD_END,
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
}

COPYRIGHT_LINE = r"(?m)^(?:[^\w\n(©]|\((?!c\)))*+(?:copyright\W*+(?:c\b|©|[0-9]{4}|by\b)|\(c\)|©)[^\n]*+$"
#: A first line that ends with the word licence, such as "The MIT License (MIT)", if more follows and it is no notice.
TITLE_LINE = r"\A\s*+(?![^\n]*\bunder\b)[^\n]{0,60}?\blicen[sc]e\b[^\w\n(]*+(?:\([^\n()]*+\)[^\w\n]*+)?\n(?=\s*+\S)"
#: The version dot, between digits, is the only punctuation with a meaning.
PUNCTUATION = r"(?:[^\p{L}\p{N}.]++|(?<![0-9])\.|\.(?![0-9]))++"
#: Where any of the spellings occurs. Most lines have none, and one search costs less than every replacement.
SPELLED = r"\b(?:license\b|" + "|".join(pattern.removeprefix(r"\b") for pattern, _ in SPELLINGS) + ")"
MAX_BROADCAST_LICENSES = 100_000


def respelled(text: Column) -> Column:
    """``text`` with one spelling for equivalent words."""
    for pattern, plain in SPELLINGS:
        text = F.regexp_replace(text, pattern, plain)
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"\blicense\b", ""), " +", " "))


def canonical(text: Column) -> Column:
    """One spelling for texts that say the same; empty for a null or a bare copyright line."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, TITLE_LINE, "")
    return bind(F.trim(F.regexp_replace(text, PUNCTUATION, " ")),
                lambda t: F.when(t.rlike(SPELLED), respelled(t)).otherwise(t))


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text; null where nothing is left of it."""
    return bind(canonical(text), lambda t: F.when(t != "", F.sha2(t, 256)))


def forms(text: str) -> set[str]:
    """A licence text with and without what follows its terms, numbers of its clauses, and line breaks in paragraphs."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    texts = {text, terms, terms + end}
    texts |= {re.sub(r"(?m)^ *[0-9]\. ", "", t) for t in texts}
    return texts | {re.sub(r"(?<=\S)\n *(?=\S)", " ", t) for t in texts}


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licence texts and notices as (license, text)."""
    rows = [(name, f"Licensed under the {said}.") for name, all_said in NOTICES.items() for said in all_said]
    long = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("registry_geo.llm").joinpath("licenses").iterdir()}
    rows += [(name, form) for name, text in (TEXTS | long).items() for form in sorted(forms(text))]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: the licence its whole text is, and those its lines name.

    Returns ``doc_id``, ``whole_text`` (a licence or null), ``notices`` (sorted
    licences, empty if none) and ``n_notices`` (lines that are notices). Null
    and empty texts have none. A line repeated within a document counts each
    time; a digest known under several names takes the first.
    """
    digests = known.select(digest(F.col("text")).alias("digest"), "license").where("digest is not null")
    digests = bounded_broadcast(digests.groupBy("digest").agg(F.min("license").alias("license")), MAX_BROADCAST_LICENSES)
    ids = docs.select("doc_id", "text")
    part = lambda whole, text: F.struct(F.lit(whole).alias("whole"), digest(text).alias("digest"))
    whole = F.array(part(True, F.col("text")))
    # A one-line text is already its own line.
    parts = F.when(F.contains("text", F.lit("\n")), F.concat(whole, F.transform(F.split("text", "\n"), lambda t: part(False, t))))
    found = (
        ids.select("doc_id", F.inline(parts.otherwise(whole))).join(digests, "digest")
        .groupBy("doc_id").agg(
            F.min(F.when(F.col("whole"), F.col("license"))).alias("whole_text"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
            F.count_if(~F.col("whole")).alias("n_notices"))
    )
    return ids.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", "whole_text", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document is or names."""
    return scan_licenses(read_table(spark, tables_dir, "documents"), known_licenses(spark))
