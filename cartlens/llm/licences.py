"""Licence scans: whole texts, lines and runs of paragraphs are matched to known licences by their digests.

A statement is reduced to a canonical form: lower case, without copyright lines, punctuation
or surplus white space, and with one spelling for equivalent words.  Equal canonical forms
have equal digests, so finding licences is one hash join with a small table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.frames import whole_text

#: Spellings that count as the same, applied in this order to lower-case words.
EQUIVALENT = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("gnu general public license", "gpl"),
    ("creative commons attribution noncommercial", "cc by nc"),
    ("version", "v"),
    ("v 2 0", "v 2"),
    ("v 3 0", "v 3"),
    ("this work is licensed", "licensed"),
    ("this software is licensed", "licensed"),
    ("released under", "licensed under"),
    ("under the terms of the", "under the"),
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""



def _licence_texts() -> Iterator[tuple[str, str]]:
    """Full licence texts, also without their title, and without what follows their terms."""
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text("utf-8")
        terms = text.partition("END OF TERMS AND CONDITIONS")
        for form in {text, terms[0], terms[0] + terms[1]}:
            title, _, body = form.strip().partition("\n\n")
            yield file.name.removesuffix(".txt"), form
            if len(title.split()) <= 12:
                yield file.name.removesuffix(".txt"), body


#: Known statements by SPDX identifier: licence texts and the notices that refer to them.
KNOWN_LICENCES = (
    ("MIT", MIT),
    ("MIT", "The MIT License\n" + MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *_licence_texts(),
)

#: Lines that name a holder, not lines of a licence that happen to begin with these words.
_PROSE = r"(\s*([,;.\n]|\z)|\s+(notices?|holders?|owners?|licen[cs]es?|laws?|statements?|interest|and|or|on|in|to)\b)"
_COPYRIGHT_LINE = (
    rf"(?m)^[^\p{{L}}\n]*(copyright(?!{_PROSE})|\(c\)(?=\s*copyright|[^\n]*\d{{4}})|©|all rights reserved)[^\n]*(\n|\z)"
)


def canonical(text: Column) -> Column:
    """The canonical form, line feeds kept."""
    plain = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    spaced = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    return _one_spelling(F.replace(spaced, F.lit("\n"), F.lit(" \n ")))


def paragraphs(text: Column) -> Column:
    """The canonical forms of what blank lines part, however its lines are wrapped."""
    plain = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    marked = F.regexp_replace(plain, r"\n[^\p{L}\p{N}\n]*\n[^\p{L}\p{N}]*", "\x1e")
    spaced = F.replace(F.regexp_replace(marked, r"[^\p{L}\p{N}\x1e]+", " "), F.lit("\x1e"), F.lit(" \x1e "))
    return F.filter(F.transform(F.split(_one_spelling(spaced), "\x1e"), F.trim), lambda part: part != "")


def _one_spelling(words: Column) -> Column:
    padded = F.concat(F.lit(" "), words, F.lit(" "))
    return reduce(lambda c, pair: F.replace(c, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), EQUIVALENT, padded)


def _digest(text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(text, r"\s+", " ")), 256)


def _parts(text: Column, form: Column) -> Column:
    """Digests of the whole text, of its lines and of its paragraphs, with their places."""
    def part(kind: str, place: Column, words: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), place.cast("int").alias("place"), _digest(words).alias("digest"))

    blocks = paragraphs(text)
    return F.concat(
        F.array(part("text", F.lit(0), F.array_join(blocks, " "))),
        F.transform(F.split(form, "\n"), lambda line, i: part("line", i, line)),
        F.transform(blocks, lambda block, i: part("block", i, block)),
    )


def licence_scan(docs: DataFrame, known: tuple[tuple[str, str], ...] = KNOWN_LICENCES) -> DataFrame:
    """Per document: doc_id, text_licence (of the whole text, or null), line_licences (sorted,
    of its lines), n_lines (how many lines are licence statements) and block_licences (sorted,
    of statements that fill one or more paragraphs in a row).

    Null and empty texts have no licence.  Repeated rows each get their own result.
    """
    spark = docs.sparkSession
    rows = [(i, *row) for i, row in enumerate(known)]
    table = spark.createDataFrame(rows, "id int, licence string, statement string")
    blocks = paragraphs(F.col("statement"))
    whole = table.select("id", "licence", F.lit(0).alias("nth"), F.lit(1).alias("size"), _digest(F.array_join(blocks, " ")).alias("digest"))
    several = table.select("id", "licence", F.size(blocks).alias("size"), F.posexplode(blocks).alias("nth", "block"))
    several = several.select(F.lit("block").alias("kind"), "id", "licence", "nth", "size", _digest(F.col("block")).alias("digest"))
    table = several.unionByName(whole.withColumn("kind", F.explode(F.array(F.lit("text"), F.lit("line")))))
    read = docs.select("doc_id", whole_text().alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    parts = read.select("doc", F.explode(_parts(F.col("text"), canonical(F.col("text")))).alias("part")).select("doc", "part.*")
    found = parts.join(F.broadcast(table), ["kind", "digest"])
    # A statement is there if all its paragraphs follow each other.
    found = found.groupBy("doc", "kind", "id", "licence", "size", (F.col("place") - F.col("nth")).alias("start"))
    found = found.agg(F.countDistinct("nth").alias("n")).where("n = size")

    def of(kind: str, column: str) -> Column:
        return F.collect_set(F.when(F.col("kind") == kind, F.col(column)))

    found = found.groupBy("doc").agg(
        F.min(F.when(F.col("kind") == "text", F.col("licence"))).alias("text_licence"),
        F.sort_array(of("line", "licence")).alias("line_licences"),
        F.size(of("line", "start")).alias("n_lines"),
        F.sort_array(of("block", "licence")).alias("block_licences"),
    )
    out = read.select("doc_id", "doc").join(found, "doc", "left")
    none = F.array().cast("array<string>")
    lines, blocks = (F.coalesce(name, none).alias(name) for name in ("line_licences", "block_licences"))
    return out.select("doc_id", "text_licence", lines, F.coalesce("n_lines", F.lit(0)).alias("n_lines"), blocks)
