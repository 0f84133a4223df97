"""Licence scan by canonical digests.

A text is normalised so that editions of the same licence agree: case, punctuation, line
breaks, copyright lines and equivalent spellings no longer matter.  The digest of what is
left is looked up, by a hash join, among the digests of known licences.  Looked up are
entire texts only: a document as a whole, and each of its lines as a text of its own, which
finds one-line notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.licence_texts import known_texts
from paylens.sources.tables import read_table

BROADCAST_TEXTS = 50_000

# A line that names who holds the copyright.  Sentences broken before the word "copyright" and
# items numbered (c) are none: they belong to the text, however its lines are broken.
COPYRIGHT_LINE = (
    r"(?m)^[\s/*#-]*(?:(?i:copyright)\s*(?:(?i:\(c\)|by\b)|[©0-9:<\[{])"
    r"|Copyright\s+(?!(?i:notice|holder|owner|licen|law|act\b|and\b|or\b|in\b|also\b|means\b))"
    r"|(?i:\(c\))\s*(?:(?i:copyright)|[0-9]|\p{Lu}\S*\s+[\p{Lu}0-9])|©).*$"
)

# Spellings that licence comparison treats as the same, each with the one kept.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "organisation": "organization",
    "favour": "favor",
    "honour": "honor",
    "per cent": "percent",
    "v2": "version 2",
    "v3": "version 3",
    "https": "http",
}


def normalised(text: Column) -> Column:
    """``text`` in lower case without copyright lines, words joined by single spaces,
    spellings unified."""
    text = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    text = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for other, kept in SPELLINGS.items():
        if " " in other or other.isalpha() and len(other) > 5:
            text = F.replace(text, F.lit(other), F.lit(kept))
        else:
            text = F.regexp_replace(text, rf"\b{other}\b", kept)
    return text


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, line, licence)`` for every text of ``docs`` whose digest is that of a text
    in ``known (licence, text)``: line 0 is the whole document, others count from 1.

    Null and empty texts match nothing, also where ``known`` has empty ones; repeated rows
    give repeated matches; if several licences share a digest the first by name counts;
    further columns are ignored."""
    digests = known.select("licence", normalised(F.col("text")).alias("form")).where("form != ''")
    digests = digests.groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("licence").alias("licence"), F.min(F.length("form")).alias("size"))
    sizes = [r[0] for r in digests.select("size").distinct().limit(10_000).collect()]
    if digests.count() <= BROADCAST_TEXTS:
        digests = F.broadcast(digests)
    text = F.coalesce("text", F.lit(""))
    texts = F.when(text.contains("\n"), F.concat(F.array(text), F.split(text, "\n"))).otherwise(F.array(text))
    each = docs.select("doc_id", F.posexplode(texts).alias("line", "one"))
    forms = each.select("doc_id", "line", normalised(F.col("one")).alias("form"))
    if len(sizes) < 10_000:  # equal digests have equal lengths, so other lengths need no digest
        forms = forms.where(F.length("form").isin(sizes))
    found = forms.select("doc_id", "line", F.sha2("form", 256).alias("digest")).join(digests, "digest")
    return found.select("doc_id", "line", "licence")


def run_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    known = spark.createDataFrame(known_texts(), "licence string, text string")
    return find_licences(read_table(spark, folder, "documents", ["doc_id", "text"]), known)
