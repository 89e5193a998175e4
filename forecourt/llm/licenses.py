"""Recognise documents that are a known licence, whatever their spelling.

Entire texts are brought to a canonical form (lower case, no copyright
lines, title or item numbers, one spelling of words that differ between
copies, no punctuation or layout) and their digests are joined with those of known licences.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.tables import read_table

#: A heading such as "The MIT License (MIT)", which many copies leave out.
_TITLE = r"\A\s*[^\n]{0,60}\blicen[cs]e[^a-z0-9\n]*(\([^)\n]*\)[^a-z0-9\n]*)?\n"
#: Lines that name the holder, which differ in every copy. Where a line is wrapped before
#: "copyright notice", "copyright holders" and the like, it belongs to the licence.
_COPYRIGHT = (
    r"(?m)^[^a-z0-9\n]*(copyright(?![a-z]|[^a-z0-9]+(notice|holder|owner|ownership|licen[cs]e|law|statement|interest|disclaimer|doctrine"
    r"|line|patent|permission|treaty|also|and|are|if|in|like|of|on|or|resulting|to|the\s+(software|library))s?\b)"
    r"|\(c\)\s*(copyright|[\d<\[])|©)[^\n]*$|all\s+rights\s+reserved"
)
#: Numbers of list items; some copies have bullets instead. References such as "section 2."
#: look the same and may begin a line as well, so all go, wherever they stand.
_ITEM = r"(?<![\p{L}\p{N}.])(\d{1,2}[.)]|\(?[a-z]\))(?=\s)"
#: Spellings that don't change a licence's meaning, without punctuation, and the one kept.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "http ": "https ",
    "licence": "license",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "recognise": "recognize",
    "sub license": "sublicense",
    "wilful": "willful",
}


def canonical(text: Column) -> Column:
    """The text with everything that may differ between copies of a licence made equal."""
    plain = F.lower(text)
    for pattern in (_TITLE, _COPYRIGHT, _ITEM, r"[^\p{L}\p{N}]+"):
        plain = F.regexp_replace(plain, pattern, " ")
    for spelling, kept in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(kept))
    return F.trim(plain)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(license_id, text)`` of the licences that come with the library, by SPDX name."""
    files = sorted((Path(__file__).parent / "known_licenses").glob("*.txt"))
    return spark.createDataFrame([(f.stem, f.read_text(encoding="utf-8")) for f in files], "license_id string, text string")


def scan(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, digest, license_id)`` for every document; ``license_id`` is null unless the whole text is a licence.

    ``known`` has ``license_id`` and ``text``; of several with one digest the
    first name counts. Null and wordless texts are no licence.
    """
    plain = canonical(F.col("text").cast("string"))
    digest = F.sha2(plain, 256).alias("digest")
    names = known.where(plain != "").select("license_id", digest).groupBy("digest").agg(F.min("license_id").alias("license_id"))
    return documents.select("doc_id", digest).join(names, "digest", "left").select("doc_id", "digest", "license_id")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are a known licence in full."""
    return scan(read_table(spark, tables_dir, "documents"), known_licenses(spark))
