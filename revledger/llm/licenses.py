"""License detection by hashing canonicalized text, using only built-in Spark functions.

A text matches a known license text if they are equal ignoring case, punctuation, whitespace, list markers, copyright
lines and spelling variants. The full text, each paragraph and each line are looked up separately, which detects
notices and headers embedded in a document. There is no partial matching: a sentence that only mentions a license
does not match, and neither does a license with a word changed.

Text is never truncated, and null text is treated as empty. Null ids are treated like any other id, extra columns
are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.llm.license_texts import LONG_LICENSE_DIGESTS, get_known_licenses
from revledger.llm.runtime import text_or_empty

# Require a symbol, year or placeholder after "Copyright", since a wrapped line can also start with that word.
_COPYRIGHT_LINE = r"(?:copyright[ :]*+(?:\(c\)|[©\d<\[])|©|\(c\) *+\d).*+(?:\n[^\p{L}\n]*+all rights reserved[^\p{L}\n]*+$)?"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)] (?=\S)"
_SKIPPED_AT_LINE_START = (
    rf"(?md)^[^\p{{L}}\p{{N}}©(\n]*+(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
)

# Spelling variants found in license texts, mapped to their canonical form.
_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def scan_licenses(
    docs: DataFrame,
    known_texts: Sequence[tuple[str, str]] | None = None,
    known_digests: Sequence[tuple[str, str]] = LONG_LICENSE_DIGESTS,
) -> DataFrame:
    """Return ``doc_id``, ``canonical_sha256``, ``whole_text_license`` and ``licenses`` for each document.

    ``whole_text_license`` is the license that matches the entire text, or null; ties are broken alphabetically.
    ``licenses`` is the sorted list of licenses that match the text, a paragraph or a line. Text without letters or
    digits never matches. Rows are deduplicated on id and canonical text.

    ``known_texts`` holds (identifier, text) pairs, and ``known_digests`` holds (identifier, ``canonical_sha256``)
    pairs from an earlier scan. Only digests are broadcast, and no text is shuffled.
    """
    lines = F.split("canonical", "\n")
    text_and_paragraphs = F.concat(F.array("canonical"), F.split("canonical", "\n\n"))
    segments = F.array_distinct(
        F.concat(F.transform(text_and_paragraphs, _remove_newlines), lines)
    )
    digests = docs.select(
        "doc_id", canonicalize_lines(text_or_empty()).alias("canonical")
    )
    digests = digests.select(
        "doc_id",
        F.transform(segments, lambda segment: F.sha2(segment, 256)).alias("digests"),
    )
    digests = digests.withColumn("canonical_sha256", F.col("digests")[0])
    digests = digests.select(
        "doc_id", "canonical_sha256", F.explode_outer("digests").alias("digest")
    )

    catalog = _build_license_catalog(
        docs.sparkSession,
        get_known_licenses() if known_texts is None else known_texts,
        known_digests,
    )
    is_whole_text = F.col("digest") == F.col("canonical_sha256")
    joined = digests.join(F.broadcast(catalog), "digest", "left").filter(
        is_whole_text | F.col("license").isNotNull()
    )
    return joined.groupBy("doc_id", "canonical_sha256").agg(
        F.min(F.when(is_whole_text, F.col("license"))).alias("whole_text_license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    )


def canonicalize_lines(text: Column) -> Column:
    """Normalize each line to lowercase letters and digits with canonical spelling. Copyright lines become empty."""
    text = F.regexp_replace(F.lower(text), _SKIPPED_AT_LINE_START, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}&\n]++", "")
    for variant, canonical in _SPELLINGS.items():
        text = F.replace(
            text, F.lit(variant.replace(" ", "")), F.lit(canonical.replace(" ", ""))
        )
    return text


def _remove_newlines(canonical: Column) -> Column:
    return F.replace(canonical, F.lit("\n"))


def _build_license_catalog(
    spark: SparkSession,
    texts: Sequence[tuple[str, str]],
    digests: Sequence[tuple[str, str]],
) -> DataFrame:
    def to_dataframe(pairs: Sequence[tuple[str, str]], value_col: str) -> DataFrame:
        pairs_array = F.from_json(F.lit(json.dumps(pairs)), "array<array<string>>")
        rows = spark.range(0, 1, numPartitions=1).select(F.explode(pairs_array))
        return rows.select(
            F.col("col")[0].alias("license"), F.col("col")[1].alias(value_col)
        )

    canonical = F.nullif(_remove_newlines(canonicalize_lines(F.col("text"))), F.lit(""))
    text_digests = to_dataframe(texts, "text").select(
        "license", F.sha2(canonical, 256).alias("digest")
    )
    return text_digests.union(to_dataframe(digests, "digest"))
