"""Exact deduplication in which no group of copies is too large, with built-in functions only.

One Misra-Gries pass (``freqItems``) names the digests that may be frequent. An exact count verifies them and finds
their winners, which are broadcast, so their other copies are settled where they are read. The remaining digests
are shuffled, and none of them has more than the share ``support`` of the rows.

Texts are equal if they are identical without their ASCII white space, so null, empty and blank texts form one
group. The row with the most code points stays, then that with the smallest ``doc_id``, null last. If that row is
repeated, one of its repeats stays.

Texts of any length are compared whole. Further columns play no part, and no rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.runtime import unique_column_name, materialize, text_or_empty

# Misra-Gries keeps one counter per this share of the rows, which bounds the broadcast at 10,000 winners.
DEFAULT_SUPPORT = 1e-4


def find_exact_duplicates(
    docs: DataFrame, support: float = DEFAULT_SUPPORT
) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id`` of the row that stays, ``group_size``, ``kept`` and ``text_sha256``."""
    # The stored number tells repeats of one row apart, so that even those of a winner are settled without a shuffle.
    claims = _materialize_digests(
        docs, _dedup_priority().withField("row", F.monotonically_increasing_id())
    )
    marked = claims.join(
        F.broadcast(_find_hot_digest_survivors(claims, support)), "digest", "left"
    )

    group = Window.partitionBy("digest").orderBy("claim")
    whole_group = group.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    settled = marked.filter(F.isnotnull("winner")).withColumn(
        "kept", F.col("claim") == F.col("winner")
    )
    contested = marked.filter(F.isnull("winner")).withColumns(
        {
            "winner": F.first("claim").over(whole_group),
            "group_size": F.count("*").over(whole_group),
            "kept": F.row_number().over(group) == 1,
        }
    )
    return settled.unionByName(contested).select(
        "claim.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, support: float = DEFAULT_SUPPORT
) -> DataFrame:
    """The rows that stay, with all their columns. The texts of a frequent digest's losers are never shuffled."""
    digest, claim, winner, place = (
        unique_column_name(name, docs)
        for name in ("digest", "claim", "winner", "place")
    )
    winners = (
        _find_hot_digest_survivors(
            _materialize_digests(docs, _dedup_priority()), support
        )
        .select("digest", "winner")
        .toDF(digest, winner)
    )
    marked = docs.withColumns({digest: _text_digest(), claim: _dedup_priority()}).join(
        F.broadcast(winners), digest, "left"
    )
    contested = marked.filter(F.isnull(winner) | (F.col(claim) == F.col(winner)))
    ranked = contested.withColumn(
        place, F.row_number().over(Window.partitionBy(digest).orderBy(claim))
    )
    return ranked.filter(F.col(place) == 1).drop(digest, claim, winner, place)


def _text_digest() -> Column:
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", ""), 256)
    )


def _dedup_priority() -> Column:
    """A row's claim to stay; the least wins."""
    return F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    )


def _materialize_digests(docs: DataFrame, claim: Column) -> DataFrame:
    return materialize(
        docs.select(_text_digest().alias("digest"), claim.alias("claim")), "digests"
    )


def _find_hot_digest_survivors(claims: DataFrame, support: float) -> DataFrame:
    """``digest``, ``winner`` and ``group_size`` of the at most ``1 / support`` groups above that share of the rows."""
    # One summary per core and not per file, since a single task merges them.
    spelt = claims.select(F.hex("digest").alias("digest")).coalesce(
        claims.sparkSession.sparkContext.defaultParallelism
    )
    candidates = spelt.freqItems(["digest"], support).select(
        F.explode("digest_freqItems").alias("spelt")
    )
    suspected = claims.join(
        F.broadcast(candidates.select(F.unhex("spelt").alias("digest"))),
        "digest",
        "left_semi",
    )
    counted = suspected.groupBy("digest").agg(
        F.min("claim").alias("winner"), F.count("*").alias("group_size")
    )
    return materialize(
        counted.filter(F.col("group_size") > max(1.0, support * claims.count())),
        "frequent-digests",
    )
