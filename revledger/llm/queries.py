"""Predefined queries that run the corpus operators on a directory of ``<name>.parquet`` tables.

They return digests instead of token ids and texts, so two runs can be compared without transferring the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.llm import bpe
from revledger.llm.chat import TURNS_PER_PART, ChatTemplate, format_conversations
from revledger.llm.chat_layouts import to_json_records
from revledger.llm.exact_dedup import find_exact_duplicates
from revledger.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from revledger.llm.licenses import scan_licenses
from revledger.llm.packing import pack_documents
from revledger.llm.pretokens import TOKEN_ID_DTYPE, get_tokenizer_path
from revledger.llm.runtime import (
    lookup_join,
    repartition_small_corpus,
    materialize,
    text_or_empty,
)
from revledger.llm.suffix_dedup import find_repeats
from revledger.llm.token_counts import count_tokens
from revledger.llm.top_k import quantized, top_k_search
from revledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

CONTEXT_LIMIT = 4096


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-level BPE token count and the digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag documents over the context limit."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path("piece_bpe_32k.model")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report which of its exact duplicates (ignoring whitespace) is kept."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses that each document matches or contains."""
    return scan_licenses(_read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of every 50th embedding, by inner product in 8-bit fixed point."""
    vectors_df = _table(spark, data_dir, "embeddings").select(
        "vec_id", quantized(F.col("embedding"), 256).alias("vector")
    )
    return top_k_search(vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 90% Jaccard similarity over three-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(words=3, percent=90)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs_df = _read_documents(spark, data_dir)
    return score_toxicity(
        docs_df, train_toxicity_model(docs_df, _table(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and the checksum of its token ids."""
    return pack_training_corpus(_read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the remainder.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, including those too short to remove.
    """
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    n_words = F.aggregate(
        "word_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(
        _read_documents(spark, data_dir), min_length=400, min_words=51
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_words.alias("n_repeated_words"),
    )


def train_toxicity_model(docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, reserving the labels of the 20% holdout set for evaluation."""
    return fit_toxicity(docs_df, labels_df.filter(~_is_held_out()))


def pack_training_corpus(docs_df: DataFrame) -> DataFrame:
    """Pack a corpus into sequences of 1024 byte-level BPE tokens, with id 0 as the end-of-document token."""
    return pack_documents(
        docs_df, get_tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=0
    )


def conversation_digests(df: DataFrame) -> DataFrame:
    """Format conversations in any supported layout and summarize the output's turns and loss-masked training text.

    Each part of a conversation is formatted and parsed independently. SHA-256 digests cannot be combined, so the
    texts of a multipart conversation are concatenated before hashing. Single-part conversations shuffle only once.
    """
    records_df = to_json_records(df)
    outside_first_part = F.isnull("turn") | ~F.col("turn").between(
        0, TURNS_PER_PART - 1
    )
    multipart_ids_df = records_df.filter(outside_first_part).select("conv_id")
    if multipart_ids_df.isEmpty():
        conversations_df = _parse_formatted_parts(records_df)
    else:
        multipart_ids_df = materialize(
            multipart_ids_df.distinct(), "divided-conversations"
        )
        single_part_df, multipart_df = (
            _parse_formatted_parts(
                lookup_join(records_df, multipart_ids_df, "conv_id", how)
            )
            for how in ("left_anti", "left_semi")
        )
        conversations_df = single_part_df.drop("part").unionByName(
            _merge_parts(multipart_df)
        )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_formatted_parts(records_df: DataFrame) -> DataFrame:
    """Format each part, then extract its roles and texts as ``lines`` and the text in its loss spans as ``trained``."""
    template = ChatTemplate()
    formatted = F.col("formatted")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts_df = format_conversations(records_df, template).withColumn(
        "turns", template.turns_of(formatted)
    )
    return parts_df.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(template.texts_under(formatted, F.col("loss_spans")), "").alias(
            "trained"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _merge_parts(parts_df: DataFrame) -> DataFrame:
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(F.isnull("part"), "part", "lines", "trained"))
    )
    return parts_df.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            F.array_join(sorted_parts[name], "").alias(name)
            for name in ("lines", "trained")
        ),
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_corpus(_table(spark, data_dir, "documents"))
