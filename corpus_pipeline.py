"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Stage outputs are checkpointed as Parquet on shared storage,
so losing an executor only recomputes part of one stage. With a work directory, an interrupted run resumes after
its last completed stage.

Null text is treated as empty and non-toxic. Null, empty and blank texts are deduplicated to a single document, and
duplicate rows to one copy each; ties are broken by the smallest ``doc_id``, nulls last. Long texts are not truncated,
extra columns are passed through until packing, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR TARGET [--work-dir FOLDER]
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.llm.exact_dedup import drop_exact_duplicates
from revledger.llm.jaccard import SimilarityConfig, drop_near_duplicates
from revledger.llm.packing import assemble_sequences
from revledger.llm.queries import train_toxicity_model, pack_training_corpus
from revledger.llm.resuming import fingerprint_inputs, load_or_compute
from revledger.llm.runtime import repartition_small_corpus
from revledger.llm.suffix_dedup import drop_repeats
from revledger.llm.toxicity import drop_toxic
from revledger.session import build_session, new_scratch_path
from revledger.sources import files
from revledger.sources.parquet import write_atomically

# Shorter than a typical 50-word passage, but longer than a stock phrase or a line of boilerplate.
PASSAGE_BYTES = 200


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on ``docs`` and the ``labels`` in ``sf_dir``, then drop the documents it flags."""
    docs = repartition_small_corpus(docs)
    return drop_toxic(
        docs, train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked at 80% Jaccard similarity of five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and recompute ``n_chars``."""
    return drop_repeats(docs, PASSAGE_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed training sequence segments with their token IDs and a CRC32 checksum of the IDs."""
    return pack_training_corpus(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("suffix_dedup", without_repeated_passages),
    ("packing", packed),
]


def run_stages(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> Iterator[tuple[str, DataFrame]]:
    """Run the stages in order, yielding each stage's name and output.

    Checkpoints from a previous run in ``work_dir`` are reused unless a document or label file has changed.
    Use a new directory after changing a stage's code or the tokenizer.
    """
    documents_path = f"{sf_dir}/documents.parquet"
    labels_path = f"{sf_dir}/labels.parquet"
    root = (
        f"{work_dir}/{fingerprint_inputs(spark, [documents_path, labels_path])}"
        if work_dir
        else new_scratch_path(spark, "pipeline")
    )
    docs = spark.read.parquet(documents_path)
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{root}/{name}", partial(stage, spark, docs, sf_dir)
        )
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir`` and return the final output."""
    *_, (_, packed_df) = run_stages(spark, sf_dir)
    return packed_df


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline, print each stage's output row count, and write the padded sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="folder to create")
    parser.add_argument(
        "--work-dir",
        help="shared folder that keeps finished stages, so that a stopped run can go on",
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    if files.exists(spark, args.target):
        parser.error(f"{args.target} exists already")
    for name, stage_df in run_stages(spark, args.data_dir, args.work_dir):
        print(f"{name}: {stage_df.count()} rows", flush=True)
    write_atomically(assemble_sequences(stage_df), args.target)


if __name__ == "__main__":
    main()
