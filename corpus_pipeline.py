"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the other corpus tables.
All stages except the last are filters: they return a subset of the input rows unchanged and
preserve every column, regardless of its name. Null text is treated as empty, rows with null or
duplicate ids are processed as regular documents, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from tracktally.llm.corpus import filter_by_operator, read_table
from tracktally.llm.decontamination import mark_contamination
from tracktally.llm.exact_duplicates import exact_duplicates
from tracktally.llm.near_duplicates import near_duplicates
from tracktally.llm.packing import pack_best_fit, assemble_sequences
from tracktally.llm.queries import (
    SEQUENCE_LENGTH,
    TOXICITY_THRESHOLD,
    encoded_pieces,
    toxicity_model,
)
from tracktally.llm.toxicity import score_toxicity
from tracktally.operators.joins import union_all
from tracktally.session import build_session, size_shuffles
from tracktally.sources.folder import Folder
from tracktally.sources.scratch import materialize_and_clean_up, scratch_scope
from tracktally.sources.stored_table import StoredTable

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    model = toxicity_model(spark, sf_dir)
    return filter_by_operator(
        docs, lambda df: score_toxicity(df, model), col("score") < TOXICITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by lowest id."""
    return filter_by_operator(docs, exact_duplicates, col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return filter_by_operator(docs, near_duplicates, col("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 13-grams from ``benchmark`` cover at least 5% of the words."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return filter_by_operator(
        docs, lambda df: mark_contamination(df, benchmark_df), ~col("contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a 4,096-token sequence.

    Use `assemble_sequences` to convert the result to one row per sequence.
    """
    packed_df = pack_best_fit(encoded_pieces(docs), SEQUENCE_LENGTH)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back for
    the next stage, so losing an executor only requires recomputing part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in ``work_dir`` and resume after the last completed one.

    Each checkpoint is a stored table at ``<fingerprint>/<stage>``. The fingerprint covers the files
    of all three input tables, so a modified corpus is reprocessed from the start. Code changes are
    not detected: use a new ``work_dir`` after modifying a stage.
    """
    checkpoint_dir = Folder(spark, work_dir) / _input_fingerprint(spark, sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = StoredTable(spark, checkpoint_dir / name)
        if not checkpoint.exists():
            with scratch_scope(spark):
                checkpoint.replace(stage(spark, docs, sf_dir))
        docs = checkpoint.read()
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the path, size and modification time of every input file that contains rows."""

    def hash_file_metadata(table_name: str) -> DataFrame:
        df = read_table(spark, sf_dir, table_name)
        metadata = df.metadataColumn("_metadata")
        file_hash = xxhash64(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        )
        return df.select(file_hash.alias("stamp"))

    hashes_df = union_all(
        [hash_file_metadata(name) for name in ("documents", "labels", "benchmark")]
    ).distinct()
    combined_hash = hashes_df.agg(bit_xor("stamp")).first()[0] or 0
    return f"{combined_hash % 2**64:016x}"


def main() -> None:
    """Prepare a corpus for training, and write one row of token ids per sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("source", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, to resume after a stop"
    )
    args = parser.parse_args()
    spark = build_session()
    size_shuffles(spark, Folder(spark, args.source).size())
    if args.work_dir is None:
        packed_df = run(spark, args.source)
    else:
        packed_df = run_with_checkpoints(spark, args.source, args.work_dir)
    assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
