"""Convert raw documents to token files: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last returns unmodified rows of ``docs`` and preserves its schema.
Empty input produces empty output, IDs may be null or duplicated, and text may be of any length.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from nearpass.llm.decontamination import drop_contaminated
from nearpass.llm.mixing import mix_sources
from nearpass.llm.quality import drop_low_quality
from nearpass.llm.queries import (
    SOURCE_WEIGHTS,
    load_benchmark_items,
    train_quality_model,
    round_trip_token_digests,
    table,
)
from nearpass.llm.simhash import drop_near_duplicates
from nearpass.scratch import materialize, create_scratch_dir
from nearpass.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model.

    Null text is treated as empty. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID.

    Documents whose text is null or has no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or a long excerpt of one. Null or empty text never matches."""
    return drop_contaminated(docs, load_benchmark_items(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the target source weights.

    Each row appears at most three times and keeps its ID. Documents with no words are dropped.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write each document's token IDs to ``path`` or a scratch directory and return the document index.

    Null text is treated as empty.
    """
    return round_trip_token_digests(
        spark, docs, path or f"{create_scratch_dir(spark, 'tokens')}/files"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, token_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Without ``token_path``, the token files exist only for the lifetime of the Spark application.
    """
    *selection_stages, (_, encode_stage) = STAGES
    docs = table(spark, sf_dir, "documents")
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(encode_stage(spark, docs, sf_dir, token_path))


def main() -> None:
    """Run the pipeline from the command line and save the token files and document index."""
    parser = ArgumentParser(description="Turn a folder of documents into token files.")
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder, which gets the subfolders tokens and index"
    )
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.data, f"{args.output}/tokens").write.parquet(
            f"{args.output}/index"
        )


if __name__ == "__main__":
    main()
