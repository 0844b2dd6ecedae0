"""Queries that run the training-data operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from nearpass.llm.additive_model import AdditiveModel
from nearpass.llm.decontamination import mark_contamination, with_excerpts
from nearpass.llm.language import fit_language_model, identify_languages
from nearpass.llm.main_text import extract_main_text, fit_block_classifier
from nearpass.llm.mixing import plan_mix
from nearpass.llm.neighbours import find_nearest_neighbours
from nearpass.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from nearpass.llm.sharding import SlotMapStore, record_bytes, write_shards
from nearpass.llm.simhash import find_near_duplicate_groups
from nearpass.llm.substrings import remove_duplicate_substrings
from nearpass.llm.token_files import (
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from nearpass.llm.words import SPACE_PATTERN
from nearpass.scratch import create_scratch_dir

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
N_SHARDS = 16
N_NEIGHBOURS = 20
QUERY_STRIDE = 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from model training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AdditiveModel:
    """Train the quality model on the ``docs`` that have labels in ``data_dir``, excluding the holdout set."""
    return fit_quality_model(
        docs, table(spark, data_dir, "labels").filter(~is_held_out())
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items used for decontamination, along with excerpts of the long ones."""
    return with_excerpts(table(spark, data_dir, "benchmark"))


def round_trip_token_digests(
    spark: SparkSession, docs: DataFrame, path: str
) -> DataFrame:
    """Write ``docs`` as token files, then read back each document's offset, token count and checksum."""
    write_token_files(docs, path, resolve_tokenizer_path(TOKENIZER))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item or long excerpt, with the matched item count and closest match."""
    marked = mark_contamination(
        table(spark, data_dir, "documents"), load_benchmark_items(spark, data_dir)
    )
    return marked.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(array_distinct(matches.item_id)) AS n_matches",
        "get(matches, 0).item_id AS closest_item",
        "get(matches, 0).distance AS edit_distance",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's start offset in the token files, token count and token id checksum."""
    return round_trip_token_digests(
        spark,
        table(spark, data_dir, "documents"),
        f"{create_scratch_dir(spark, 'tokens')}/files",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, capped at three epochs."""
    return plan_mix(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate 35-word spans, and a digest of the remaining text."""
    normalized_text = trim(regexp_replace("text", SPACE_PATTERN, " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return remove_duplicate_substrings(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", digest
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_SCORE``."""
    docs = table(spark, data_dir, "documents")
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    scored = score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards balanced by byte size, then read back each document's shard and position in it (``slot``)."""
    scratch_dir = create_scratch_dir(spark, "shards")
    store = SlotMapStore(spark, f"{scratch_dir}/maps")
    return write_shards(
        table(spark, data_dir, "documents"), f"{scratch_dir}/documents", store, N_SHARDS
    ).select(
        "doc_id",
        record_bytes().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    embeddings = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), embeddings, N_NEIGHBOURS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    pages = table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
