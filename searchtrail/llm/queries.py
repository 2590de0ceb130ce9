"""Queries that run each operator on a full table, given a Spark session and the tables' folder."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.functions.arrays import length
from searchtrail.llm.decontamination import find_benchmark_passages
from searchtrail.llm.extraction import extract_main_text
from searchtrail.llm.language import fit_language_profiles, identify_language
from searchtrail.llm.near_duplicates import near_duplicate_groups
from searchtrail.llm.packing import pack_documents
from searchtrail.llm.quality import fit_quality_model, score_quality
from searchtrail.llm.search import build_index, search
from searchtrail.llm.shipping import small_batches
from searchtrail.llm.substrings import remove_repeated_passages
from searchtrail.llm.tokens import Tokenizer
from searchtrail.llm.warc import read_warc, resolve_revisits, write_warc
from searchtrail.workspace import scratch_folder, snapshot

# Brute-force DuckDB reference implementations, each named after the corresponding query.
SQL_DIR = Path(__file__).parent / "sql"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_held_out(n_folds: int, held_out_fold: int) -> Column:
    """Flag documents in the held-out fold. Documents with a null id are always held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return F.coalesce(fold == held_out_fold, F.lit(True)).alias("held_out")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of every 20th document."""
    documents = table(spark, folder, "documents")
    queries = documents.filter(F.col("doc_id") % 20 == 0)
    queries = queries.select(F.col("doc_id").alias("query_id"), "text")
    with small_batches(spark):
        index = snapshot(build_index(documents))
    return search(index, queries, k=10)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good, training on 80% of the labels."""
    documents = table(spark, folder, "documents")
    held_out = _is_held_out(5, 0)
    model = fit_quality_model(
        documents, table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out, "score", predicted, "advantage")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in packed training sequences of 512 to 4,096 tokens."""
    return pack_documents(table(spark, folder, "documents"), Tokenizer.load())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest.

    A null text has no remaining words, so it gets the digest of the empty string.
    """
    deduplicated = remove_repeated_passages(
        table(spark, folder, "documents").select("doc_id", "text")
    )
    # Skip single spaces: they need no replacement and are by far the most common separator.
    normalized = F.regexp_replace(
        "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )
    digest = F.sha2(F.coalesce(F.trim(normalized), F.lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are at least 85% similar, and flag the first in each group."""
    return near_duplicate_groups(table(spark, folder, "documents"), threshold=0.85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing benchmark items, with each match's id, distance and position."""
    documents = table(spark, folder, "documents")
    match_columns = ("item_id", "edit_distance", "end_word")
    matches = (
        find_benchmark_passages(documents, table(spark, folder, "benchmark"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct(*match_columns))).alias("matches"))
    )
    return (
        documents.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            F.col("matches").isNotNull().alias("contaminated"),
            length("matches").alias("n_items"),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the language labels of 75% of the documents."""
    documents = table(spark, folder, "documents")
    held_out = _is_held_out(4, 2)
    profiles = fit_language_profiles(documents.filter(~held_out))
    predictions = identify_language(documents.select("doc_id", "text"), profiles)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each page's record metadata."""
    archive_dir = scratch_folder(spark)
    write_warc(table(spark, folder, "pages"), archive_dir)
    captures = resolve_revisits(snapshot(read_warc(spark, archive_dir).drop("payload")))
    return captures.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )
