"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the table directory. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.llm.decontamination import find_benchmark_passages
from searchtrail.llm.identity import deduplicate_by_id
from searchtrail.llm.language import (
    UNDETERMINED,
    fit_language_profiles,
    identify_language,
)
from searchtrail.llm.near_duplicates import near_duplicate_groups
from searchtrail.llm.packing import pack_documents
from searchtrail.llm.queries import table
from searchtrail.llm.substrings import remove_repeated_passages
from searchtrail.llm.tokens import Tokenizer
from searchtrail.workspace import broadcast_if_small, snapshot


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labeled documents and drop documents that match no profile.

    A document is dropped if it has no letters or scores below chance. A missing `lang` is filled
    with the prediction. If no document is labeled, every document containing a letter is kept.
    """
    profiles = fit_language_profiles(docs)
    if not profiles.prototypes.any():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_language(_nest_other_columns(docs), profiles)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= profiles.chance_score
    )
    return _unnest_row(
        predictions.filter(is_known), lang=F.coalesce("row.lang", "lang_pred")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by non-null ID, then keep the first document of each near-duplicate group."""
    docs = deduplicate_by_id(docs)
    return _exclude_documents(docs, near_duplicate_groups(docs).filter(~F.col("kept")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, dropping documents that lose all their words."""
    deduped = remove_repeated_passages(_nest_other_columns(docs))
    retained = deduped.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    return _unnest_row(retained, n_chars=F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows whose ID matches a document containing an item from the `benchmark` table."""
    return _exclude_documents(
        docs, find_benchmark_passages(docs, table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Nest pass-through columns in a `row` struct so operator outputs cannot overwrite them."""
    row = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", row.alias("row"))


def _unnest_row(df: DataFrame, **overrides: Column) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    for name, value in overrides.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    ids = broadcast_if_small(excluded_docs.select(F.col("doc_id").alias("unwanted")))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["unwanted"]), "left_anti")
