"""Token totals by source, language and tokenizer version, maintained incrementally from deltas.

A delta is a document's token count with a sign: +1 for an insert and -1 for a delete. An update is
one of each. Totals are additive, so each batch needs one aggregation of its own rows and the corpus
is never rescanned.
"""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.llm.tokens import Tokenizer
from searchtrail.sources.folders import Folder

KEY_COLUMNS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


def token_counts(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer` and `n_tokens` for every row.

    A null or empty text has 0 tokens. Rows are not deduplicated, and other columns are ignored.
    """
    version = F.lit(tokenizer.version)
    n_tokens = tokenizer.count()
    return documents.select(
        "doc_id",
        "source",
        "lang",
        version.alias("tokenizer"),
        n_tokens.alias("n_tokens"),
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that insert documents with the given token counts."""
    return counts.select(*KEY_COLUMNS, "n_tokens", F.lit(1).alias("sign"))


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that delete documents, given the token counts they were inserted with."""
    return counts.select(*KEY_COLUMNS, "n_tokens", F.lit(-1).alias("sign"))


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace `before` counts with `after`. A document's key may also change."""
    return delete_deltas(before).unionByName(insert_deltas(after))


class TokenRollup:
    """Running totals stored in a shared folder. Supports one writer at a time.

    Each commit writes the new totals to a staging folder, then publishes them by renaming it with a
    sequence number and the batch id. The rename both applies and records the batch, so a commit is
    atomic even if interrupted. Earlier versions of the totals remain readable.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)

    def _commits(self) -> dict[str, str]:
        matches = (re.fullmatch(r"\d{10}-(.+)", name) for name in self._folder.names())
        return {match[1]: match[0] for match in matches if match}

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(self._commits())

    def totals(self, after: str | None = None) -> DataFrame:
        """Return `n_documents` and `n_tokens` per key as of batch `after` (default: the latest)."""
        commits = self._commits()
        if after is None and not commits:
            return self._spark.createDataFrame([], TOTALS_SCHEMA).limit(0)
        commit_dir = max(commits.values()) if after is None else commits[after]
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(
            f"{self._folder.path}/{commit_dir}"
        )

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply a batch of deltas idempotently; return False if its id was already committed.

        Null keys are allowed, a null count is treated as 0, and a delta with a null sign is
        ignored. Empty batches are still recorded. Keys whose totals return to zero are dropped.
        Batches commute: an out-of-order delete leaves a negative total until its insert arrives.

        Args:
            batch_id: Identifier made of letters, digits, dots, hyphens and underscores.
            deltas: DataFrame with `source`, `lang`, `tokenizer`, `n_tokens` and `sign`.
        """
        if not re.fullmatch(r"[\w.-]+", str(batch_id), re.ASCII):
            raise ValueError(f"{batch_id!r} is not a batch id")
        committed_ids = self.batches()
        if str(batch_id) in committed_ids:
            return False
        sign = F.zeroifnull(F.col("sign").cast("long"))
        signed_counts = deltas.select(
            *[F.col(name).cast("string") for name in KEY_COLUMNS],
            sign.alias("n_documents"),
            (sign * F.zeroifnull(F.col("n_tokens").cast("long"))).alias("n_tokens"),
        )
        updated_totals = (
            signed_counts.unionByName(self.totals())
            .groupBy(*KEY_COLUMNS)
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
            .filter((F.col("n_documents") != 0) | (F.col("n_tokens") != 0))
        )
        staging_dir = f"staged-{uuid4().hex}"
        updated_totals.write.parquet(f"{self._folder.path}/{staging_dir}")
        if self.batches() != committed_ids:
            raise RuntimeError(
                f"another writer changed {self._folder.path}; commit again"
            )
        self._folder.rename(staging_dir, f"{len(committed_ids):010d}-{batch_id}")
        return True
