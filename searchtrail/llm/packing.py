"""Best-fit-decreasing bin packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length. Pieces are placed longest first,
each into the open sequence of any length with the least remaining capacity that fits it. If none
fits, a new sequence is opened at the fitting length with the lowest cost per token. Finally, each
sequence is downsized to the cheapest length that fits its contents.

Pieces are hash-partitioned into shards of a fixed expected size, which are packed independently.
Planning shuffles only token counts; `token_sequences` then assembles the actual tokens.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.functions.arrays import elements_at
from searchtrail.llm.identity import deduplicate_by_id
from searchtrail.llm.tokens import Tokenizer
from searchtrail.workspace import snapshot, repartition_for_fanout

# The cost of a training step in tokens: a fixed overhead, the tokens, and quadratic attention.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096)
}

_PLACEMENTS_SCHEMA = (
    "doc_id long, piece long, token_start long, n_tokens long, "
    "sequence_id long, sequence_offset long, sequence_length long, sequence_tokens long"
)


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
) -> DataFrame:
    """Tokenize `text`, add an end-of-text token to each document, and apply `pack_lengths`.

    A null or empty text yields only the end-of-text token. Rows with a null `doc_id` are dropped,
    duplicate IDs keep the row with the greatest text, and other columns are ignored.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    return pack_lengths(
        texts.select("doc_id", (tokenizer.count() + 1).alias("n_tokens")), costs
    )


def pack_lengths(
    token_counts: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Assign every document's tokens to positions in packed sequences.

    Rows with a null or non-positive token count are dropped. All other rows are packed, including
    duplicates and rows with a null ID. Pieces of equal length are processed in ID order.

    Args:
        token_counts: DataFrame with `doc_id` and `n_tokens` columns.
        costs: Mapping from each allowed sequence length to the cost of one such sequence.
        shard_pieces: Approximate number of pieces per shard. Larger shards pack slightly more
            efficiently.

    Returns:
        One row per piece: `doc_id`, the `piece` index, and its `token_start` and `n_tokens` in the
        document; its `sequence_id` and `sequence_offset`; and the sequence's capacity
        (`sequence_length`) and used token count (`sequence_tokens`).
    """
    if not costs or min(costs) < 1 or shard_pieces < 1:
        raise ValueError("sequence lengths and the shard size must be positive")
    costs, max_length = dict(costs), max(costs)
    n_tokens = F.col("n_tokens")
    start = F.col("piece") * max_length
    pieces = snapshot(
        token_counts.select(F.col("doc_id").cast("long"), n_tokens.cast("long"))
        .filter(n_tokens > 0)
        .withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.ceil(n_tokens / max_length) - 1))
        )
        .withColumns(
            {
                "token_start": start,
                "n_tokens": F.least(n_tokens - start, F.lit(max_length)),
            }
        )
    )
    n_shards = max(1, ceil(pieces.count() / shard_pieces))
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards))
    )
    by_shard = repartition_for_fanout(sharded, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        lambda shard: _pack_shard(shard, costs, n_shards), _PLACEMENTS_SCHEMA
    )


def token_sequences(
    documents: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build the token sequences that `pack_documents` planned for these documents.

    Returns:
        `sequence_id`; its `tokens`, padded to the sequence length with end-of-text tokens; and the
        ordered `doc_ids` and `piece_lengths` of its pieces, for building attention masks.
    """
    eot_token = F.lit(tokenizer.end_of_text)
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    pieces_by_doc = placements.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("pieces")
    )

    def attach_tokens(piece: Column) -> Column:
        start, count = (piece[name].cast("int") for name in ("token_start", "n_tokens"))
        indices = F.sequence(start, start + count - 1)
        return piece.withField("tokens", elements_at(F.col("tokens"), indices))

    pieces = (
        texts.join(pieces_by_doc, "doc_id")
        .withColumn("tokens", F.array_append(tokenizer.tokens(), eot_token))
        .select(F.inline(F.transform("pieces", attach_tokens)))
    )
    piece_struct = F.struct("sequence_offset", "doc_id", "n_tokens", "tokens")
    padding = (
        (F.col("sequence_length") - F.col("sequence_tokens"))
        .cast("int")
        .alias("padding")
    )
    return (
        pieces.groupBy("sequence_id", padding)
        .agg(F.sort_array(F.collect_list(piece_struct)).alias("pieces"))
        .select(
            "sequence_id",
            F.concat(
                F.flatten("pieces.tokens"), F.array_repeat(eot_token, "padding")
            ).alias("tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.n_tokens").alias("piece_lengths"),
        )
    )


def _pack_shard(pieces: pa.Table, costs: dict[int, float], n_shards: int) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    pieces = pieces.sort_by(sort_keys)
    sizes = pieces["n_tokens"].to_numpy()
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    sequence_ids, offsets = _pack_best_fit(
        sizes.tolist(), _first_fitting_length(by_unit_cost, sizes).tolist()
    )
    used_tokens = np.bincount(sequence_ids, sizes).astype(np.int64)
    final_lengths = _first_fitting_length(
        sorted(costs, key=lambda length: (costs[length], length)), used_tokens
    )
    return pa.table(
        {name: pieces[name] for name in ("doc_id", "piece", "token_start", "n_tokens")}
        | {
            "sequence_id": sequence_ids * n_shards + pieces["shard"][0].as_py(),
            "sequence_offset": offsets,
            "sequence_length": final_lengths[sequence_ids],
            "sequence_tokens": used_tokens[sequence_ids],
        }
    )


def _first_fitting_length(
    preferred_lengths: list[int], sizes: np.ndarray
) -> np.ndarray:
    """Return the first of `preferred_lengths` that fits each size."""
    lengths = np.array(preferred_lengths)
    return lengths[(sizes[:, None] <= lengths).argmax(axis=1)]


def _pack_best_fit(
    sizes: list[int], capacities: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence ID and offset using best-fit packing.

    `capacities` gives, per piece, the length of the sequence to open if no existing one fits it.
    """
    open_sequences: list[tuple[int, int]] = []
    used_tokens: list[int] = []
    placements = []
    for size, capacity in zip(sizes, capacities, strict=True):
        best_index = bisect_left(open_sequences, (size, 0))
        if best_index < len(open_sequences):
            remaining, sequence_id = open_sequences.pop(best_index)
        else:
            remaining = capacity
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        placements.append((sequence_id, used_tokens[sequence_id]))
        used_tokens[sequence_id] += size
        if remaining > size:
            insort(open_sequences, (remaining - size, sequence_id))
    return tuple(np.array(placements).T)
