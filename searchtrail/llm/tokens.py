"""Tokenization and token counting with a published byte-level BPE vocabulary."""

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from searchtrail.llm.arrays import nest, counts_to_offsets, concat_ranges
from searchtrail.llm.text import Texts, apply_text_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The pre-tokenization regex that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Encoding time and stack usage grow steeply on unbroken runs, so they are chunked at this size.
MAX_RUN_BYTES = 1 << 15

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary in tiktoken's rank format. `version` is its name plus a content hash."""

    version: str
    ranks: bytes = field(repr=False)

    @classmethod
    def load(
        cls, filename: str = DEFAULT_VOCABULARY, directory: str | None = None
    ) -> "Tokenizer":
        """Read a rank file on the driver; `directory` defaults to `$TOKENIZER_DIR`."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", "")) / filename
        ranks = path.read_bytes()
        return cls(f"{path.stem}@{hashlib.sha256(ranks).hexdigest()[:8]}", ranks)

    @property
    def end_of_text(self) -> int:
        """The end-of-text token id, which is the first id after the vocabulary."""
        return len(self.ranks.splitlines())

    def encoding(self) -> tiktoken.Encoding:
        """Build the encoder. Special token strings are encoded as ordinary text."""
        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            self.version,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def count(self, column: str = "text") -> Column:
        """Return the token count of each full text, or 0 if it is null or empty.

        Runs of more than `MAX_RUN_BYTES` without a space are chunked; tokens never span chunks.
        """
        return apply_text_udf(
            partial(_count_slice_tokens, self), column, "long", _SLICE_BYTES
        )

    def tokens(self, column: str = "text") -> Column:
        """Return the token ids of each text, using the same tokenization as `count`."""
        return apply_text_udf(partial(_tokenize_slices, self), column, "array<int>")


def _count_slice_tokens(
    tokenizer: Tokenizer, slices: Iterator[Texts]
) -> Iterator[pa.Array]:
    encode = tokenizer.encoding().encode_ordinary
    for distinct_words, word_ids, text_offsets in map(_pretokenize, slices):
        token_counts = np.fromiter(map(len, map(encode, distinct_words)), np.int64)
        yield pa.array(np.diff(counts_to_offsets(token_counts[word_ids])[text_offsets]))


def _tokenize_slices(
    tokenizer: Tokenizer, slices: Iterator[Texts]
) -> Iterator[pa.Array]:
    encode = tokenizer.encoding().encode_ordinary
    for distinct_words, word_ids, text_offsets in map(_pretokenize, slices):
        encoded = list(map(encode, distinct_words))
        token_counts = np.fromiter(map(len, encoded), np.int64)
        token_indices = concat_ranges(
            counts_to_offsets(token_counts)[word_ids], token_counts[word_ids]
        )
        tokens = np.fromiter(chain.from_iterable(encoded), np.int32)[token_indices]
        yield nest(
            tokens, np.diff(counts_to_offsets(token_counts[word_ids])[text_offsets])
        )


def _pretokenize(texts: Texts) -> tuple[Iterator[str], np.ndarray, np.ndarray]:
    """Split texts into independently encodable words, so each is encoded only once per slice.

    Returns the distinct words, the dictionary index of each occurrence, and each text's word offset.
    """
    data = b"".join(texts)
    offsets = counts_to_offsets([len(text) for text in texts])
    split_offsets = _find_split_offsets(np.frombuffer(data, np.uint8), offsets)
    buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(split_offsets) - 1, buffers
    ).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    decoded = (word.decode(errors="replace") for word in distinct_words)
    return decoded, words.indices.to_numpy(), np.searchsorted(split_offsets, offsets)


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces followed by a visible character.

    `SPLIT_PATTERN` always splits at such spaces. Runs longer than `MAX_RUN_BYTES` are also split.
    """
    is_visible = np.arange(256) > 0x20
    is_visible[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_split[spaces] = is_visible[data[spaces + 1]]
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    long_runs = np.flatnonzero(np.diff(split_offsets) > MAX_RUN_BYTES)
    split_counts = (
        split_offsets[long_runs + 1] - split_offsets[long_runs] - 1
    ) // MAX_RUN_BYTES
    extra_offsets = (
        np.repeat(split_offsets[long_runs], split_counts)
        + concat_ranges(1, split_counts) * MAX_RUN_BYTES
    )
    # Step back over up to three UTF-8 continuation bytes to avoid splitting a character.
    for _ in range(3):
        extra_offsets -= data[extra_offsets] >> 6 == 0b10
    return np.insert(
        split_offsets, np.searchsorted(split_offsets, extra_offsets), extra_offsets
    )
