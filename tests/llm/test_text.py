"""Test executor-side array and text operations against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from searchtrail.llm.arrays import merge_spans, sequence_hashes
from searchtrail.llm.identity import deduplicate_by_id
from searchtrail.llm.text import Words, text_slices
from tests.builders import make_df
from tests.compare import assert_rows

texts = st.lists(
    st.text("ab é\0\t\n\x0b\x1c\xa0", max_size=60).map(str.encode), max_size=6
)


def to_word_bytes(words):
    return [
        words.data[start:stop].tobytes()
        for start, stop in zip(words.starts, words.stops)
    ]


@given(texts)
def test_words_are_split_on_ascii_whitespace_and_hashed_in_full(texts):
    words = Words.of([*texts, b"a" * 40 + b"b", b"a" * 40 + b"c", b"a" * 8, b"a" * 16])
    assert words.counts[: len(texts)].tolist() == [len(text.split()) for text in texts]
    assert to_word_bytes(words)[:-4] == b" ".join(texts).split()
    pairs = set(zip(to_word_bytes(words), words.hashes().tolist()))
    assert (
        len(pairs)
        == len(set(to_word_bytes(words)))
        == len(set(words.hashes().tolist()))
    )


def test_normalized_words_ignore_case_and_punctuation():
    words = Words.normalized(["Straße,\xa0STRASSE—É1!".encode(), b"?!", b"a\xffb"])
    assert to_word_bytes(words) == [b"strasse", b"strasse", "é1".encode(), b"a", b"b"]
    assert words.counts.tolist() == [3, 0, 2]


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=50))
def test_hashes_match_iff_windows_are_equal(sequence):
    words = Words.of([b" ".join(sequence)])
    hashes = sequence_hashes(words.hashes(), words.window_starts(3), 3).tolist()
    windows = list(zip(sequence, sequence[1:], sequence[2:]))
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 9))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    groups, starts, lengths = np.array(spans, int).reshape(-1, 3).T
    merged = list(zip(*merge_spans(groups, starts, starts + lengths)))
    covered = {
        (group, pos) for group, start, n in spans for pos in range(start, start + n)
    }
    assert [
        (g, pos) for g, start, stop in merged for pos in range(start, stop)
    ] == sorted(covered)
    assert not any((group, stop) in covered for group, _, stop in merged)


def test_slices_are_size_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["ab", None, "cd", "longer", "e"]})
    slices = [texts for _, texts in text_slices([batch], max_bytes=4)]
    assert slices == [[b"ab", b"", b"cd"], [b"longer"], [b"e"]]


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", 9),
        (1, "b", 1),
        (1, "b", 2),
        (1, None, 9),
        (2, None, 0),
        (2, None, 0),
    ]
    docs_df = make_df(
        spark, [*rows, (None, "c", 0), (3, "", 0)], "doc_id int, text string, row int"
    )
    assert_rows(deduplicate_by_id(docs_df), [(1, "b", 2), (2, None, 0), (3, "", 0)])
