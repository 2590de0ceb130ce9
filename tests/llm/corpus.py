"""Generators for small test corpora. All words and texts are synthetic."""

import random

from tests.builders import make_df

TEXT_SCHEMA = "doc_id bigint, text string"


def random_words(seed, count, vocabulary=5_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def prose(
    seed, count, syllables=("th", "er", "on", "an", "ing", "ed", "st", "ly", "ou", "ea")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
    )


def apply_random_edits(words, num_edits, rng):
    """Return a copy of `words` with random insertions, deletions and substitutions."""
    edited = list(words)
    for i in sorted(rng.sample(range(len(edited)), num_edits), reverse=True):
        new_word = f"new{rng.randrange(10**9)}"
        edited[i : i + 1] = rng.choice([[], [new_word], [new_word, edited[i]]])
    return edited


def make_documents(spark, texts, num_partitions=3):
    """Build a repartitioned DataFrame from strings or word lists, with `doc_id` starting at 0."""
    documents = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return make_df(spark, list(enumerate(documents)), TEXT_SCHEMA).repartition(
        num_partitions
    )
