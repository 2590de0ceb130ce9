"""Normalization of search phrases into slugs, which serve as grouping keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase accented letters, keyed by the ASCII letter that replaces them.
ACCENTED_LETTERS = {
    "a": "àáâäåã",
    "e": "èéêëẽ",
    "i": "ìíîïĩ",
    "o": "òóôöøõ",
    "u": "ùúûüũ",
    "c": "ç",
    "y": "ÿ",
    "n": "ñ",
}
ACCENTED_CHARS = "".join(ACCENTED_LETTERS.values())
UNACCENTED_CHARS = "".join(
    letter * len(forms) for letter, forms in ACCENTED_LETTERS.items()
)

# Word separators for slugs: hyphens and ASCII whitespace, excluding the vertical tab.
SEPARATORS = r"\- \t\n\f\r"


def without_accents(text: Column) -> Column:
    """Fold `ACCENTED_LETTERS` to ASCII, leaving uppercase, other letters and combining marks."""
    return F.translate(text, ACCENTED_CHARS, UNACCENTED_CHARS)


def lower_and_fold_accents(text: Column) -> Column:
    """Lowercase and fold accents. Most phrases are ASCII and skip the per-character lookup."""
    lowercased = F.lower(text)
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, lowercased).otherwise(without_accents(lowercased))


def slug(phrase: Column) -> Column:
    """The grouping key of a phrase: `Calça & Blusa!` becomes `calca-e-blusa`.

    Only ASCII letters, digits and underscores survive, so the slug of a phrase may be empty.
    """
    normalized = F.replace(lower_and_fold_accents(phrase), F.lit("&"), F.lit("-e-"))
    cleaned = F.regexp_replace(normalized, f"[^a-z0-9_{SEPARATORS}]+", "")
    return F.btrim(F.regexp_replace(cleaned, f"[{SEPARATORS}]+", "-"), F.lit("-"))


def slug_words(search: Column) -> Column:
    """Split a slug into its distinct words. An empty slug returns an empty array."""
    return F.array_distinct(F.array_remove(F.split(search, "-"), ""))


def slug_trigrams(search: Column) -> Column:
    """Return the sorted, distinct character trigrams of a slug's space-padded words."""

    def get_trigrams(word: Column) -> Column:
        return F.regexp_extract_all(
            F.concat(F.lit(" "), word, F.lit(" ")), F.lit("(?=(...))"), 1
        )

    return F.sort_array(
        F.array_distinct(F.flatten(F.transform(slug_words(search), get_trigrams)))
    )
