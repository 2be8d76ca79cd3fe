"""Text normalisation as Spark column expressions (JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: the ASCII controls 09-0D and 1C-1F,
# space, next line (85), no-break space (A0), ogham space mark (1680), the spaces 2000-200A,
# line and paragraph separators (2028, 2029), narrow no-break space (202F), medium mathematical
# space (205F) and ideographic space (3000).
WHITE_SPACE = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
              *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

_NOT_WORD = "[^\\p{L}\\p{N}_]+"
_NOT_ALNUM = "[^\\p{L}\\p{N}]+"


def unicode_trim(c: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` alone keeps tabs and no-break spaces).

    ``btrim`` with an explicit character set is a plain scan from both ends, much cheaper than a
    regular expression over the whole text.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def title_key(trimmed_title: Column, length: int = 60) -> Column:
    """Duplicate key of a headline: lower-cased, only letters, numbers and underscores, first 60.

    Accented letters stay distinct from plain ones; combining marks are removed.
    """
    return F.substring(F.regexp_replace(F.lower(trimmed_title), _NOT_WORD, ""), 1, length)


def words_text(c: Column) -> Column:
    """Lower-cased text whose runs of non-letters/numbers become one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), _NOT_ALNUM, " "))


def padded_words(c: Column) -> Column:
    """``words_text`` with one space at each end, so whole words match by ``contains``."""
    return F.concat(F.lit(" "), words_text(c), F.lit(" "))


def word_ngrams(words: Column, max_n: Column | int) -> Column:
    """All contiguous word n-grams (1..max_n words) of an array of words, joined by spaces."""
    n_max = max_n if isinstance(max_n, Column) else F.lit(max_n)
    size = F.size(words)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.least(n_max, F.greatest(size, F.lit(1)))),
            lambda n: F.transform(
                F.sequence(F.lit(1), F.greatest(size - n + 1, F.lit(1))),
                lambda i: F.array_join(F.slice(words, i, n), " "),
            ),
        )
    )
