"""Document-level text statistics, computed per row as a single column expression.

Words are delimited by ASCII whitespace. A null text has no words.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_statistics(text: Column | str) -> Column:
    """Return a struct of word, character and line counts.

    ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words); ``n_symbols``,
    ``n_capitals``, ``n_digits`` and ``n_stops`` (characters in each class); ``n_lines`` (non-blank
    lines) and ``n_dup_lines`` (duplicates of an earlier line); ``n_repeat_words`` (words in 8-word
    windows that occur more than once, including the first occurrence).
    """
    text = F.coalesce(text, F.lit(""))
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_stops": F.regexp_count(text, F.lit("[.!?]")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in stats.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return let(
        all_words, lambda words: let(all_lines, lambda lines: build_stats(words, lines))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, even those inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows.

    Windows are compared as strings only if the text has duplicate window hashes, which is uncommon.
    """
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    window_hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.transform(
            starts, lambda pos: F.xxhash64(F.slice(hashes, pos, WINDOW_WORDS))
        ),
    )
    windows = F.transform(
        starts,
        lambda pos: F.struct(
            F.array_join(F.slice(words, pos, WINDOW_WORDS), " ").alias("window"),
            pos.alias("start"),
        ),
    )
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(window_hashes)) > F.size(words) - WINDOW_WORDS, 0)
        .otherwise(
            let(
                let(F.sort_array(windows), _find_duplicate_window_starts),
                _count_covered_words,
            )
        )
    )


def _find_duplicate_window_starts(in_order: Column) -> Column:
    """Given sorted windows, return the start positions of all duplicates in ascending order."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = F.get(in_order, index - 1)
        next_entry = F.get(in_order, index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return F.sort_array(F.filter(in_order, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    word_counts = F.transform(
        starts,
        lambda pos, index: F.least(F.get(starts, index + 1) - pos, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)
