"""Text statistics for quality filtering, computed over full texts with built-in expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidestar.functions.names import unique_column_name
from tidestar.llm.columns import (
    WHITESPACE_CHARS,
    optimization_barrier,
    let,
    text_or_empty,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 5
_WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, which are all 0 for null or empty text. Does not shuffle.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any repeated 5-gram, including its first occurrence.
    """
    text = text_or_empty()
    temp_column = unique_column_name(docs, "_counts")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )

    def build_counts(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    counts_df = docs.withColumn(
        temp_column, optimization_barrier(let(_extract_words(), build_counts))
    )
    return counts_df.withColumns(
        {name: F.col(temp_column)[name] for name in COUNT_COLUMNS}
    ).drop(temp_column)


def quality_features() -> dict[str, Column]:
    """Return the features rules can test on ``with_text_counts`` output. They are never null."""

    def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
        return F.try_divide(numerator, F.greatest(denominator, F.lit(1)))

    def count_chars(exclude_pattern: str) -> Column:
        return F.length(F.regexp_replace(text_or_empty(), f"{exclude_pattern}+", ""))

    n_lines = F.size(F.split(text_or_empty(), "\n"))
    return {
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "repeated_word_share": safe_divide("n_repeat_words", "n_words"),
        "duplicate_line_share": safe_divide("n_dup_lines", n_lines),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "n_words": F.col("n_words"),
        "words_per_line": safe_divide("n_words", n_lines),
        "distinct_word_share": safe_divide(
            F.size(F.array_distinct(_extract_words())), "n_words"
        ),
        "capital_share": safe_divide(count_chars(r"\P{Lu}"), "word_chars"),
        "digit_share": safe_divide(count_chars(r"\P{N}"), "word_chars"),
        "letter_share": safe_divide(count_chars(r"\P{L}"), "word_chars"),
    }


def _extract_words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(_WORD_PATTERN), 0)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Most texts have no repeated window, so the sort is skipped when all window hashes are distinct.
    """
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def build_window_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_window(start)))
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(words) - _WINDOW_WORDS + 1
    repeated_starts = let(
        F.sort_array(F.transform(starts, build_window_struct)), _repeated_window_starts
    )
    too_short = F.size(words) <= _WINDOW_WORDS
    return (
        F.when(too_short, 0)
        .when(all_distinct, 0)
        .otherwise(let(repeated_starts, _count_covered_words))
    )


def _repeated_window_starts(windows: Column) -> Column:
    """Return the ascending start offsets of duplicate windows. Input must be sorted by words."""

    def has_duplicate(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            F.get(windows, index + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return F.sort_array(F.filter(windows, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given ascending start offsets."""

    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_new_words),
        F.lit(0),
        lambda total, count: total + count,
    )
