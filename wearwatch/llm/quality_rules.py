"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

No shuffle or UDF is needed. The cost per text is O(n log n) in the number of words.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wearwatch.llm.rows import let
from wearwatch.llm.words import WORD_PATTERN, split_words


@dataclass(frozen=True)
class Rule:
    """A rule that requires ``count``, or its ratio to ``per``, to be between ``low`` and ``high`` inclusive."""

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def fails(self, counts: Column) -> Column:
        """Return whether the rule fails. Integer arithmetic avoids rounding errors at a threshold and lets 0/0 pass."""

        def compare_to(threshold: float) -> Column:
            ratio = Fraction(str(threshold))
            return (
                counts[self.count] * ratio.denominator
                - (counts[self.per] if self.per else 1) * ratio.numerator
            )

        too_low = lit(False) if self.low is None else compare_to(self.low) < 0
        too_high = lit(False) if self.high is None else compare_to(self.high) > 0
        return too_low | too_high


BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", low=2.5, high=12),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("exclamations", "n_exclamations", "n_words", high=0.25),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.6),
    Rule("short_lines", "n_words", "n_lines", low=2),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to in a is that it for on was as with be by are this at from
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par plus pas au sur
    de la que el en y a los del se las por un para con no una su al lo
    """.split())


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add counts for each ``text``, the names of its ``failed_rules``, and ``kept``, which is true if none failed.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_exclamations``, ``n_stop_words``, ``n_lines``
    (lines containing a word), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in a
    repeated trigram). All are 0 for a null or empty text. Rows are evaluated independently, so duplicate rows get
    the same result and empty input stays empty. Existing columns with the same names are overwritten.
    """

    def evaluate_rules(counts: Column) -> Column:
        names = array(*(when(rule.fails(counts), rule.name) for rule in rules)).cast(
            "array<string>"
        )
        failed = array_compact(names)
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    text = coalesce(col("text"), lit(""))
    result = let(
        let(
            split_words(text),
            lambda words: _compute_text_counts(text, words, stop_words),
        ),
        evaluate_rules,
    )
    # Unpack with a generator so that Spark does not re-evaluate the whole expression for each field or filter.
    fields = inline(array(result))
    passthrough_cols = documents.drop(*documents.select(fields).columns).columns
    return documents.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols), fields
    )


def _compute_text_counts(
    text: Column, words: Column, stop_words: Collection[str]
) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
        ),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": when(
            size(words) > 3, _count_repeated_trigram_words(words)
        ).otherwise(0),
    }
    return struct(*(value.cast("long").alias(name) for name, value in counts.items()))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting (trigram, position) pairs to make duplicates adjacent."""

    def build_trigram(start: Column) -> Column:
        phrase = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        indices = sequence(lit(1), size(sorted_trigrams) - 1)
        repeats = F.filter(
            indices,
            lambda i: sorted_trigrams[i]["phrase"] == sorted_trigrams[i - 1]["phrase"],
        )

        def get_word_positions(i: Column) -> Column:
            return array(
                *(
                    sorted_trigrams[i - lag]["start"] + offset
                    for lag in (0, 1)
                    for offset in range(3)
                )
            )

        return size(array_distinct(flatten(transform(repeats, get_word_positions))))

    return let(
        sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram)),
        count_covered_words,
    )
