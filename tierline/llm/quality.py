"""Quality filtering with a learned decision list over text statistics.

Statistics and rules are row-level Spark SQL expressions, so evaluating a corpus takes one scan
with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm import decision_list, example_table
from tierline.llm.columns import add_struct_fields, text_or_empty
from tierline.llm.decision_list import DecisionList
from tierline.llm.labelled import labelled_texts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# A false rejection costs five false acceptances; thresholds keep a margin from good documents.
RULE_PARAMS = decision_list.RuleParams(wrong_cost=5, margin=1.5)

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Features available to the rules, as (numerator, denominator) counts. These ratios do not drift
# with text length, so rules learned on typical documents also apply to very long ones.
STATISTICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Characters to count, as regex character classes without the enclosing brackets.
_CHAR_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_exclamations": "!",
    "n_upper_case": r"\p{Lu}",
    "n_digits": "0-9",
}


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> DecisionList:
    """Fit rules that reject documents labelled 0, using all labelled documents.

    Examples are deduplicated by counts and label, so duplicates cannot inflate a rule's support.
    Documents below ``MIN_WORDS`` are excluded because their ratios are mostly noise.
    """
    counts_df = labelled_texts(docs, labels, F.col(label_col)).select(
        "label", _prevent_inlining(_compute_counts(F.col("text"))).alias("counts")
    )
    examples = (
        counts_df.filter(F.col("counts.n_words") >= MIN_WORDS)
        .distinct()
        .select(
            _compute_statistics(F.col("counts")).alias("statistics"),
            (F.col("label") == 0).alias("positive"),
            F.xxhash64("counts", "label").alias("order"),
        )
    )
    return example_table.learn(examples, RULE_PARAMS)


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add counts over the full ``text``, plus ``base_failed``, ``kept`` and ``rejected_by``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated 8-gram. ``base_failed`` flags texts with under 20 words or
    over 30% such words; null or empty text has all-zero counts and therefore fails.
    ``rejected_by`` is the first matching learned rule, and ``kept`` is true if both checks pass.

    A statistic equal to a threshold does not exceed it. Duplicate rows get identical results, and
    empty input gives empty output. Other columns, including nulls, pass through unchanged unless
    an output column has the same name.
    """

    def build_result(counts: Column, matched_rule: Column) -> Column:
        is_repetitive = (
            100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
        )
        base_failed = (counts.n_words < MIN_WORDS) | is_repetitive
        return F.struct(
            *(counts[name].alias(name) for name in REPORTED_COUNTS),
            base_failed.alias("base_failed"),
            (~base_failed & matched_rule.isNull()).alias("kept"),
            matched_rule.alias("rejected_by"),
        )

    result = _let(
        _compute_counts(text_or_empty("text")),
        lambda counts: build_result(
            counts, _let(_compute_statistics(counts), rules.first_match)
        ),
    )
    return add_struct_fields(
        docs,
        _prevent_inlining(result),
        [*REPORTED_COUNTS, "base_failed", "kept", "rejected_by"],
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it repeatedly or in nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so the optimizer cannot inline it into downstream filters."""
    return F.explode_outer(F.array(value))


def _compute_statistics(counts: Column) -> Column:
    return F.struct(
        *(
            (counts[numerator] / F.greatest(counts[denominator], F.lit(1))).alias(name)
            for name, (numerator, denominator) in STATISTICS.items()
        )
    )


def _only(text: Column, char_class: str) -> Column:
    return F.concat_ws("", F.regexp_extract_all(text, F.lit(f"[{char_class}]+"), 0))


def _compute_counts(text: Column) -> Column:
    def build_counts(
        words: Column, hashes: Column, lines: Column, matched_chars: Column
    ) -> Column:
        doubled_words = F.filter(
            hashes, lambda word_hash, i: word_hash == F.get(hashes, i + 1)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            **{
                name: F.length(_only(matched_chars, char_class))
                for name, char_class in _CHAR_CLASSES.items()
            },
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_doubled_words": F.size(doubled_words),
            "n_repeat_words": F.when(
                _may_have_repeats(hashes), _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def count_from_words(words: Column) -> Column:
        inputs = F.struct(
            F.transform(words, lambda word: F.xxhash64(word)).alias("hashes"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
                "lines"
            ),
            # Scan the text once for all character classes, then only the few matches per class.
            _only(text, "".join(_CHAR_CLASSES.values())).alias("marks"),
        )
        return _let(
            inputs,
            lambda bound: build_counts(words, bound.hashes, bound.lines, bound.marks),
        )

    return _let(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), count_from_words)


def _sliding_windows(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each window of ``REPEAT_WINDOW`` items (a power of two) by repeated doubling."""

    def make_doubling_step(width: int) -> Callable[[Column], Column]:
        return lambda windows: F.transform(
            F.slice(windows, width + 1, F.size(windows)),
            lambda right, i: combine(F.get(windows, i), right),
        )

    for power in range(REPEAT_WINDOW.bit_length() - 1):
        items = _let(items, make_doubling_step(2**power))
    return items


def _may_have_repeats(hashes: Column) -> Column:
    """Prefilter on hashes to skip the vast majority of texts, which have no repeated window."""
    windows = _sliding_windows(hashes, F.xxhash64)
    return _let(windows, lambda bound: F.size(F.array_distinct(bound)) < F.size(bound))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting and comparing neighbours."""
    windows = F.transform(
        _sliding_windows(words, lambda left, right: F.concat(left, F.lit(" "), right)),
        lambda window, start: F.struct(window.alias("words"), start.alias("start")),
    )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.words.isin(
                *(F.get(sorted_windows, i + step).words for step in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda total, n: total + n
        )

    return _let(_let(F.sort_array(windows), find_duplicate_starts), count_covered_words)
