"""Remove low-quality lines from documents and reject documents that lose too much text.

All logic uses per-document column expressions, so it runs in a single pass without a shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    col,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.functions.vectors import let
from tillbook.llm.columns import WORD_PATTERN, array_sum, document_text, words

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Decorative punctuation: runs of symbols, exclamation marks or question marks.
_SYMBOL_RUN_PATTERN = r"[#*$%&<>!?~=^]{2,}"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]|:\s*+$"""
_MENU_SEPARATOR_PATTERN = r"[|›·•]| [>»/] "
# Site navigation text, matched against the whole line.
NAVIGATION_LINES = (
    "back to top",
    "click here",
    "next page",
    "read more",
    "skip to content",
)
# Phrases from legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Rules and thresholds for removing lines and rejecting documents.

    A removed line is attributed to the first rule that it fails:

    navigation
        The line is in ``navigation_lines``, or is a list of three or more items with an average
        length of at most ``menu_item_chars``.
    boilerplate
        The line contains one of ``boilerplate_phrases`` and is at most ``notice_chars`` long.
    punctuation
        The line has no sentence-ending punctuation, or has two or more symbol runs and at least
        one per ``decorated_chars`` characters.
    """

    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    menu_item_chars: int = 25
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_chars: int = 200
    decorated_chars: int = 30
    max_lost_share: float = 0.4
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier
    line) and ``n_repeat_words`` (words in repeated n-grams) are computed on the original text.
    ``base_failed`` is true if the document has too few words or too much repetition.
    ``n_<rule>_lines`` count the removed lines and ``lost_share`` is the fraction of characters
    removed. A document is kept unless ``base_failed`` is true or ``lost_share`` exceeds the limit.

    Blank lines are preserved. A null or empty text has all counts 0 and is rejected as too short.
    Rows are evaluated independently, so duplicate rows and null ids do not affect the result.
    """
    verdict = let(
        struct(
            _compute_text_metrics(document_text(), rules.window_words).alias("text"),
            _evaluate_lines(document_text(), rules).alias("lines"),
        ),
        lambda analysis: _build_verdict(analysis["text"], analysis["lines"], rules),
    )
    added_cols = documents.select(inline(array(verdict))).columns
    # Use a generator so the struct is evaluated once, however many fields are used downstream.
    return documents.drop(*added_cols).select("*", inline(array(verdict)))


def keep_clean(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return documents that pass ``clean_lines``, with their original columns and cleaned text."""
    accepted = clean_lines(
        documents.select("text", struct("*").alias("row")), rules
    ).filter("kept")
    cleaned_row = col("row").withField("text", col("clean_text"))
    return accepted.select(cleaned_row.alias("row")).select("row.*")


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule that the line fails, or null if it passes or is blank."""

    def has_dense_matches(
        pattern: str, chars_per_match: int, count_offset: int
    ) -> Column:
        min_matches = greatest(lit(2), length(line) / chars_per_match - count_offset)
        return regexp_count(line, lit(pattern)) >= min_matches

    def classify(short_line: Column) -> Column:
        is_navigation = btrim(short_line, lit(" \t\r.!…»")).isin(
            *rules.navigation_lines
        )
        is_boilerplate = reduce(
            or_, map(short_line.contains, rules.boilerplate_phrases), lit(False)
        )
        has_bad_punctuation = ~line.rlike(_SENTENCE_END_PATTERN) | has_dense_matches(
            _SYMBOL_RUN_PATTERN, rules.decorated_chars, 0
        )
        return (
            when(~line.rlike(WORD_PATTERN), lit(None))
            .when(
                is_navigation
                | has_dense_matches(_MENU_SEPARATOR_PATTERN, rules.menu_item_chars, 1),
                "navigation",
            )
            .when(is_boilerplate, "boilerplate")
            .when(has_bad_punctuation, "punctuation")
        )

    return let(when(length(line) <= rules.notice_chars, lower(line)), classify)


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    return transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("text"),
            length(line).alias("chars"),
            first_failed_rule(line, rules).alias("rule"),
        ),
    )


def _build_verdict(metrics: Column, lines: Column, rules: QualityRules) -> Column:
    def count_failed_lines(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line["rule"] == rule)).cast("long")

    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    removed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    removed_ratio = array_sum(removed_lines["chars"]) / greatest(
        array_sum(lines["chars"]), lit(1)
    )
    valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return struct(
        *[metrics[name].alias(name) for name in metric_names],
        base_failed.alias("base_failed"),
        (~base_failed & (removed_ratio <= rules.max_lost_share)).alias("kept"),
        *[count_failed_lines(rule).alias(f"n_{rule}_lines") for rule in RULES],
        removed_ratio.alias("lost_share"),
        array_join(valid_lines["text"], "\n").alias("clean_text"),
    )


def _compute_text_metrics(text: Column, ngram_size: int) -> Column:
    def build_metrics(all_words: Column) -> Column:
        non_blank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(all_words, ngram_size),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(words(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _count_repeated_words(all_words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts have none, which a hash check detects early. Otherwise, the n-grams are sorted so
    that duplicates are adjacent.
    """
    starts = sequence(lit(1), size(all_words) - ngram_size + 1)

    def build_ngram(start: Column) -> Column:
        phrase = array_join(F.slice(all_words, start, ngram_size), " ")
        return struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["phrase"] == prev_ngram["phrase"]) | (
                ngram["phrase"] == next_ngram["phrase"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(lit(ngram_size), start - get(sorted_starts, i - 1))

        return array_sum(transform(sorted_starts, count_new_words))

    hashes = transform(
        starts, lambda start: xxhash64(F.slice(all_words, start, ngram_size))
    )
    return (
        when(size(all_words) <= ngram_size, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
