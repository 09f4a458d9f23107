"""Quality filters with adaptive thresholds per language and source, using only built-in Spark functions.

Fixed word-length or symbol thresholds tuned for English prose would reject German compounds or formula-heavy sources.
Instead, each document is compared with the quartiles of its language and source, and rejected if it is an outlier.
"""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm import quantiles
from topicmill.llm.expressions import SPACE, WORD, let, words
from topicmill.llm.rows import ROW_KEY_COLUMNS, pack, row_key, unpack
from topicmill.operators.bounds import broadcast_if_small
from topicmill.operators.skew import lookup_join
from topicmill.storage.scratch import stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WORDS = 8
SYMBOL = "[#*$%&|<>]"


class Rule(NamedTuple):
    """An outlier rule on the ratio of two counts. ``min_spread`` is a lower bound on the interquartile range."""

    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        """Return the ratio this rule checks, or 0 when the denominator is zero."""
        return F.col(self.count) / F.greatest(self.per, F.lit(1))


RULES = {
    "word_length": Rule("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Rule("n_symbols", "n_words", 0.03),
    "non_letters": Rule("n_non_letters", "word_chars", 0.04),
    "capitals": Rule("n_capitals", "word_chars", 0.05),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Rule("n_repeat_words", "n_words", 0.1),
}


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    iqr_factor: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return the row key, ``doc_id``, :func:`text_counts` and quality check results for each row of ``docs``.

    ``base_failed`` flags texts that fail the fixed limits: fewer than 20 words, or more than 30% repeated words.
    ``broken_rules`` lists the rules whose ratio is more than ``iqr_factor`` interquartile ranges outside the quartiles
    for the document's ``lang`` and ``source``; a value exactly at the threshold passes. Ratios have higher variance in
    short texts, so the bounds widen for texts below the group's median length. ``kept`` is true if all checks pass.

    Groups with fewer than ``min_group_size`` documents fall back to the merged sketches for their language, then for
    the corpus. A null language or source is treated as a regular value. Null and empty texts have zero counts and fail.
    Duplicate rows are each counted, and other columns are ignored.
    """
    stats = docs.select(
        *row_key(),
        "doc_id",
        _group_key(),
        F.inline(F.array(text_counts(F.col("text")))),
    )
    stats = stage(stats, "measures")
    metrics = {name: rule.ratio() for name, rule in rules.items()} | {
        "n_words": F.col("n_words")
    }
    thresholds = _pooled_quartiles(
        stage(quantiles.build_quantile_sketch(stats, ["group"], metrics), "sketches"),
        min_group_size,
    )

    tolerance = iqr_factor * F.sqrt(
        F.greatest(
            F.col("quartiles.n_words.median") / F.greatest("n_words", F.lit(1)),
            F.lit(1),
        )
    )

    def check_rule(name: str, rule: Rule) -> Column:
        low = F.col("quartiles")[name]["low"]
        high = F.col("quartiles")[name]["high"]
        margin = tolerance * F.greatest(high - low, F.lit(rule.min_spread))
        return F.when(
            (rule.ratio() > high + margin)
            | ((rule.ratio() < low - margin) & rule.two_sided),
            name,
        )

    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    checks = {
        "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
        "broken_rules": F.array_compact(
            F.array(*map(check_rule, rules, rules.values())).cast("array<string>")
        ),
    }
    results = (
        lookup_join(stats, thresholds, ["group"]).withColumns(checks).drop("quartiles")
    )
    return results.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    iqr_factor: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, unchanged."""
    rejected = (
        evaluate_quality(docs, rules, iqr_factor, min_group_size)
        .filter(~F.col("kept"))
        .select(*ROW_KEY_COLUMNS, "group")
    )
    rows = pack(docs, *row_key(), _group_key())
    return unpack(
        rows.join(
            broadcast_if_small(stage(rejected, "rejected")),
            [*ROW_KEY_COLUMNS, "group"],
            "left_anti",
        )
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. Words are split on ASCII whitespace.

    ``word_chars`` counts code points. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by repeated 8-grams, including their first occurrence.
    """
    text = F.coalesce(text, F.lit(""))

    def compute_counts(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts["words"]),
            "word_chars": F.length(F.array_join(parts["words"], "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_non_letters": F.regexp_count(
                text, F.lit(rf"[^a-z{SPACE}\p{{L}}\p{{M}}]")
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(parts["lines"]),
            "n_dup_lines": F.size(parts["lines"])
            - F.size(F.array_distinct(parts["lines"])),
            "n_repeat_words": let(_ngram_hashes(parts["words"]), _count_repeated_words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        F.struct(words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def _group_key() -> Column:
    return F.struct(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    ).alias("group")


def _ngram_hashes(tokens: Column) -> Column:
    """Compute a 64-bit hash of each word 8-gram by successively combining 1-, 2- and 4-gram hashes."""

    def double_ngram_size(hashes: Column, width: int) -> Column:
        def combine_halves(halves: Column) -> Column:
            return F.transform(
                F.slice(halves, width + 1, F.size(halves)),
                lambda right, i: F.xxhash64(halves[i], right),
            )

        return let(hashes, combine_halves)

    widths = [2**power for power in range(REPEAT_WORDS.bit_length() - 1)]
    return reduce(
        double_ngram_size, widths, F.transform(tokens, lambda word: F.xxhash64(word))
    )


def _count_repeated_words(hashes: Column) -> Column:
    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return reduce(
                operator.or_,
                (
                    ngram["hash"] == F.get(ngrams, i + offset)["hash"]
                    for offset in (-1, 1)
                ),
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n: acc + n)

    ngrams = F.sort_array(
        F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_duplicates, let(let(ngrams, find_duplicate_starts), count_covered_words)
    ).otherwise(0)


def _pooled_quartiles(sketches: DataFrame, min_group_size: int) -> DataFrame:
    """Return ``group, quartiles``, falling back to language- or corpus-level sketches for small groups."""
    language = F.struct("group.lang")
    lang_sketches = quantiles.merge(
        sketches.withColumn("language", language), ["language"]
    )
    corpus = (
        quantiles.quartiles(quantiles.merge(lang_sketches, []), [])
        .select("quartiles")
        .scalar()
    )

    eligible = F.when(F.col("n") >= min_group_size, F.col("quartiles"))
    by_group = quantiles.quartiles(sketches, ["group"]).select(
        "group", language.alias("language"), eligible.alias("own")
    )
    by_language = quantiles.quartiles(lang_sketches, ["language"]).withColumn(
        "pooled", F.coalesce(eligible, corpus)
    )
    joined = lookup_join(
        by_group,
        stage(by_language.select("language", "pooled"), "languages"),
        ["language"],
    )
    return stage(
        joined.select("group", F.coalesce("own", "pooled").alias("quartiles")),
        "thresholds",
    )
