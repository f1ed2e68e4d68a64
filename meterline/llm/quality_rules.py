"""Quality rules with adaptive thresholds per language and source, using only built-in DataFrame functions.

German has longer words than English, and a programming forum has more symbols than a newspaper, so a global threshold
is too strict for some groups and too lenient for others. Each signal is summarized in a quantile sketch per language
and source, and a document fails if it is an outlier by its group's interquartile range (Tukey fences). Unlike a fixed
quantile cutoff, this removes nothing from a source that is entirely clean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm import quantiles
from meterline.llm.corpus import WORD, sanitize_text, split_words
from meterline.operators.skew import join_lookup
from meterline.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRule:
    """An outlier check that flags unusually high values of `signal`, and unusually low ones too if `two_sided`.

    `signal` is a SQL expression over the output of `compute_text_stats`. `least_spread` is a lower bound on the
    interquartile range (IQR), which can collapse to zero in a homogeneous group, e.g. when a third are duplicates.
    """

    name: str
    signal: str
    least_spread: float
    two_sided: bool = False


QUALITY_RULES = (
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        least_spread=0.5,
        two_sided=True,
    ),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", least_spread=0.03),
    QualityRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", least_spread=0.2
    ),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", least_spread=0.12
    ),
)

_GROUP_KEYS = ("lang", "source")
_QUARTILES = {"lower": 0.25, "upper": 0.75}


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 30,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the `compute_text_stats` columns plus `base_failed`, `broken_rules` (rule names) and `kept` for each row.

    A document fails the base check if it has fewer than `min_words` words or more than `max_repeat_percent` percent of
    them are repeated. It is kept if it passes that check and violates no rule; see `fences`. Thresholds are inclusive.
    A text with no words fails the base check and has null signals. A null language or source is a regular group key.
    Duplicate rows and rows with null ids are each counted and evaluated. Long texts are not truncated, other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    stats = materialize(compute_text_stats(docs))
    evaluated = with_rule_violations(
        stats,
        fences(
            build_signal_sketches(stats, rules), rules, iqr_multiplier, min_group_size
        ),
        rules,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return evaluated.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.size("broken_rules") == 0),
        }
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source` and statistics over its full `text`, without a shuffle.

    The statistics are `n_words`, `word_chars`, `n_symbols`, `n_lines` (lines containing a word), `n_dup_lines` (lines
    that duplicate an earlier one) and `n_repeat_words` (words covered by a trigram that occurs more than once).
    """
    words = F.col("words")
    lines = F.col("lines")
    trigrams = F.col("windows")
    tokenized = docs.select(
        "doc_id",
        *_GROUP_KEYS,
        split_words().alias("words"),
        F.filter(F.split(sanitize_text(), "\n"), lambda line: line.rlike(WORD)).alias(
            "lines"
        ),
        F.regexp_count(sanitize_text(), F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    # Sorting makes identical trigrams adjacent. `place` holds the position of each trigram's first word.
    shifted = [
        F.slice(words, start, F.size(words)).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    positions = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))).alias(
        "place"
    )
    with_trigrams = tokenized.withColumn(
        "windows", F.sort_array(F.arrays_zip(*shifted, positions))
    )

    def is_same_trigram(left: Column, right: Column) -> Column:
        return (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )

    repeated = F.filter(
        trigrams,
        lambda x, i: is_same_trigram(x, F.get(trigrams, i - 1))
        | is_same_trigram(x, F.get(trigrams, i + 1)),
    )
    repeated_positions = F.flatten(
        F.transform(repeated["place"], lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    stats = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(F.array_distinct(repeated_positions)),
    }
    return with_trigrams.select(
        "doc_id",
        *_GROUP_KEYS,
        *(stat.cast("long").alias(name) for name, stat in stats.items()),
    )


def build_signal_sketches(
    stats: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `rule`. Sketches can be stored and merged across batches."""
    signals = F.create_map(
        *(
            part
            for rule in rules
            for part in (F.lit(rule.name), F.expr(rule.signal).cast("double"))
        )
    )
    values = stats.select(*_GROUP_KEYS, F.explode(signals).alias("rule", "value"))
    return quantiles.sketch(values, [*_GROUP_KEYS, "rule"], F.col("value"))


def fences(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Compute `low` and `high` thresholds per `lang`, `source` and `rule`, `iqr_multiplier` IQRs beyond the quartiles.

    Groups with fewer than `min_group_size` documents fall back to their language's merged sketch, then to the corpus's.
    """
    groups = sketches.select(*_GROUP_KEYS, "rule").distinct()
    level_names = []
    for name, keys in {
        "own": [*_GROUP_KEYS, "rule"],
        "language": ["lang", "rule"],
        "corpus": ["rule"],
    }.items():
        meets_min_size = F.col("count") >= (0 if name == "corpus" else min_group_size)
        quartiles = quantiles.estimate_quantiles(sketches, keys, _QUARTILES).filter(
            meets_min_size
        )
        # Use a struct as the join key so that null fields compare as equal.
        quartiles = quartiles.select(
            F.struct(*keys).alias("key"), F.struct(*_QUARTILES).alias(name)
        )
        groups = groups.withColumn("key", F.struct(*keys)).join(
            quartiles, "key", "left"
        )
        level_names.append(name)

    lower, upper = (F.coalesce(*level_names)[name] for name in _QUARTILES)
    min_iqr = F.create_map(
        *(
            F.lit(part)
            for rule in rules
            for part in (rule.name, float(rule.least_spread))
        )
    )
    margin = iqr_multiplier * F.greatest(upper - lower, min_iqr[F.col("rule")])
    is_two_sided = F.col("rule").isin([rule.name for rule in rules if rule.two_sided])
    return groups.select(
        *_GROUP_KEYS,
        "rule",
        F.when(is_two_sided, lower - margin).alias("low"),
        (upper + margin).alias("high"),
    )


def with_rule_violations(
    stats: DataFrame,
    thresholds: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add `broken_rules` by joining each row to its group's thresholds. Groups without thresholds have no violations.

    If there are too many groups to broadcast, rows of skewed groups are distributed across several tasks.
    """
    group_key = F.to_json(F.struct(*_GROUP_KEYS)).alias("group")
    bounds_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    group_thresholds = thresholds.groupBy(group_key).agg(bounds_by_rule.alias("fences"))
    joined = join_lookup(
        stats.select("*", group_key), group_thresholds, ["group"], "left"
    )

    def flag_violation(rule: QualityRule) -> Column:
        signal = F.expr(rule.signal)
        bounds = F.col("fences")[rule.name]
        return F.when((signal < bounds["low"]) | (signal > bounds["high"]), rule.name)

    return joined.select(
        *stats.columns,
        F.array_compact(F.array(*map(flag_violation, rules))).alias("broken_rules"),
    )
