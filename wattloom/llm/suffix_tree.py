"""A probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

The root is a unigram model with add-one smoothing. A longer context becomes a state if its next-token distribution
diverges from that of its suffix by more than the penalty for the extra parameters. Its counts are smoothed towards the
suffix's distribution, and rare next tokens back off to that distribution to share the remaining probability mass. Each
token is scored by the longest state that matches the preceding tokens.

The tree is stored as a table that grows with the corpus. An n-gram's ``lift`` is what each occurrence adds to a text's
log10 probability: the adjustment from its suffix's prediction to its context's, plus its own backoff weight as a state.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, log10, when, zeroifnull

from wattloom.llm.ngrams import KeyFilter, count_sequences, hot_contexts
from wattloom.operators.skew import join_lookup
from wattloom.session import materialize, materialize_result

_MIN_PROBABILITY_MASS = 1e-12
# Shuffle budget for one counting pass, in n-gram records per corpus token.
_SHUFFLE_RECORDS_PER_TOKEN = 0.4


@dataclass(frozen=True)
class TreeConfig:
    """Hyperparameters for growing and pruning a suffix tree.

    Contexts have up to ``depth`` words. A token gets its own probability after a context if it follows it at least
    ``min_count`` times, and the suffix's distribution acts as a prior with ``smoothing`` pseudo-counts. A context seen
    n times is kept if n times its KL divergence exceeds ``penalty`` * ln n per such token. A penalty of 0.5 gives the
    Bayesian information criterion (BIC).
    """

    depth: int = 3
    min_count: int = 10
    smoothing: float = 10.0
    penalty: float = 0.5


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``entries`` holds the ``key``, ``length``, ``count`` and ``lift`` of every unigram and every frequent n-gram.
    """

    entries: DataFrame
    tokens: int
    vocabulary: int
    depth: int


def fit_suffix_tree(docs: DataFrame, config: TreeConfig = TreeConfig()) -> SuffixTree:
    """Fit a suffix tree on all tokens of every ``text``: its words, with A-Z lowercased, and an end-of-text marker.

    A null text contributes only the marker, duplicate rows are each counted, and empty input gives a root-only tree.
    """
    entries = materialize_result(lambda: _build_entries(docs, config))
    return SuffixTree(
        entries,
        *_count_tokens_and_vocabulary(entries.filter("length = 1")),
        config.depth
    )


def _count_tokens_and_vocabulary(unigrams: DataFrame) -> Row:
    return unigrams.agg(zeroifnull(F.sum("count")), F.count("*")).first()


def _build_entries(docs: DataFrame, config: TreeConfig) -> DataFrame:
    unigrams = count_sequences(docs, [], 1)
    num_tokens, vocab_size = _count_tokens_and_vocabulary(unigrams)
    level = unigrams.withColumns(
        {"p": (col("count") + 1) / (num_tokens + vocab_size + 1), "lift": lit(0.0)}
    )

    filters, levels, selectivities = [], [], [1.0]
    for _ in range(config.depth):
        frequent = level.filter(col("count") >= config.min_count)
        filters.append(KeyFilter.build(frequent))
        (context_occurrences,) = frequent.agg(zeroifnull(F.sum("count"))).first()
        selectivities.append(
            min(1, context_occurrences / max(num_tokens, 1) + filters[-1].leak())
        )
        passes = _estimate_counting_passes(*selectivities[-2:])
        hot_keys = hot_contexts(frequent, context_occurrences)
        states, next_level = _grow_tree_level(
            count_sequences(docs, filters, config.min_count, passes, hot_keys),
            frequent,
            config,
        )
        with_backoff = join_lookup(
            level, states.withColumnRenamed("context", "key"), ["key"], "left"
        )
        levels.append(
            with_backoff.withColumn("lift", col("lift") + zeroifnull("backoff"))
        )
        level = next_level
    entries = (
        level.select("key", lit(length).alias("length"), "count", "lift")
        for length, level in enumerate([*levels, level], 1)
    )
    return reduce(DataFrame.union, entries)


def _estimate_counting_passes(overlap_rate: float, context_rate: float) -> int:
    """Estimate the corpus scans needed for one n-gram length from the rates of frequent overlaps and contexts.

    An n-gram is shuffled only if its context and its suffix are both frequent. The two overlap in all but one token,
    and a frequent overlap extends to a frequent suffix in about ``context_rate / overlap_rate`` of its occurrences.
    """
    records_per_token = (
        context_rate * min(1, context_rate / overlap_rate) if overlap_rate else 0
    )
    return max(1, math.ceil(records_per_token / _SHUFFLE_RECORDS_PER_TOKEN))


def _grow_tree_level(
    ngrams: DataFrame, lower_order: DataFrame, config: TreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the contexts kept as states, with their log ``backoff``, and each n-gram's probability ``p`` and lift."""
    context_counts = lower_order.select(
        col("key").alias("context"), col("count").alias("total")
    )
    suffix_probs = lower_order.select(col("key").alias("suffix"), col("p").alias("q"))
    ngrams = materialize(
        join_lookup(
            join_lookup(ngrams, context_counts, ["context"]), suffix_probs, ["suffix"]
        )
    )

    count = col("count")
    total = col("total")
    q = col("q")
    rare_count = total - F.sum(count)
    rare_q = greatest(1 - F.sum(q), lit(_MIN_PROBABILITY_MASS))
    divergence = F.sum(count * log(count / total / q)) + zeroifnull(
        rare_count * log(rare_count / total / rare_q)
    )
    states = materialize(
        ngrams.groupBy("context", "total")
        .agg(
            (divergence > config.penalty * F.count("*") * log(total)).alias("diverges"),
            log10(
                (rare_count / rare_q + config.smoothing) / (total + config.smoothing)
            ).alias("backoff"),
        )
        .filter("diverges")
        .select("context", "backoff")
    )
    smoothed = (count + config.smoothing * q) / (total + config.smoothing)
    level = join_lookup(ngrams, states, ["context"], "left").select(
        "key",
        "count",
        when(col("backoff").isNull(), q).otherwise(smoothed).alias("p"),
        zeroifnull(log10(smoothed / q) - col("backoff")).alias("lift"),
    )
    return states, materialize(level)
