import math
import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_rows, words_of
from tests.support import assert_rows, data_dir, collect_sorted_rows
from wattloom.llm import ngrams
from wattloom.llm.likelihood import LookupConfig, score_texts
from wattloom.llm.queries import read_corpus, text_likelihoods
from wattloom.llm.suffix_tree import TreeConfig, fit_suffix_tree

END, UNKNOWN = " end", " unknown"


def tokens_of(text):
    return (*words_of(text, lower=True), END)


class ReferenceSuffixTree:
    """Dictionary-based reference model that scores each token using its longest matching context."""

    def __init__(self, texts, config):
        self.growth = config
        self.states = {}
        self.following = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for pos, token in enumerate(tokens):
                for depth in range(min(pos, config.depth) + 1):
                    self.following[tokens[pos - depth : pos]][token] += 1
        self.words = self.following.pop((), Counter())
        self.normaliser = self.words.total() + len(self.words) + 1
        for context in sorted(self.following, key=len):
            self._test(context)

    def _test(self, context):
        total = self.following[context].total()
        smoothing = self.growth.smoothing
        counts = {
            token: n
            for token, n in self.following[context].items()
            if n >= self.growth.min_count
        }
        parent_probs = {token: self.probability(context[1:], token) for token in counts}
        bins = [
            *zip(counts.values(), parent_probs.values()),
            (total - sum(counts.values()), 1 - sum(parent_probs.values())),
        ]
        divergence = sum(n * math.log(n / total / q) for n, q in bins if n)
        if divergence > self.growth.penalty * len(counts) * math.log(total):
            probs = {
                token: (n + smoothing * parent_probs[token]) / (total + smoothing)
                for token, n in counts.items()
            }
            self.states[context] = probs, (1 - sum(probs.values())) / (
                1 - sum(parent_probs.values())
            )

    def probability(self, context, token):
        while context and context not in self.states:
            context = context[1:]
        if not context:
            return (self.words[token] + 1) / self.normaliser
        probs, backoff = self.states[context]
        return probs.get(token) or backoff * self.probability(context[1:], token)

    def row(self, doc_id, text):
        tokens = tokens_of(text)
        base_score, score = (
            sum(
                math.log10(self.probability(tokens[max(0, pos - depth) : pos], token))
                for pos, token in enumerate(tokens)
            )
            for depth in (0, self.growth.depth)
        )
        return (
            doc_id,
            len(tokens),
            sum(token in self.words for token in tokens),
            base_score,
            score,
        )


def generate_text(seed):
    """Generate text from random words and fixed phrases, two of which differ only in their first and last word."""
    rng = random.Random(seed)
    fragments = [*"abcdefg", "A x y B", "c x y d", "e f", f"rare{seed % 150}"]
    return " ".join(rng.choices(fragments, k=seed % 40))


def test_scores_match_reference_for_local_and_joined_lookups(spark):
    config = TreeConfig(min_count=3)
    train_rows = [
        *((doc_id, generate_text(doc_id)) for doc_id in range(200)),
        *edge_case_rows(),
    ]
    eval_rows = [
        *train_rows[150:],
        (500, "never seen A x y d"),
        (500, generate_text(501)),
    ]
    reference = ReferenceSuffixTree([text for _, text in train_rows], config)
    assert {len(context) for context in reference.states} == {1, 2, 3} and len(
        reference.states
    ) < len(reference.following) / 5
    for context in reference.states:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.words, UNKNOWN]
        ) == pytest.approx(1)

    tree = fit_suffix_tree(documents(spark, train_rows), config)
    for lookup in (
        LookupConfig(max_local=0, requests_per_token=2),
        LookupConfig(0.01, requests_per_token=4),
        LookupConfig(),
    ):
        assert_rows(
            score_texts(documents(spark, eval_rows), tree, lookup),
            [reference.row(*row) for row in eval_rows],
        )


def test_trigrams_are_counted_in_one_pass_when_few_contain_two_frequent_bigrams(spark):
    rng = random.Random(1)
    config = TreeConfig(depth=2)
    ranks = range(1, 301)
    texts = (
        " ".join(map(str, rng.choices(ranks, [1 / rank for rank in ranks], k=200)))
        for _ in range(200)
    )
    train_rows = [*enumerate(texts), *edge_case_rows()]
    with patch.object(
        ngrams, "map_partitions", wraps=ngrams.map_partitions
    ) as map_partitions_spy:
        tree = fit_suffix_tree(documents(spark, train_rows), config)
    frequent_bigram_total = sum(
        count
        for (count,) in collect_sorted_rows(tree.entries.filter("length = 2"), "count")
    )
    assert 0.45 < frequent_bigram_total / tree.tokens < 0.6
    assert map_partitions_spy.call_count == 1 + 3 + 1
    reference = ReferenceSuffixTree([text for _, text in train_rows], config)
    assert_rows(
        score_texts(documents(spark, train_rows), tree),
        [reference.row(*row) for row in train_rows],
    )


def test_only_hot_bigram_contexts_are_split_across_shards(spark):
    rows = [(doc_id, f"the w{doc_id % 300} v{doc_id % 299}") for doc_id in range(1_200)]
    with patch.object(ngrams, "map_groups", wraps=ngrams.map_groups) as map_groups_spy:
        fit_suffix_tree(documents(spark, rows), TreeConfig(depth=1, min_count=2))
    shards_by_context = defaultdict(set)
    for shard, contexts in collect_sorted_rows(
        map_groups_spy.call_args.args[0], "shard", "context"
    ):
        for context in np.frombuffer(contexts, np.uint64):
            shards_by_context[context].add(shard)
    *other_shard_counts, max_shard_count = sorted(map(len, shards_by_context.values()))
    assert set(other_shard_counts) == {
        1
    } and max_shard_count > 0.8 * ngrams.shard_count(spark)


def test_empty_input_returns_root_only_tree_and_no_scores(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert_rows(
        score_texts(documents(spark, [(1, "two words")]), tree), [(1, 3, 0, 0.0, 0.0)]
    )
    assert_rows(score_texts(documents(spark, []), tree), [])


def test_query_fits_on_training_split_only_and_beats_unigram_baseline_on_holdout(spark):
    rows = collect_sorted_rows(read_corpus(spark, data_dir("sf0.01")), "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceSuffixTree(
        [text for doc_id, text in rows if doc_id not in held_out_ids], TreeConfig()
    )
    actual = text_likelihoods(spark, data_dir("sf0.01")).toArrow()
    assert_rows(
        actual.drop_columns(["held_out", "train_tokens"]),
        [reference.row(*row) for row in rows],
    )
    expected = [
        (doc_id, doc_id in held_out_ids, reference.words.total()) for doc_id, _ in rows
    ]
    assert collect_sorted_rows(actual, "doc_id", "held_out", "train_tokens") == expected
    gains = [
        score - base_score
        for held_out, score, base_score in collect_sorted_rows(
            actual, "held_out", "score", "base_score"
        )
        if held_out
    ]
    assert sum(gains) > 0 and sum(gain > 0 for gain in gains) > 0.7 * len(gains)
