"""Lexicon and regex labeling functions (LFs) that vote on whether a text is toxic."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wattloom.llm.arrays import to_binary_array, unpack_binary
from wattloom.llm.batches import Columns, with_arrow_columns
from wattloom.llm.words import is_letter, split_words
from wattloom.session import materialize

# Common abusive English terms by category. A trailing * matches any word with that prefix.
LEXICONS = {
    "insults": [
        "idiot*",
        "imbecile*",
        "moron*",
        "stupid",
        "dumb",
        "fool",
        "jerk",
        "loser*",
        "coward*",
        "liar",
    ],
    "degrading": ["filth", "vermin", "scum*", "parasite*", "subhuman", "degenerate*"],
    "profanity": [
        "fuck*",
        "shit*",
        "bullshit",
        "asshole*",
        "bastard*",
        "bitch*",
        "crap",
    ],
    "threats": ["kill you", "hurt you", "kill yourself", "go die", "drop dead"],
    "dismissals": ["shut up", "get lost", "go to hell", "hate you", "screw you"],
}
# RE2 patterns that indicate a hostile tone, matched against the raw text.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such|so|nothing but|an? (?:complete|total|absolute))\b",
    "masked_word": r"[A-Za-z][*#@$]{2,}[A-Za-z]",
    "shouting": r"(?:[A-Z]{3,}[!?,.]* ){4}",
    "exclaiming": r"[!?]{3}",
}
# Labeling functions over all lexicons combined, as (minimum matching words, minimum fraction of the text's words).
HIT_THRESHOLDS = {
    "any_hit": (1, 0),
    "two_hits": (2, 0),
    "many_hits": (4, 0),
    "recurring": (1, 0.002),
    "dense": (1, 0.01),
}
MAX_LABELING_FUNCTIONS = 20
_STEM_LENGTHS = (4, 5, 6)
_WORD_PATTERN = r"[\p{L}\p{M}]+"
_NON_ASCII_NON_LETTER_PATTERN = r"[^\x00-\x7F\p{L}\p{M}]"


@dataclass(frozen=True)
class LabelingFunctionSet:
    """Named lexicons and regex patterns. Bit n of the ``votes`` bitmask is set if the LF ``names[n]`` fires."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"a panel has at most {MAX_LABELING_FUNCTIONS} voters, which bounds the patterns of votes"
            )

    @property
    def names(self) -> list[str]:
        """The names of all labeling functions, in bit order."""
        return [*HIT_THRESHOLDS, *self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        """The sorted, distinct terms of all lexicons."""
        return sorted({term for terms in self.lexicons.values() for term in terms})


ENGLISH_LABELING_FUNCTIONS = LabelingFunctionSet(LEXICONS, PATTERNS)


def with_votes(docs: DataFrame, lfs: LabelingFunctionSet) -> DataFrame:
    """Apply the LFs to each full ``text``, adding the ``votes`` bitmask and the indices of the matched ``terms``."""
    bitmasks = {name: 1 << lf_index for lf_index, name in enumerate(lfs.names)}
    lexicons = {name: set(terms) for name, terms in lfs.lexicons.items()}
    matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    term_votes = []
    for term_id, term in enumerate(lfs.terms):
        matcher.add_word(
            f" {term[:-1]}" if term.endswith("*") else f" {term} ", term_id
        )
        term_votes.append(
            sum(bitmasks[name] for name, terms in lexicons.items() if term in terms)
        )
    matcher.make_automaton()

    def compute_votes(texts: pa.Array) -> Columns:
        texts = texts.fill_null("")
        votes = np.zeros(len(texts), np.int64)
        term_ids = [[] for _ in range(len(texts))]
        normalized, word_counts = _normalize_and_count_words(texts)
        for row, text in enumerate(normalized if term_votes else []):
            if matches := list(matcher.iter(text)):
                term_ids[row] = sorted({term_id for _, term_id in matches})
                num_hits = len({text.rfind(" ", 0, end) for end, _ in matches})
                for name, (min_hits, min_fraction) in HIT_THRESHOLDS.items():
                    votes[row] |= bitmasks[name] * (
                        num_hits >= max(min_hits, min_fraction * word_counts[row])
                    )
                for term_id in term_ids[row]:
                    votes[row] |= term_votes[term_id]
        for name, pattern in lfs.patterns.items():
            votes |= bitmasks[name] * pc.match_substring_regex(texts, pattern).to_numpy(
                False
            )
        return {"votes": votes, "terms": term_ids}

    return with_arrow_columns(
        docs, compute_votes, "votes BIGINT, terms ARRAY<INT>", "text"
    )


def with_mined_lexicons(
    lfs: LabelingFunctionSet, examples: DataFrame, max_terms: int, min_ratio: float
) -> LabelingFunctionSet:
    """Extend ``lfs`` with lexicons of the words and stems associated with ``toxic`` examples, in any language.

    A term must be at least ``min_ratio`` times as frequent in toxic examples as in the rest, and counts as strong from
    ``min_ratio`` squared. Its log-likelihood ratio must also reach ln(vocabulary size), to correct for multiple
    comparisons. The top ``max_terms`` terms by log-likelihood ratio are selected.
    """
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    # Deduplicate on a bottom-k MinHash sketch: near-duplicates usually share it and should count only once.
    sketch = F.slice(sort_array(transform("words", lambda word: xxhash64(word))), 1, 3)
    counts = materialize(
        examples.select("toxic", words.alias("words"))
        .groupBy("toxic", sketch)
        .agg(F.min("words").alias("words"))
        .select("toxic", explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("hits"), count("*").alias("uses"))
    )
    prior, vocab_size = counts.agg(
        try_divide(F.sum("hits"), F.sum("uses")), count("*")
    ).first()
    if prior in (None, 0, 1):
        return lfs

    forms = [struct(lit("words").alias("form"), col("word").alias("term"))]
    for length in _STEM_LENGTHS:
        stem = when(
            F.length("word") >= length, concat(substring("word", 1, length), lit("*"))
        )
        forms.append(struct(lit("stems").alias("form"), stem.alias("term")))
    positives, total = F.sum("hits"), F.sum("uses")
    negatives = total - positives
    llr = positives * log(positives / total / prior) + zeroifnull(
        negatives * log(negatives / total / (1 - prior))
    )
    strength = when(
        positives / prior >= min_ratio**2 * negatives / (1 - prior), "strong_"
    )
    strength = strength.when(
        positives / prior >= min_ratio * negatives / (1 - prior), "weak_"
    )
    top_terms = (
        counts.select("hits", "uses", inline(array(*forms)))
        .dropna()
        .groupBy("form", "term")
        .agg(
            F.round(llr, 6).alias("evidence"), concat(strength, "form").alias("lexicon")
        )
        .filter(isnotnull("lexicon") & (col("evidence") >= math.log(vocab_size)))
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    mined_lexicons: dict[str, list[str]] = {}
    for lexicon, term in sorted(top_terms.select("lexicon", "term").collect()):
        mined_lexicons.setdefault(lexicon, []).append(term)
    return replace(lfs, lexicons={**lfs.lexicons, **mined_lexicons})


def _normalize_and_count_words(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return the texts lowercased and space-padded, with non-letters replaced by spaces, and their word counts."""
    data, offsets = unpack_binary(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_NON_LETTER_PATTERN, " "
        )
    )
    space = np.uint8(ord(" "))
    normalized = to_binary_array((data - space) * is_letter(data) + space, offsets)
    padded = [
        f" {text.decode(errors='replace')} " for text in normalized.to_numpy(False)
    ]
    return padded, np.diff(split_words(normalized).bounds)
