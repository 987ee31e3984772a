"""Heuristic labeling functions for text quality, and a label model that estimates their accuracy.

Each labeling function measures the fraction of a text's words that have a given flaw, then votes
junk or clean, or abstains. The functions overlap, so their accuracies can be estimated without
ground truth, by expectation-maximization (Dawid and Skene, 1979) on the counts of vote patterns.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.batches import RaggedArray, run_start_mask
from tallymill.llm.hashing import (
    GOLDEN_RATIO_64,
    ngram_hashes,
    split_words,
    word_hashes,
)

JUNK, CLEAN, ABSTAIN = 0, 1, 2


class LabelingFunction(NamedTuple):
    """Inclusive clean and junk vote thresholds on the fraction of words that have ``flaw``."""

    flaw: str
    clean_up_to: float
    junk_from: float


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", 0.08, 0.2),
    LabelingFunction("no_letter", 0.1, 0.25),
    LabelingFunction("capitals", 0.15, 0.3),
    LabelingFunction("doubled_mark", 0.08, 0.2),
    LabelingFunction("stutter", 0.1, 0.25),
    LabelingFunction("echo", 0.1, 0.2),
    LabelingFunction("reused_phrase", 0.25, 0.5),
    LabelingFunction("irregular", 0.15, 0.3),
)

# Bit flags for byte classes. Non-ASCII bytes are treated as caseless letters.
_LOWER, _UPPER, _OTHER_LETTER, _DIGIT, _STOP, _PAUSE, _EXCLAMATION, _SYMBOL = (
    1 << np.arange(8)
)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[0x80:] = _OTHER_LETTER
for _characters, _kind in (
    (string.whitespace, 0),
    (string.ascii_lowercase, _LOWER),
    (string.ascii_uppercase, _UPPER),
    (string.digits, _DIGIT),
    (".?", _STOP),
    (",;:'\"()-", _PAUSE),
    ("!", _EXCLAMATION),
):
    _BYTE_CLASSES[list(_characters.encode())] = _kind

# Smoothing: add this many clean words to each text's count, so one flawed word cannot make it junk.
BENEFIT_WORDS = 5

# Priors for the junk and clean classes: class balance, and per-class rates of junk, clean and
# abstain votes. They keep both classes meaningful in a single-class corpus, and are weighted as a
# fixed fraction of the corpus regardless of its size.
_PRIOR_CLASSES = np.array([0.3, 0.7])
_PRIOR_VOTES = np.array([[0.45, 0.45, 0.1], [0.01, 0.94, 0.05]])
_PRIOR_SHARE = 0.05


class WordFeatures:
    """Word-shape features and flaw masks for every word in a batch of binary texts."""

    def __init__(self, texts: pa.Array) -> None:
        text_bytes = RaggedArray.from_binary(texts)
        words = split_words(text_bytes)
        hashes = word_hashes(text_bytes, words)
        byte_classes = _BYTE_CLASSES[text_bytes.values]
        self.offsets = words.offsets
        self.hashes = hashes.values
        self.sizes = words.ends - words.starts
        self.shapes = np.bitwise_or.reduceat(byte_classes, words.starts)
        self.endings = byte_classes[words.ends - 1]
        # Salt the hashes by text index so that words in different texts never count as repeats.
        salted_hashes = (
            hashes.values + hashes.owners().view(np.uint64) * GOLDEN_RATIO_64
        )
        last_byte_repeats = (
            text_bytes.values[words.ends - 1] == text_bytes.values[words.ends - 2]
        )
        flaws = {
            "symbols": self._has(_SYMBOL),
            "no_letter": ~self._has(_LOWER | _UPPER | _OTHER_LETTER),
            "capitals": self._has(_UPPER) & ~self._has(_LOWER) & (self.sizes > 1),
            "doubled_mark": last_byte_repeats
            & (self.endings >= _STOP)
            & (self.sizes > 1),
            "stutter": _repeats_at(salted_hashes, 1),
            "echo": _repeats_at(salted_hashes, 2),
        }
        self.flaws = flaws | {
            "irregular": np.logical_or.reduce(list(flaws.values())),
            "reused_phrase": _starts_repeated_trigram(salted_hashes),
        }

    def _has(self, class_mask: int) -> np.ndarray:
        return self.shapes & np.uint8(class_mask) != 0

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the smoothed mean of per-word values for each text."""
        return RaggedArray(values, self.offsets).sums() / (
            np.diff(self.offsets) + BENEFIT_WORDS
        )

    def votes(self) -> np.ndarray:
        """Return the (text, labeling function) vote matrix. All abstain on texts with no words."""
        votes = np.full((len(self.offsets) - 1, len(LABELING_FUNCTIONS)), ABSTAIN)
        for column, labeling_fn in zip(votes.T, LABELING_FUNCTIONS):
            flaw_rate = self.mean(self.flaws[labeling_fn.flaw])
            column[flaw_rate <= labeling_fn.clean_up_to] = CLEAN
            column[flaw_rate >= labeling_fn.junk_from] = JUNK
        votes[np.diff(self.offsets) == 0] = ABSTAIN
        return votes


def _repeats_at(hashes: np.ndarray, lag: int) -> np.ndarray:
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[lag:] = hashes[lag:] == hashes[:-lag]
    return is_repeat


def _starts_repeated_trigram(hashes: np.ndarray) -> np.ndarray:
    """Flag the start positions of duplicate word trigrams, except for one occurrence of each."""
    trigrams = ngram_hashes(hashes, 3)
    order = np.argsort(trigrams)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order] = ~run_start_mask(trigrams[order])
    return is_duplicate


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: junk/clean class balance and ``vote_rates[class, labeling_fn, vote]``."""

    class_shares: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, iterations: int = 100
    ) -> LabelModel:
        """Fit the model by EM, given distinct vote patterns and the number of texts with each."""
        frequencies = counts / max(1, counts.sum())
        one_hot = np.eye(3)[patterns]
        prior_rates = np.repeat(_PRIOR_VOTES[:, None], patterns.shape[1], axis=1)
        model = cls(_PRIOR_CLASSES, prior_rates)
        prior_mass = _PRIOR_SHARE * _PRIOR_CLASSES
        for _ in range(iterations):
            p_clean = model.posterior(patterns)
            expected = np.array([1 - p_clean, p_clean]) * frequencies
            class_mass = expected.sum(axis=1) + prior_mass
            vote_mass = (
                np.tensordot(expected, one_hot, 1)
                + prior_mass[:, None, None] * prior_rates
            )
            model = cls(
                class_mass / class_mass.sum(), vote_mass / class_mass[:, None, None]
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the clean class for each row of votes."""
        likelihoods = self.vote_rates[:, np.arange(votes.shape[1]), votes]
        joint_junk, joint_clean = self.class_shares[:, None] * likelihoods.prod(axis=2)
        return joint_clean / (joint_junk + joint_clean)

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labeling function, excluding abstentions."""
        joint = self.class_shares[:, None, None] * self.vote_rates[:, :, :ABSTAIN]
        return (joint[JUNK, :, JUNK] + joint[CLEAN, :, CLEAN]) / joint.sum(axis=(0, 2))
