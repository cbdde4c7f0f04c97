"""A linear-chain conditional random field over word shapes, in numpy.

A sequence is a list of feature lists, one per word. Features are hashed into
a fixed table of weights. Training follows the gradient of the likelihood by
forward-backward sums; decoding runs Viterbi over batches of sequences.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np

BUCKETS = 1 << 13


def features(before: str, shape: str, after: str) -> tuple[int, ...]:
    """Hashed features of a word from its own shape and its neighbours' shapes."""
    digits = sum(c == "9" for c in shape)
    named = (
        "bias", f"s{shape}", f"n{digits}", f"b{before}", f"a{after}", f"b{before}s{shape}",
        f"s{shape}a{after}", f"k{''.join(sorted(set(shape)))}",
    )
    return tuple(crc32(x.encode()) % BUCKETS for x in named)


_remembered = lru_cache(maxsize=50_000)(features)


def word_features(before: str, shape: str, after: str) -> tuple[int, ...]:
    """``features``, remembered unless a shape is long."""
    return (_remembered if len(before) + len(shape) + len(after) < 100 else features)(before, shape, after)


def _total(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Chain:
    labels: list[str]
    weights: np.ndarray  # features x labels
    moves: np.ndarray  # label before x label

    def decode(self, sequences: list[list[tuple[int, ...]]]) -> list[list[str]]:
        """The likeliest labels of each sequence."""
        out: list[list[str]] = [[] for _ in sequences]
        alike = defaultdict(list)
        for i, s in enumerate(sequences):
            if s:
                alike[len(s)].append(i)
        for length, members in alike.items():
            scores = self.weights[np.array([sequences[i] for i in members])].sum(2)
            best, back = scores[:, 0], []
            for t in range(1, length):
                paths = best[:, :, None] + self.moves
                back.append(paths.argmax(1))
                best = paths.max(1) + scores[:, t]
            last = best.argmax(1)
            tags = [last]
            for step in reversed(back):
                last = step[np.arange(len(members)), last]
                tags.append(last)
            for i, row in zip(members, np.stack(tags[::-1], 1).tolist()):
                out[i] = [self.labels[k] for k in row]
        return out


def train(
    sequences: list[list[tuple[int, ...]]], tags: list[list[str]], steps: int = 80, penalty: float = 0.02
) -> Chain:
    """Fit the weights to tagged sequences by gradient steps on the penalised likelihood."""
    labels = ["O", *sorted({t for row in tags for t in row} - {"O"})]
    code = {t: i for i, t in enumerate(labels)}
    k = len(labels)
    chain = Chain(labels, np.zeros((BUCKETS, k)), np.zeros((k, k)))
    alike = defaultdict(list)
    for s, row in zip(sequences, tags):
        if s:
            alike[len(s)].append((s, [code[t] for t in row]))
    groups = [(np.array([s for s, _ in g]), np.array([t for _, t in g])) for g in alike.values()]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (chain.weights, chain.moves)]
    for step in range(1, steps + 1):
        slopes = [penalty * chain.weights, penalty * chain.moves]
        for words, gold in groups:
            n, length = gold.shape
            scores = chain.weights[words].sum(2)
            forward, backward = [scores[:, 0]], [np.zeros((n, k))]
            for t in range(1, length):
                forward.append(_total(forward[-1][:, :, None] + chain.moves, 1) + scores[:, t])
                ahead = scores[:, length - t] + backward[0]
                backward.insert(0, _total(chain.moves + ahead[:, None, :], 2))
            total = _total(forward[-1], 1)
            for t in range(length):
                excess = np.exp(forward[t] + backward[t] - total[:, None])
                excess[np.arange(n), gold[:, t]] -= 1
                np.add.at(slopes[0], words[:, t], excess[:, None, :])
                if t:
                    pair = forward[t - 1][:, :, None] + chain.moves + (scores[:, t] + backward[t])[:, None, :]
                    slopes[1] += np.exp(pair - total[:, None, None]).sum(0)
                    np.subtract.at(slopes[1], (gold[:, t - 1], gold[:, t]), 1)
        for p, slope, (mean, square) in zip((chain.weights, chain.moves), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return chain
