"""A linear-chain conditional random field with few tags, fitted on bounded samples.

A tag's score at a token is the sum of the weights of the token's features;
``moves`` holds the weight of each pair of neighbouring tags.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def chances(scores: np.ndarray, moves: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of each tag at each token, expected pairs of tags, and log normaliser of each chain.

    ``scores`` is (chains, tokens, tags); ``there`` marks tokens that exist, from the first on.
    """
    n, length, tags = scores.shape
    most = scores.max(2, keepdims=True)
    force, step = np.exp(scores - most), np.exp(moves)
    ahead, behind, sizes = np.ones_like(scores), np.ones_like(scores), np.ones((n, length))
    for t in range(length):
        own = force[:, t] * (ahead[:, t - 1] @ step if t else 1)
        sizes[:, t] = np.where(there[:, t], own.sum(1), 1)
        ahead[:, t] = np.where(there[:, t, None], own / sizes[:, t, None], ahead[:, t - 1])
    pairs = np.zeros((tags, tags))
    for t in range(length - 1, 0, -1):
        onward = force[:, t] * behind[:, t] / sizes[:, t, None] * there[:, t, None]
        pairs += ahead[:, t - 1].T @ onward * step
        behind[:, t - 1] = np.where(there[:, t, None], onward @ step.T, 1)
    return ahead * behind * there[..., None], pairs, (np.log(sizes) + most[..., 0] * there).sum(1)


def fit(chains: list[list[list[str]]], tags: list[list[int]], n_tags: int = 3, passes: int = 80,
        least: int = 3, decay: float = 1e-3, rate: float = 0.15) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Weights of each feature and of each pair of tags, from chains of tokens given as lists of features.

    Features in fewer than ``least`` tokens are left out.  The feature named
    by the empty string is one that every token has.  Each pass uses all
    chains; ``decay`` pulls the weights towards zero.
    """
    if not chains:
        return {}, np.zeros((n_tags, n_tags))
    seen = Counter(f for chain in chains for token in chain for f in token)
    number = {f: i for i, f in enumerate(f for f, n in seen.items() if n >= least)}
    blank = len(number)  # stands in each token, in case nothing else does
    flat = [[blank, *(number[f] for f in token if f in number)] for chain in chains for token in chain]
    feature, sizes = np.concatenate([np.array(f, int) for f in flat]), np.array([len(f) for f in flat])
    token, first = np.repeat(np.arange(len(flat)), sizes), sizes.cumsum() - sizes
    there = np.arange(max(map(len, chains))) < np.array([len(c) for c in chains])[:, None]
    truth = np.eye(n_tags)[np.concatenate([np.array(t, int) for t in tags])]
    seen_pairs = np.zeros((n_tags, n_tags))
    for own in tags:
        np.add.at(seen_pairs, (own[:-1], own[1:]), 1)
    weights = [np.zeros((blank + 1, n_tags)), np.zeros((n_tags, n_tags))]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, passes + 1):
        scores = np.zeros((*there.shape, n_tags))
        scores[there] = np.add.reduceat(weights[0][feature], first)
        chance, pairs, _ = chances(scores, weights[1], there)
        off = chance[there] - truth
        slopes = [np.stack([np.bincount(feature, o[token], blank + 1) for o in off.T], 1), pairs - seen_pairs]
        for i, slope in enumerate(slopes):
            slope = slope / len(chains) + decay * weights[i]
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope ** 2
            weights[i] -= rate * means[i] / (1 - 0.9 ** step) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
    return {name: weights[0][i] for name, i in [*number.items(), ("", blank)]}, weights[1]


def best_tags(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The tags of the best path through one chain (tokens, tags), by the Viterbi algorithm.

    Tag 0 is so much better than the others at most tokens that no pair of
    moves can outweigh it.  Every best path has it there, so the chain falls
    into short runs between such tokens, and only these are searched.
    """
    found = np.zeros(len(scores), int)
    reach = 2 * (moves.max() - moves.min())
    open_ = np.flatnonzero(scores[:, 0] - scores[:, 1:].max(1) <= reach)
    if not len(open_):
        return found
    breaks = np.flatnonzero(np.diff(open_) > 1) + 1
    rows, steps = scores.tolist(), moves.tolist()
    tags = range(scores.shape[1])
    for run in np.split(open_, breaks):
        first, last = int(run[0]), int(run[-1]) + 1
        best = [s + (steps[0][k] if first else 0) for k, s in enumerate(rows[first])]
        came = []
        for t in range(first + 1, last):
            before = [max(tags, key=lambda j: best[j] + steps[j][k]) for k in tags]
            best = [best[j] + steps[j][k] + rows[t][k] for k, j in enumerate(before)]
            came.append(before)
        if last < len(scores):
            best = [b + steps[k][0] for k, b in enumerate(best)]
        tag = max(tags, key=best.__getitem__)
        for t in range(last - 1, first - 1, -1):
            found[t] = tag
            if t > first:
                tag = came[t - first - 1][tag]
    return found
