"""Exchange clustering (Kneser and Ney, 1993): move each word to the class that maximises the corpus likelihood.

Up to a constant, a class bigram model's log likelihood is ``sum f(N(c, d)) - 2 sum f(N(c))`` with ``f(x) = x log x``.
"""

from __future__ import annotations

import numpy as np

MAX_SWEEPS = 10


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    one_hot = np.eye(num_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def cluster_words(
    bigrams: np.ndarray,
    initial_classes: np.ndarray,
    num_movable: int,
    num_classes: int,
    sweeps: int = MAX_SWEEPS,
) -> np.ndarray:
    """Greedily reassign words among the first ``num_movable`` classes until convergence or for ``sweeps`` passes."""
    classes = initial_classes.copy()
    pair_counts = class_bigrams(bigrams, classes, num_classes)
    for _ in range(sweeps):
        previous_classes = classes.copy()
        for word in np.flatnonzero(initial_classes < num_movable):
            old_class = classes[word]
            self_count = bigrams[word, word]
            word_count = bigrams[word].sum()
            following = np.bincount(classes, bigrams[word], num_classes)
            preceding = np.bincount(classes, bigrams[:, word], num_classes)
            following[old_class] -= self_count
            preceding[old_class] -= self_count
            pair_counts[old_class] -= following
            pair_counts[:, old_class] -= preceding
            pair_counts[old_class, old_class] -= self_count

            baseline = _xlogx(pair_counts)
            diagonal = pair_counts.diagonal()
            totals = pair_counts.sum(axis=1) + preceding
            gains = (_xlogx(pair_counts + following) - baseline).sum(axis=1) + (
                _xlogx(pair_counts + preceding[:, None]) - baseline
            ).sum(axis=0)
            # Correct the diagonal entries, which receive the row and column updates at once.
            gains += _xlogx(diagonal + following + preceding + self_count) + _xlogx(
                diagonal
            )
            gains -= (
                _xlogx(diagonal + following)
                + _xlogx(diagonal + preceding)
                + 2 * (_xlogx(totals + word_count) - _xlogx(totals))
            )
            best_class = gains[:num_movable].argmax()
            new_class = classes[word] = (
                best_class if gains[best_class] > gains[old_class] + 1e-6 else old_class
            )

            pair_counts[new_class] += following
            pair_counts[:, new_class] += preceding
            pair_counts[new_class, new_class] += self_count
        if np.array_equal(classes, previous_classes):
            break
    return classes


def move_gains(pair_counts: np.ndarray) -> np.ndarray:
    """Return each move's gain per following (top rows) or preceding (bottom rows) neighbour of each class.

    This is a first-order approximation of the objective, valid for words that are rare relative to the class counts.
    Such words can therefore all be reassigned in parallel.
    """
    smoothed = pair_counts + 0.5
    return np.log(
        np.vstack(
            [
                (smoothed / smoothed.sum(axis=1, keepdims=True)).T,
                smoothed / smoothed.sum(axis=0),
            ]
        )
    )
