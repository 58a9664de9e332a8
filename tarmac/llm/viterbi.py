"""Best label paths through many token sequences at once."""

from __future__ import annotations

import numpy as np


def best_paths(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The label of each token on the best path of its sequence.

    ``scores`` has a row per token and a column per label; the sequences
    follow each other and have ``lengths`` tokens.  ``moves[a, b]`` is the
    score of label ``b`` after label ``a``; all are finite.

    A token whose best label leads by more than two moves can cost has that
    label on every best path.  The sequences are cut at these tokens, and the
    short parts between them advance side by side, one token a step.
    """
    tokens, labels = scores.shape
    if tokens == 0:
        return np.zeros(0, np.int64)
    chosen = scores.argmax(1)
    if labels == 1:
        return chosen
    others = scores.copy()
    others[np.arange(tokens), chosen] = -np.inf
    sure = scores[np.arange(tokens), chosen] - others.max(1) > 2 * (moves.max() - moves.min())
    ends = np.cumsum(lengths)
    first, last = np.zeros(tokens, bool), np.zeros(tokens, bool)
    first[(ends - lengths)[lengths > 0]] = True
    last[ends[lengths > 0] - 1] = True
    # A part runs from a sure token or a sequence's start to the next sure token or the sequence's end.
    begin = np.flatnonzero((first | sure) & ~last)
    stop = np.flatnonzero((last | sure) & ~first)
    size = stop - begin + 1
    keep = (size > 2) | ~sure[begin] | ~sure[stop]
    begin, size = begin[keep], size[keep]
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    if not len(begin):
        return chosen
    fixed = np.where(sure[:, None] & (np.arange(labels) != chosen[:, None]), -np.inf, 0.0)
    best = (scores[begin] + fixed[begin]).astype(np.float64)
    came, active = [], []
    for step in range(1, size[0]):
        count = int(np.searchsorted(-size, -step, side="left"))
        options = best[:count, :, None] + moves
        came.append(options.argmax(1).astype(np.int16))
        active.append(count)
        at = begin[:count] + step
        best[:count] = options.max(1) + scores[at] + fixed[at]
    label = best.argmax(1)
    for step in range(size[0] - 1, 0, -1):
        count = active[step - 1]
        chosen[begin[:count] + step] = label[:count]
        label[:count] = came[step - 1][np.arange(count), label[:count]]
    chosen[begin] = label
    return chosen
