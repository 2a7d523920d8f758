"""A small gated recurrent language model over word ids, in numpy.

The next word's probability is that of its class times that within the class, so a word costs
the square root of the vocabulary.  Training propagates errors back through windows of fixed
length; the state is carried from each window into the next, in training and in scoring.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

WINDOW = 32
HIDDEN = 24


@dataclass
class Model:
    """``inputs[word]`` holds a word's part of the three gates (update, reset, new state);
    ``words[class]`` and ``word_bias[class]`` score the words of a class."""

    inputs: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.hidden, self.classes, self.class_bias, self.words, self.word_bias]


def new_model(vocabulary: int, rng: np.random.Generator) -> Model:
    """An untrained model; word ``i`` is number ``i % size`` of class ``i // size``."""
    size = max(1, round(np.sqrt(vocabulary)))
    n_classes = -(-vocabulary // size)
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    model = Model(
        small(vocabulary, 3 * HIDDEN), small(HIDDEN, 3 * HIDDEN), small(HIDDEN, n_classes),
        np.zeros(n_classes, np.float32), small(n_classes, size, HIDDEN), np.zeros((n_classes, size), np.float32),
    )
    model.word_bias.reshape(-1)[vocabulary:] = -1e9  # places of the last class without a word
    return model


def step(hidden: np.ndarray, gates: np.ndarray, state: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Write the state after a word to ``following``.

    ``gates`` holds the word's part of them and is overwritten by their values; ``hidden`` is
    the transposed one of the model.  Returns the old state's part of the new one.
    """
    own = hidden @ state
    both, fresh, old = gates[: 2 * HIDDEN], gates[2 * HIDDEN :], own[2 * HIDDEN :]
    both += own[: 2 * HIDDEN]
    both *= 0.5  # the sigmoid, by the faster tanh
    np.tanh(both, out=both)
    both *= 0.5
    both += 0.5
    fresh += both[HIDDEN:] * old
    np.tanh(fresh, out=fresh)
    np.subtract(state, fresh, out=following)
    following *= both[:HIDDEN]
    following += fresh
    return old


def _softmax(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of each column's chosen row, and the probabilities of all rows,
    which overwrite ``scores``."""
    scores -= scores.max(axis=0)
    out = scores[chosen, np.arange(len(chosen))]
    np.exp(scores, out=scores)
    total = scores.sum(axis=0)
    scores /= total
    return out - np.log(total), scores


def log_chances(model: Model, states: np.ndarray, following: np.ndarray, gradients: list[np.ndarray] | None = None):
    """Natural log probability of each following word, given the states before it, one a row.

    With ``gradients`` (like the model's parameters), adds those of the mean loss to them and
    also returns the gradient of the states.
    """
    size, n = model.words.shape[1], len(following)
    group, member = following // size, following % size
    by_class = model.classes.T @ states.T
    by_class += model.class_bias[:, None]
    out, wrong = _softmax(by_class, group)
    if gradients is not None:
        wrong[group, np.arange(n)] -= 1
        wrong /= n
        gradients[2] += (wrong @ states).T
        gradients[3] += wrong.sum(axis=1)
        back = wrong.T @ model.classes.T
    # Words sorted by class: products are made class by class, all else for all words at once.
    # A last class of a single word leaves nothing to tell apart.
    order, n_classes = np.argsort(group, kind="stable"), len(model.class_bias) - (len(model.inputs) % size == 1)
    ends = np.searchsorted(group[order], np.arange(n_classes + 1))
    full = [(c, slice(ends[c], ends[c + 1])) for c in np.flatnonzero(np.diff(ends)).tolist()]
    order = order[: ends[-1]]
    own, member, inside = states.take(order, axis=0), member[order], np.empty((size, len(order)), np.float32)
    for c, some in full:
        np.add(model.words[c] @ own[some].T, model.word_bias[c][:, None], out=inside[:, some])
    chances, wrong = _softmax(inside, member)
    out[order] += chances
    if gradients is None:
        return out
    wrong[member, np.arange(len(order))] -= 1
    wrong /= n
    behind = np.empty_like(own)
    for c, some in full:
        gradients[4][c] = wrong[:, some] @ own[some]
        gradients[5][c] = wrong[:, some].sum(axis=1)
        behind[some] = wrong[:, some].T @ model.words[c]
    back[order] += behind
    return out, back


def _reuse_memory() -> None:
    """Free one large block: from then on, malloc keeps smaller ones for reuse.  Returning each
    window's arrays to the system and getting them back takes a quarter of the time."""
    np.empty(24 << 20, np.uint8)


def train(model: Model, streams: Iterable[np.ndarray], start: int, lanes: int = 128, rate: float = 8e-3) -> int:
    """Improve ``model`` by truncated backpropagation with Adam steps; returns the words read.

    Each stream holds the word ids of whole texts, and every one of them is predicted once;
    ``start`` is the id read before the first.  A stream is read in parallel lanes.
    """
    _reuse_memory()
    first, second = [np.zeros_like(p) for p in model.parameters()], [np.zeros_like(p) for p in model.parameters()]
    n = total = 0
    for stream in streams:
        if not len(stream):
            continue
        total += len(stream)
        length = -(-len(stream) // lanes)
        width = -(-len(stream) // length)
        fill = np.zeros(width * length - len(stream), stream.dtype)
        lane = lambda x: np.concatenate([x, fill]).reshape(width, length).T
        read, following = lane(np.concatenate([np.array([start], stream.dtype), stream[:-1]])), lane(stream)
        state = np.zeros((HIDDEN, width), np.float32)
        # The last lane may be shorter and then drops out.
        for begin, end, open_lanes in ((0, length - len(fill), width), (length - len(fill), length, width - 1)):
            state = state[:, :open_lanes]
            for at in range(begin, end, WINDOW):
                until = min(at + WINDOW, end)
                state, gradients = _window(model, state, read[at:until, :open_lanes], following[at:until, :open_lanes])
                n += 1
                for some in zip(model.parameters(), gradients, first, second):
                    _improve(*(x.reshape(-1) for x in some), n, rate)
    return total


def _improve(values: np.ndarray, gradients: np.ndarray, first: np.ndarray, second: np.ndarray, n: int, rate: float) -> None:
    """The ``n``-th Adam step.  ``first`` and ``second`` are the running means of the gradients
    and of their squares, without their constant factors.  Works in parts that fit the cache."""
    spread = (0.001 / (1 - 0.999**n)) ** 0.5
    for at in range(0, len(values), 8192):
        p, g, m, v = (x[at : at + 8192] for x in (values, gradients, first, second))
        np.clip(g, -1, 1, out=g)
        m *= 0.9
        m += g
        g *= g
        v *= 0.999
        v += g
        np.sqrt(v, out=g)
        g += 1e-8 / spread
        np.divide(m, g, out=g)
        g *= rate * 0.1 / (1 - 0.9**n) / spread
        p -= g


def _window(model: Model, state: np.ndarray, read: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The state after a window of words, and the gradients of its mean loss."""
    steps, width = read.shape
    by_word = lambda x: x.transpose(0, 2, 1).reshape(steps * width, -1)
    gates = np.ascontiguousarray(model.inputs.take(read, axis=0).transpose(0, 2, 1))
    hidden = np.ascontiguousarray(model.hidden.T)
    states, old = np.empty((steps + 1, HIDDEN, width), np.float32), np.empty((steps, HIDDEN, width), np.float32)
    states[0] = state
    for t in range(steps):
        old[t] = step(hidden, gates[t], states[t], states[t + 1])
    gradients = [np.zeros_like(p) for p in model.parameters()]
    _, back = log_chances(model, by_word(states[1:]), following.ravel(), gradients)
    back = np.ascontiguousarray(back.reshape(steps, width, HIDDEN).transpose(0, 2, 1))
    # How the gates' inputs change with the state: by word first, then by the state before.
    update, reset, fresh = gates.reshape(steps, 3, HIDDEN, width).transpose(1, 0, 2, 3)
    given = np.empty((steps, 3, HIDDEN, width), np.float32)
    given[:, 2] = (1 - update) * (1 - fresh * fresh)
    given[:, 1] = given[:, 2] * old * reset * (1 - reset)
    given[:, 0] = (states[:-1] - fresh) * update * (1 - update)
    own = given.copy()
    own[:, 2] *= reset
    flat, ahead = own.reshape(steps, 3 * HIDDEN, width), np.zeros_like(states[0])
    for t in range(steps - 1, -1, -1):
        d = back[t]
        d += ahead
        own[t] *= d
        ahead = model.hidden @ flat[t]
        ahead += d * update[t]
    given *= back[:, None]
    order = np.argsort(read, axis=None, kind="stable")
    words, begins = np.unique(read.ravel()[order], return_index=True)
    gradients[0][words] = np.add.reduceat(by_word(given.reshape(flat.shape)).take(order, axis=0), begins)
    gradients[1] += (states[:-1] @ flat.transpose(0, 2, 1)).sum(axis=0)
    return states[-1], gradients


def score(model: Model, words: np.ndarray, offsets: np.ndarray, start: int) -> np.ndarray:
    """Natural log probability of each whole text; ``words`` holds the ids of all texts,
    ``offsets`` their bounds, and ``start`` is the id read before the first word.

    Texts advance side by side, longest first, so those that have ended drop off the end.
    """
    _reuse_memory()
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    begins, lengths = offsets[:-1][order], sizes[order]
    total, hidden = np.zeros(len(order)), np.ascontiguousarray(model.hidden.T)
    for some in range(0, len(order), 1024):
        at, length = begins[some : some + 1024], lengths[some : some + 1024]
        state, last = np.zeros((HIDDEN, len(at)), np.float32), np.full(len(at), start)
        for t0 in range(0, int(length[0]) if len(length) else 0, WINDOW):
            states, following, texts = [], [], []
            for t in range(t0, min(t0 + WINDOW, int(length[0]))):
                n = int(np.searchsorted(-length, -t, side="left"))  # texts longer than t
                before, state = state[:, :n], np.empty((HIDDEN, n), np.float32)
                step(hidden, np.ascontiguousarray(model.inputs.take(last[:n], axis=0).T), before, state)
                last = words[at[:n] + t]
                states.append(state.T), following.append(last), texts.append(np.arange(n))
            chances = log_chances(model, np.concatenate(states), np.concatenate(following))
            total[some : some + len(at)] += np.bincount(np.concatenate(texts), chances, len(at))
    out = np.zeros(len(order))
    out[order] = total
    return out
