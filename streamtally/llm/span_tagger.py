"""A tagger of character spans: a bidirectional LSTM with CRF transitions, in numpy.

Each character is tagged as outside of all spans, or as the first or a later
character of a span of some kind. The network scores the tags of each character
from the text on both sides, and the transitions score which tag follows which.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WINDOW = 96
# Texts are scored in longer windows than those of training, of which MARGIN characters at each end only warm up.
SCORED = 528
MARGIN = 24
HIDDEN = 12
SIGNS = " abcdefghijklmnopqrstuvwxyz@.-+()/:_\"'=#,%"
SYMBOLS = len(SIGNS) + 5  # after the signs: padding, digits, capitals, other letters, everything else
_PAD = len(SIGNS)

_TABLE = np.full(0x250, _PAD + 4, np.int64)
for _code in range(0x250):
    _sign = chr(_code)
    _TABLE[_code] = (SIGNS.index(_sign) if _sign in SIGNS else _PAD + 1 if _sign in "0123456789"
                     else _PAD + 2 if "A" <= _sign <= "Z" else _PAD + 3 if _sign.isalpha() else _PAD + 4)


def symbols(text: str) -> np.ndarray:
    """The symbol number of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _TABLE[np.minimum(codes, len(_TABLE) - 1)]


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


class SpanTagger:
    """Weights of the network for spans of the given kinds, with training and decoding."""

    def __init__(self, kinds: Sequence[str], seed: int = 3):
        random = np.random.default_rng(seed)
        self.kinds, tags = list(kinds), 1 + 2 * len(kinds)
        draw = lambda *shape: random.normal(0, 0.2, shape).astype(np.float32)
        self.inputs = draw(2, SYMBOLS, 4 * HIDDEN)
        self.inputs[:, :, HIDDEN:2 * HIDDEN] += 1  # remember at first
        self.recurrent = draw(2, HIDDEN, 4 * HIDDEN)
        self.output, self.bias = draw(2 * HIDDEN, tags), np.zeros(tags, np.float32)
        self.transitions = np.zeros((tags, tags), np.float32)
        # Tag 2k + 1 begins a span of kind k, and 2k + 2 goes on with it.
        self.allowed = np.ones((tags, tags), bool)
        self.allowed[:, 2::2] = False
        for k in range(len(kinds)):
            self.allowed[[2 * k + 1, 2 * k + 2], 2 * k + 2] = True
        self.begins = np.arange(tags) % 2 == 1
        self.begins[0] = True

    def moves(self) -> np.ndarray:
        return np.where(self.allowed, self.transitions, np.float32(-1e4))

    def run(self, rows: np.ndarray, keep: bool = False):
        """Tag scores for rows of symbols; with ``keep`` also the states that training needs."""
        both = np.stack([rows, rows[:, ::-1]])
        n, length = rows.shape
        state, cell = np.zeros((2, n, HIDDEN), np.float32), np.zeros((2, n, HIDDEN), np.float32)
        states = np.empty((length, 2, n, HIDDEN), np.float32)
        # The sigmoid of the gates is a tanh at half the scale, so one call serves both.
        scale = np.repeat(np.float32([0.5, 1]), [3 * HIDDEN, HIDDEN])
        # Each gate has a block of its own, so that every step below runs over whole blocks of memory.
        inputs = np.ascontiguousarray((self.inputs * scale).reshape(-1, 4, HIDDEN).transpose(1, 0, 2))
        recurrent = np.ascontiguousarray((self.recurrent * scale).reshape(2, HIDDEN, 4, HIDDEN).transpose(2, 0, 1, 3))
        places = np.ascontiguousarray((both + np.array([0, SYMBOLS])[:, None, None]).transpose(2, 0, 1))
        kept = []
        for t in range(length):
            z = inputs.take(places[t], 1)
            z += state @ recurrent
            np.tanh(z, out=z)
            gates, fresh = z[:3], z[3]
            gates += 1
            gates *= 0.5
            enter, forget, leave = gates
            before = (state, cell)
            cell = forget * cell
            cell += enter * fresh
            bent = np.tanh(cell)
            state = np.multiply(leave, bent, out=states[t])
            if keep:
                kept.append((gates, fresh, bent, *before))
        joined = np.concatenate([states[:, 0], states[::-1, 1]], 2)
        if keep:
            joined = joined.transpose(1, 0, 2)
            return joined @ self.output + self.bias, joined, both, kept
        scores = joined.reshape(-1, 2 * HIDDEN) @ self.output
        scores += self.bias
        return scores.reshape(length, n, -1).transpose(1, 0, 2)

    def gradients(self, rows: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The mean negative log likelihood of the tags, and its slope in every weight."""
        scores, joined, both, kept = self.run(rows, keep=True)
        n, length, _ = scores.shape
        moves, start = self.moves(), np.where(self.begins, 0, -1e4)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + start
        for t in range(1, length):
            ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
                       - total[:, None, None, None]).sum((0, 1))
        at = np.arange(n)[:, None], np.arange(length)[None, :], tags
        loss = float((total - scores[at].sum(1) - moves[tags[:, :-1], tags[:, 1:]].sum(1)).mean())
        chance[at] -= 1
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        chance = (chance / n).astype(np.float32)
        slopes = [np.zeros_like(self.inputs), np.zeros_like(self.recurrent),
                  np.tensordot(joined, chance, ((0, 1), (0, 1))), chance.sum((0, 1)),
                  np.where(self.allowed, pairs / n, 0).astype(np.float32)]
        inward = (chance @ self.output.T).transpose(1, 0, 2)
        inward = np.stack([inward[:, :, :HIDDEN], inward[::-1, :, HIDDEN:]], 1)
        to_state, to_cell = np.zeros_like(inward[0]), np.zeros_like(inward[0])
        back = self.recurrent.transpose(0, 2, 1)
        # Every weight's place in the flat table of inputs: adding to single numbers is much faster than to rows.
        flat = slopes[0].reshape(-1)
        places = (both + np.array([0, SYMBOLS])[:, None, None])[..., None] * (4 * HIDDEN) + np.arange(4 * HIDDEN)
        for t in range(length - 1, -1, -1):
            gates, fresh, bent, state, cell = kept[t]
            enter, forget, leave = gates
            to_state = to_state + inward[t]
            to_cell = to_cell + to_state * leave * (1 - bent * bent)
            to_gates = np.stack([to_cell * fresh, to_cell * cell, to_state * bent]) * gates * (1 - gates)
            z = np.concatenate([*to_gates, to_cell * enter * (1 - fresh * fresh)], 2)
            np.add.at(flat, places[:, :, t].reshape(-1), z.reshape(-1))
            slopes[1] += state.transpose(0, 2, 1) @ z
            to_state, to_cell = z @ back, to_cell * forget
        return loss, slopes

    def fit(self, rows: np.ndarray, tags: np.ndarray, steps: int = 260, batch: int = 48, rate: float = 0.02,
            seed: int = 4) -> float:
        """Train on rows of symbols with their tags; returns the mean loss of the last steps."""
        random = np.random.default_rng(seed)
        weights = [self.inputs, self.recurrent, self.output, self.bias, self.transitions]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        losses = []
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(rows), batch)
            loss, slopes = self.gradients(rows[chosen], tags[chosen])
            losses.append(loss)
            size = np.sqrt(sum(float((s * s).sum()) for s in slopes))
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for weight, mean, square, slope in zip(weights, means, squares, slopes):
                slope = slope * min(1.0, 5 / (size + 1e-9))
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        return float(np.mean(losses[-20:]))

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The tags of greatest total score along one stretch of text."""
        moves = self.moves()
        came = np.empty(scores.shape, np.int64)
        best = scores[0] + np.where(self.begins, 0, -1e4)
        for t in range(1, len(scores)):
            ways = best[:, None] + moves
            came[t] = ways.argmax(0)
            best = ways.max(0) + scores[t]
        tags = np.empty(len(scores), np.int64)
        tags[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t, tags[t]]
        return tags

    def scores(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The tag scores of every character of each text, from overlapping windows.

        A character takes its scores from the window that has it furthest from both ends.
        """
        step = SCORED - 2 * MARGIN
        counts = [-(-len(text) // step) for text in texts]
        rows = np.full((sum(counts), SCORED), _PAD, np.uint8)
        first = 0
        for text, count in zip(texts, counts):
            padded = np.pad(symbols(text).astype(np.uint8), (MARGIN, SCORED), constant_values=_PAD)
            rows[first:first + count] = np.lib.stride_tricks.sliding_window_view(padded, SCORED)[:count * step:step]
            first += count
        found = np.empty((len(rows), step, len(self.bias)), np.float32)
        for at in range(0, len(rows), 512):
            found[at:at + 512] = self.run(rows[at:at + 512])[:, MARGIN:MARGIN + step]
        parts = np.split(found, np.cumsum(counts)[:-1]) if texts else []
        return [part.reshape(-1, len(self.bias))[:len(text)] for part, text in zip(parts, texts)]

    def open_stretches(self, scores: np.ndarray) -> np.ndarray:
        """Starts and ends of the stretches outside of which the best tags are surely "outside".

        A character can be in a span only if some span over it gains on "outside". For each
        kind, running sums give the best such gain at every character.
        """
        moves, outside = self.moves(), scores[:, 0]
        stay = moves[0, 0]
        inside = np.zeros(len(scores), np.int8)
        for first in range(1, len(moves), 2):
            later = first + 1
            total = np.cumsum(scores[:, later] - outside + (moves[later, later] - stay), dtype=float)
            opened = scores[:, first] - outside - total + (moves[:, first].max() - stay)
            extra = max(0, moves[first, later] - moves[later, later]) + max(0, *(moves[[first, later], 0] - stay))
            gain = np.maximum.accumulate(opened) + np.maximum.accumulate(total[::-1])[::-1] + extra
            inside |= gain > -1e-3
        if not inside.any():
            return np.empty((0, 2), np.int64)
        return np.flatnonzero(np.diff(inside, prepend=0, append=0)).reshape(-1, 2)

    def spans(self, texts: Sequence[str]) -> list[list[tuple[str, int, int]]]:
        """Kind, start and end of the spans in each text.

        Every character is scored, and the tags are the best ones for the whole text,
        so no window's border cuts a span. Takes about 50 bytes of memory a character.
        """
        found: list[list[tuple[str, int, int]]] = []
        for scores in self.scores(texts):
            spans = []
            for low, high in self.open_stretches(scores) if len(scores) else ():
                # One more character on each side ties the stretch to the text around it.
                start = max(0, low - 1)
                tags = self.best_tags(scores[start:high + 1])
                for begin in np.flatnonzero(tags % 2 == 1):
                    end = begin + 1
                    while end < len(tags) and tags[end] == tags[begin] + 1:
                        end += 1
                    spans.append((self.kinds[tags[begin] // 2], int(start + begin), int(start + end)))
            found.append(spans)
        return found


def training_rows(examples: Sequence[tuple[str, Sequence[tuple[str, int, int]]]],
                  kinds: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of symbols and tags from texts with labelled spans, cut at ``WINDOW`` characters."""
    rows = np.full((len(examples), WINDOW), _PAD)
    tags = np.zeros((len(examples), WINDOW), np.int64)
    for i, (text, spans) in enumerate(examples):
        rows[i, :min(len(text), WINDOW)] = symbols(text[:WINDOW])
        for kind, start, end in spans:
            if start < WINDOW:
                tags[i, start:end] = 2 * kinds.index(kind) + 2
                tags[i, start] -= 1
    return rows, tags
