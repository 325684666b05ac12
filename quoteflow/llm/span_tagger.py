"""A character-level sequence tagger: bidirectional LSTM, then a conditional random field.

Two recurrent layers read a window of characters from both ends.  Their states
score every tag at every character, and the random field's transitions choose
the best sequence of tags, so that a span always starts with a start tag.
Trained and applied with numpy.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np

#: Characters read at once.  Windows start every half window, so each character is well inside one of them.
WINDOW = 96
HIDDEN = 24
IMPOSSIBLE = -30.0

# Letters without case, one code for all digits, one for white space, one for each sign, one for everything else.
_SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CODES = np.full(129, 3, np.uint8)
CODES[list(b" \t\n\r\x0b\x0c")] = 1
CODES[ord("0") : ord("9") + 1] = 2
for _i, _c in enumerate(_SIGNS + "abcdefghijklmnopqrstuvwxyz"):
    CODES[ord(_c)] = CODES[ord(_c.upper())] = 4 + _i
PADDING, CODE_COUNT = 0, 4 + len(_SIGNS) + 26


def character_codes(text: str) -> np.ndarray:
    """One small code for each character of a text."""
    return CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class SpanTagger:
    """Tags characters as outside (0), or as start or inside of a span of some kind (1 + 2 * kind, 2 + 2 * kind)."""

    def __init__(self, kinds: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        tags = 1 + 2 * kinds

        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.weights = {
            "characters": normal(0.3, 2, CODE_COUNT, 4 * HIDDEN),
            "recurrent": normal(HIDDEN**-0.5, 2, HIDDEN, 4 * HIDDEN),
            "out": normal(0.2, 2 * HIDDEN, tags),
            "out_bias": np.zeros(tags, np.float32),
            "moves": normal(0.1, tags, tags),
        }
        self.weights["characters"][:, :, HIDDEN : 2 * HIDDEN] += 1  # remember at first
        # The inside of a kind follows its start or inside only.
        inside = np.arange(2, tags, 2)
        self.possible = np.ones((tags, tags), bool)
        self.possible[:, inside] = False
        self.possible[inside, inside] = self.possible[inside - 1, inside] = True

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, **self.weights)
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> SpanTagger:
        weights = dict(np.load(io.BytesIO(data)))
        tagger = cls(weights["moves"].shape[0] // 2)
        tagger.weights = weights
        return tagger

    def moves(self) -> np.ndarray:
        return np.where(self.possible, self.weights["moves"], np.float32(IMPOSSIBLE))

    def _read(self, windows: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States of both directions for each character: (windows, characters, 2 * HIDDEN)."""
        count, length = windows.shape
        both = np.stack([windows, windows[:, ::-1]]).transpose(2, 0, 1)
        state = memory = np.zeros((2, count, HIDDEN), np.float32)
        states = np.empty((length, 2, count, HIDDEN), np.float32)
        direction = np.arange(2)[:, None]
        for t in range(length):
            gates = self.weights["characters"][direction, both[t]] + state @ self.weights["recurrent"]
            opened = _sigmoid(gates[..., : 3 * HIDDEN])
            enter, keep, leave = opened[..., :HIDDEN], opened[..., HIDDEN : 2 * HIDDEN], opened[..., 2 * HIDDEN :]
            new = np.tanh(gates[..., 3 * HIDDEN :])
            before, memory = memory, keep * memory + enter * new
            shown = np.tanh(memory)
            if kept is not None:
                kept.append((state, before, enter, keep, leave, new, shown))
            state = states[t] = leave * shown
        return np.concatenate([states[:, 0], states[::-1, 1]], axis=2).transpose(1, 0, 2)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        return self._read(windows) @ self.weights["out"] + self.weights["out_bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tags of every window."""
        scores, moves = self.scores(windows), self.moves()
        count, length, tags = scores.shape
        came_from = np.empty((length, count, tags), np.int8)
        best = scores[:, 0] + np.where(self.possible[0], 0, np.float32(IMPOSSIBLE))
        for t in range(1, length):
            paths = best[:, :, None] + moves
            came_from[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[:, t]
        out = np.empty((count, length), np.int8)
        out[:, -1] = best.argmax(axis=1)
        rows = np.arange(count)
        for t in range(length - 1, 0, -1):
            out[:, t - 1] = came_from[t][rows, out[:, t]]
        return out

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tag sequences."""
        count, length = windows.shape
        kept: list = []
        states = self._read(windows, kept)
        scores = states @ self.weights["out"] + self.weights["out_bias"]
        moves = np.exp(self.moves())
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[:, 0] = local[:, 0] * np.where(self.possible[0], 1, 0)
        for t in range(length):
            if t:
                forward[:, t] = (forward[:, t - 1] @ moves) * local[:, t]
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        expected = np.zeros_like(moves)
        for t in range(length - 1, 0, -1):
            ahead = local[:, t] * backward[:, t]
            total = ((forward[:, t - 1] @ moves) * ahead).sum(axis=1, keepdims=True)
            expected += (forward[:, t - 1] / total).T @ ahead * moves
            backward[:, t - 1] = ahead @ moves.T
            backward[:, t - 1] /= backward[:, t - 1].sum(axis=1, keepdims=True)
        error = forward * backward
        error /= error.sum(axis=2, keepdims=True)
        error[np.arange(count)[:, None], np.arange(length), tags] -= 1
        error /= count
        np.subtract.at(expected, (tags[:, :-1], tags[:, 1:]), 1)
        grads = {
            "out": np.tensordot(states, error, ((0, 1), (0, 1))),
            "out_bias": error.sum(axis=(0, 1)),
            "moves": np.where(self.possible, expected / count, 0),
        }

        back = (error @ self.weights["out"].T).transpose(1, 0, 2)
        back = np.stack([back[:, :, :HIDDEN], back[::-1, :, HIDDEN:]], axis=1)
        recurrent = self.weights["recurrent"].transpose(0, 2, 1)
        through = np.empty((length, 2, count, 4 * HIDDEN), np.float32)
        grads["recurrent"] = np.zeros_like(self.weights["recurrent"])
        from_state = from_memory = np.zeros((2, count, HIDDEN), np.float32)
        for t in range(length - 1, -1, -1):
            state, before, enter, keep, leave, new, shown = kept[t]
            here = back[t] + from_state
            memory = from_memory + here * leave * (1 - shown * shown)
            through[t] = np.concatenate(
                [memory * new * enter * (1 - enter), memory * before * keep * (1 - keep), here * shown * leave * (1 - leave), memory * enter * (1 - new * new)],
                axis=2,
            )
            grads["recurrent"] += state.transpose(0, 2, 1) @ through[t]
            from_state, from_memory = through[t] @ recurrent, memory * keep
        ones = np.eye(CODE_COUNT, dtype=np.float32)
        read = (windows.T, windows.T[::-1])
        grads["characters"] = np.stack([ones[read[d].ravel()].T @ through[:, d].reshape(-1, 4 * HIDDEN) for d in (0, 1)])
        return grads

    def train(self, windows: np.ndarray, tags: np.ndarray, epochs: int = 9, batch: int = 64, rate: float = 0.02) -> None:
        """Adam over shuffled batches, with a rate that falls to zero."""
        rng = np.random.default_rng(3)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps = epochs * -(-len(windows) // batch)
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), batch):
                rows = order[i : i + batch]
                step += 1
                now = rate * (1 - (step - 1) / steps)
                for k, g in self.gradients(windows[rows], tags[rows]).items():
                    g = np.clip(g, -1, 1)
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    scale = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8
                    self.weights[k] -= (now * (first[k] / (1 - 0.9**step)) / scale).astype(np.float32)


def tagged_spans(tags: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Row, kind, start and end of every span in decoded tags."""
    rows, starts = np.nonzero(tags % 2 == 1)
    for row, start in zip(rows.tolist(), starts.tolist(), strict=True):
        inside = tags[row, start + 1 :] == tags[row, start] + 1
        size = len(inside) if inside.all() else int(inside.argmin())
        yield row, int(tags[row, start]) // 2, start, start + 1 + size
