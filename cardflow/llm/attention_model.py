"""A small causal self-attention model in numpy over the pieces of words.

Frequent words are units of their own. All others are cut into pieces of three
bytes, the last one with the space after the word, and their first piece is the
unit. The most frequent units are classes of their own; the others share
classes by frequency, within which their corpus counts tell them apart. The
model predicts the class of the next unit from a window of units before it. How
a word goes on after its first piece is not the model's concern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASSES = 192
SHARED_CLASSES = 24
WIDTH = 24
HIDDEN = 48
#: Units that a window scores, and units before these that it reads for context.
SCORED, CONTEXT = 48, 12
#: Windows worked out together.
BATCH = 8
PIECE_CODES = 1 << 24
#: Weights stay within this size, so that sums stay far from where ``exp`` overflows.
MAX_WEIGHT = 4.0
_SLOPE = 0.25
#: Units that the model tells apart where it reads them; the rarest count as one.
READ_UNITS = 1_024


def pieces(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """24-bit codes of the three-byte pieces of words in a row, and how many each word has."""
    padded = [word + b"   "[len(word) % 3 :] for word in words]
    data = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, 3).astype(np.int32)
    return data[:, 0] << 16 | data[:, 1] << 8 | data[:, 2], np.array([len(word) // 3 for word in padded], np.int64)


class Units:
    """Numbers the units of texts by frequency and gives each its class and its share of it.

    Units are frequent words, the first pieces of all other words, and the end
    of a text. Unit 0 stands for every first piece that was never seen.
    """

    def __init__(self, words: list[bytes], word_counts: np.ndarray, codes: np.ndarray, code_counts: np.ndarray, texts: int):
        counts = np.concatenate([word_counts, code_counts, [max(1, texts)]]).astype(np.float64)
        order = np.argsort(-counts, kind="stable")
        unit = np.empty(len(counts), np.int32)
        unit[order] = np.arange(1, len(counts) + 1)
        self.word = dict(zip(words, unit.tolist(), strict=False))
        self.first = dict(zip((int(code).to_bytes(3, "big") for code in codes), unit[len(words) : -1].tolist(), strict=False))
        self.end = int(unit[-1])
        rank = np.arange(len(counts))
        alone = CLASSES - SHARED_CLASSES
        bounds = np.geomspace(alone, max(len(counts), 2 * alone), SHARED_CLASSES)
        classes = np.where(rank < alone, rank, np.minimum(alone - 1 + np.searchsorted(bounds, rank, side="right"), CLASSES - 2))
        total = np.bincount(classes, weights=counts[order], minlength=CLASSES)
        self.classes = np.concatenate([[CLASSES - 1], classes])
        self.shares = np.concatenate([[-np.log10(PIECE_CODES)], np.log10(counts[order] / total[classes])])

    def encode(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Units of texts given as words, each text closed by its end, and the number up to each end."""
        word, first = self.word, self.first
        found = [word.get(w) or first.get((w + b"  ")[:3], 0) if w else self.end for text in texts for w in (*text, b"")]
        return np.array(found, np.int64), np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)


def windows(units: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets of all windows, and the text that each belongs to.

    Each unit is a target once; -1 stands where a text has ended. Inputs before
    a text's start, and those without a target, are a start mark.
    """
    starts = np.concatenate([[0], ends[:-1]])
    number = -(-(ends - starts) // SCORED)
    owner = np.repeat(np.arange(len(ends)), number)
    first = starts[owner] + SCORED * (np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number))
    at = first[:, None] + np.arange(-CONTEXT - 2, SCORED)
    inside = (at >= starts[owner][:, None]) & (at < ends[owner][:, None])
    found = np.where(inside, np.append(units, 0)[np.where(inside, at, -1)], -1)
    return np.where(found < 0, READ_UNITS, np.minimum(found, READ_UNITS - 1))[:, :-1], found[:, CONTEXT + 2 :], owner


class AttentionModel:
    """One block of causal self-attention and a feed-forward layer, without biases on attention."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        d, h = WIDTH, HIDDEN
        shapes = {"now": (READ_UNITS + 1, d), "last": (READ_UNITS + 1, d), "q": (d, d), "k": (d, d), "v": (d, d), "o": (d, d),
                  "in": (2 * d, h), "hidden": (h,), "up": (h, d), "out": (d, CLASSES), "bias": (CLASSES,)}
        self.weights = {name: (rng.normal(0, 0.4 if shape[0] > CLASSES else shape[0] ** -0.5, shape) if len(shape) > 1
                               else np.zeros(shape)).astype(np.float32) for name, shape in shapes.items()}
        gap = np.arange(CONTEXT + SCORED)[:, None] - np.arange(CONTEXT + SCORED)
        self.mask = np.where(gap >= 0, -_SLOPE * gap, -1e9).astype(np.float32)

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Logits of the scored positions, and what training needs of the way there."""
        w, s = self.weights, {}
        s["x"] = x = w["now"][inputs[:, 1:]] + w["last"][inputs[:, :-1]]
        s["y"] = y = x[:, CONTEXT:]
        s["q"], s["k"], s["v"] = y @ (w["q"] * np.float32(WIDTH**-0.5)), x @ w["k"], x @ w["v"]
        a = s["q"] @ s["k"].transpose(0, 2, 1)
        a += self.mask[CONTEXT:]
        np.exp(a, out=a)
        s["a"], s["whole"] = a, a @ np.ones((a.shape[2], 1), np.float32)
        s["m"] = a @ s["v"] / s["whole"]
        s["z"] = np.concatenate([y, s["m"] @ w["o"]], axis=2)
        s["h"] = np.maximum(s["z"] @ w["in"] + w["hidden"], 0)
        s["t"] = y + s["h"] @ w["up"]
        return s["t"] @ w["out"] + w["bias"], s

    def log10(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log probability of each target's class; 0 where there is none."""
        found, ones = np.zeros(targets.shape, np.float32), np.ones((CLASSES, 1), np.float32)
        for k in range(0, len(inputs), BATCH):
            logits, _ = self.forward(inputs[k : k + BATCH])
            wanted = targets[k : k + BATCH]
            own = np.take_along_axis(logits, np.maximum(wanted, 0)[:, :, None], axis=2)[:, :, 0]
            np.exp(logits, out=logits)
            found[k : k + BATCH] = np.where(wanted < 0, 0, own - np.log((logits @ ones)[:, :, 0]))
        return found / np.float32(np.log(10))

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss in nats over the targets, and its gradient for every weight."""
        w, g = self.weights, {}
        logits, s = self.forward(inputs)
        logits -= logits.max(axis=2, keepdims=True)
        p = np.exp(logits)
        p /= p.sum(axis=2, keepdims=True)
        real = targets >= 0
        n, at = max(1, int(real.sum())), np.maximum(targets, 0)[:, :, None]
        own = np.take_along_axis(p, at, axis=2)
        loss = -float(np.log(np.maximum(own[:, :, 0][real], 1e-30)).sum()) / n
        np.put_along_axis(p, at, own - 1, axis=2)
        p *= (real / np.float32(n))[:, :, None].astype(np.float32)

        def flat(x: np.ndarray) -> np.ndarray:
            return x.reshape(-1, x.shape[-1])

        g["out"], g["bias"] = flat(s["t"]).T @ flat(p), flat(p).sum(axis=0)
        dt = p @ w["out"].T
        g["up"] = flat(s["h"]).T @ flat(dt)
        dh = (dt @ w["up"].T) * (s["h"] > 0)
        g["in"], g["hidden"] = flat(s["z"]).T @ flat(dh), flat(dh).sum(axis=0)
        dz = dh @ w["in"].T
        dy, do = dt + dz[:, :, :WIDTH], dz[:, :, WIDTH:]
        g["o"] = flat(s["m"]).T @ flat(do)
        dm = do @ w["o"].T
        da, a = dm @ s["v"].transpose(0, 2, 1), s["a"] / s["whole"]
        dv = a.transpose(0, 2, 1) @ dm
        da = a * (da - (da * a).sum(axis=2, keepdims=True))
        dq, dk = da @ s["k"], da.transpose(0, 2, 1) @ s["q"]
        scale = np.float32(WIDTH**-0.5)
        g["q"], g["k"], g["v"] = flat(s["y"]).T @ flat(dq) * scale, flat(s["x"]).T @ flat(dk), flat(s["x"]).T @ flat(dv)
        dx = dk @ w["k"].T + dv @ w["v"].T
        dx[:, CONTEXT:] += dy + dq @ w["q"].T * scale
        dx = flat(dx)
        for name, of in (("now", inputs[:, 1:]), ("last", inputs[:, :-1])):
            order = np.argsort(of, axis=None, kind="stable")
            unit, starts = np.unique(of.ravel()[order], return_index=True)
            g[name] = np.zeros_like(w[name])
            g[name][unit] = np.add.reduceat(dx[order], starts)
        return loss, g


class Adam:
    """Moves a model's weights against their gradients, each at a pace that follows from its past gradients."""

    def __init__(self, model: AttentionModel):
        self.model, self.steps = model, 0
        self.mean, self.square = ({name: np.zeros_like(x) for name, x in model.weights.items()} for _ in range(2))

    def step(self, gradient: dict[str, np.ndarray], pace: float) -> None:
        self.steps += 1
        mean, square, weights = self.mean, self.square, self.model.weights
        for name, x in gradient.items():
            mean[name] += 0.1 * (x - mean[name])
            square[name] += 0.02 * (x * x - square[name])
            change = mean[name] / (1 - 0.9**self.steps) / (np.sqrt(square[name] / (1 - 0.98**self.steps)) + 1e-8)
            weights[name] = np.clip(weights[name] - pace * change, -MAX_WEIGHT, MAX_WEIGHT).astype(np.float32)


def train(units: Units, texts: list[list[bytes]], steps: int = 600, batch: int = 48, rate: float = 6e-3, seed: int = 1) -> AttentionModel:
    """A model fitted by Adam to windows of texts, drawn at random."""
    model, rng = AttentionModel(seed), np.random.default_rng(seed)
    inputs, targets, _ = windows(*units.encode(texts))
    targets = np.where(targets < 0, -1, units.classes[targets])
    adam = Adam(model)
    for step in range(1, steps + 1 if len(inputs) else 1):
        chosen = rng.integers(0, len(inputs), batch)
        _, gradient = model.gradients(inputs[chosen], targets[chosen])
        adam.step(gradient, rate * min(1, step / 50) * (1.02 - step / steps))
    return model


def train_further(adam: Adam, units: Units, texts: list[list[bytes]], batch: int = 48, rate: float = 1e-3) -> int:
    """Fits the model of ``adam`` to every window of the texts once, and returns the number of windows."""
    inputs, targets, _ = windows(*units.encode(texts))
    targets = np.where(targets < 0, -1, units.classes[targets])
    order = np.random.default_rng(len(inputs)).permutation(len(inputs))
    for at in range(0, len(order), batch):
        chosen = order[at : at + batch]
        _, gradient = adam.model.gradients(inputs[chosen], targets[chosen])
        adam.step(gradient, rate * min(1, (adam.steps + 1) / 50) * (1.02 - at / len(order)))
    return len(inputs)


def log10_of_texts(model: AttentionModel, units: Units, found: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log10 probability of whole texts, given as ``Units.encode`` returns them. Every unit counts once."""
    inputs, targets, owner = windows(found, ends)
    real = targets >= 0
    known = model.log10(inputs, np.where(real, units.classes[targets], -1)) + np.where(real, units.shares[targets], 0)
    return np.bincount(owner, weights=known.sum(axis=1, dtype=np.float64), minlength=len(ends))
