"""A small causal self-attention model over token classes, trained and run in numpy."""

from __future__ import annotations

import numpy as np

#: Tokens in a window, and how many of them only give context from the second window on.
WINDOW, CONTEXT = 32, 8
SIZE = 16
#: Windows worked on at a time: their numbers fit the processor's cache.
BATCH = 32


def start_weights(pairs: np.ndarray) -> dict[str, np.ndarray]:
    """Weights that predict a class from the one before it, as far as SIZE numbers can tell, given how often each follows each.

    Attention starts from small random weights, the same at every start.
    """
    draw = np.random.Generator(np.random.PCG64(11))
    shares = [(pairs.sum(axis=axis) + 1) / (pairs.sum() + len(pairs)) for axis in (1, 0)]
    follows = (pairs + 10 * shares[1]) / (pairs.sum(axis=1, keepdims=True) + 10)
    before, after = (np.sqrt(share) for share in shares)
    left, strength, right = np.linalg.svd(before[:, None] * np.log(follows / shares[1]) * after)
    scale = np.sqrt(strength[:SIZE])
    random = {k: draw.normal(size=(SIZE, SIZE)) * s for k, s in (("query", 0.3), ("key", 0.3), ("value", 0.03))}
    weights = {"embed": left[:, :SIZE] * scale / before[:, None], "place": np.zeros((WINDOW, SIZE)), **random,
               "out": scale[:, None] * right[:SIZE] / after, "bias": np.log(shares[1])}
    return {k: w.astype(np.float32) for k, w in weights.items()}


_PAST = np.tril(np.ones((WINDOW, WINDOW), dtype=np.float32))
#: Exponents beyond this count as this, so that no sum of their powers leaves 32 bits.
_STEEPEST = np.float32(60)


def _powers(exponents: np.ndarray, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Powers of e, in place of the exponents, and their sum in each row. Those not ``kept`` are 0."""
    np.clip(exponents, -_STEEPEST, _STEEPEST, out=exponents)
    np.exp(exponents, out=exponents)
    if kept is not None:
        exponents *= kept
    width = exponents.shape[-1]
    return exponents, (exponents.reshape(-1, width) @ np.ones(width, dtype=np.float32)).reshape(exponents.shape[:-1] + (1,))


def _turned(a: np.ndarray) -> np.ndarray:
    return a.transpose(0, 2, 1)


def _projections(weights: dict[str, np.ndarray]) -> np.ndarray:
    """What turns a token's numbers into themselves, its query, its key and its value, side by side."""
    return np.concatenate([np.eye(SIZE, dtype=np.float32), weights["query"] * np.float32(SIZE**-0.5), weights["key"], weights["value"]], axis=1)


def _starts(weights: dict[str, np.ndarray]) -> np.ndarray:
    """Numbers, query, key and value of every class at every place of a window: they depend on nothing else."""
    return (weights["place"][:, None] + weights["embed"]).reshape(-1, SIZE) @ _projections(weights)


def _parts(a: np.ndarray) -> list[np.ndarray]:
    return [a[..., i : i + SIZE] for i in range(0, 4 * SIZE, SIZE)]


def _attended(starts: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Query, key, value, attention before it is divided by its sums, these sums, what is seen, and the numbers with it."""
    x, q, k, v = _parts(np.take(starts, inputs + np.arange(0, len(starts), len(starts) // WINDOW), axis=0))
    exponents = q @ _turned(k)
    attention, sums = _powers(exponents, _PAST)
    seen = attention @ v
    seen /= sums
    return q, k, v, attention, sums, seen, x + seen


def _with_one(hidden: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen rows, each with a one that the bias is multiplied by."""
    own = np.ones((len(chosen), SIZE + 1), dtype=np.float32)
    own[:, :SIZE] = np.take(hidden.reshape(-1, SIZE), chosen, axis=0)
    return own


def log_chances(weights: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
    """Natural log of the chance of each scored target, given the inputs up to its place: all (windows, WINDOW)."""
    starts, last, found = _starts(weights), np.vstack([weights["out"], weights["bias"]]), [np.zeros(0, dtype=np.float32)]
    for i in range(0, len(inputs), BATCH):
        chosen = np.flatnonzero(scored[i : i + BATCH])
        powers, sums = _powers(_with_one(_attended(starts, inputs[i : i + BATCH])[-1], chosen) @ last)
        found.append(powers[np.arange(len(powers)), targets[i : i + BATCH].reshape(-1)[chosen]] / sums[:, 0])
    return np.log(np.concatenate(found))


class Learner:
    """Fits weights with Adam."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self._steps = weights, 0
        self._mean, self._square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))

    def step(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        self._steps += 1
        for name, slope in slopes.items():
            self._mean[name] = 0.9 * self._mean[name] + 0.1 * slope
            self._square[name] = 0.99 * self._square[name] + 0.01 * slope**2
            change = self._mean[name] / (1 - 0.9**self._steps) / (np.sqrt(self._square[name] / (1 - 0.99**self._steps)) + 1e-8)
            self.weights[name] = self.weights[name] - (rate * change).astype(np.float32)


def slopes(weights: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """How the summed loss over all targets but -1 changes with each weight."""
    starts, last, classes = _starts(weights), np.vstack([weights["out"], weights["bias"]]), np.eye(len(weights["embed"]), dtype=np.float32)
    back = np.ascontiguousarray(weights["out"].T)
    # The slopes of numbers, queries, keys and values are summed by class and by place. The weights' own follow from these sums.
    by_class, by_place, d_last = np.zeros((len(classes), 4 * SIZE)), np.zeros((WINDOW, 4 * SIZE)), np.zeros(last.shape)
    for i in range(0, len(inputs), BATCH):
        q, k, v, attention, sums, seen, hidden = _attended(starts, inputs[i : i + BATCH])
        wanted = targets[i : i + BATCH].reshape(-1)
        learnt = np.flatnonzero(wanted >= 0)
        own = _with_one(hidden, learnt)
        error, total = _powers(own @ last)
        error[np.arange(len(error)), wanted[learnt]] -= total[:, 0]
        own /= total
        d_last += own.T @ error
        d_starts = np.zeros(hidden.shape[:2] + (4 * SIZE,), dtype=np.float32)
        d_hidden, d_q, d_k, d_v = _parts(d_starts)
        d_starts.reshape(-1, 4 * SIZE)[learnt, :SIZE] = error @ back / total
        d_seen = d_hidden / sums
        d_scores = d_seen @ _turned(v)
        d_scores -= np.einsum("nij,nij->ni", d_seen, seen)[..., None]
        d_scores *= attention
        np.matmul(d_scores, k, out=d_q)
        np.matmul(_turned(d_scores), q, out=d_k)
        np.matmul(_turned(attention), d_seen, out=d_v)
        by_class += np.take(classes, inputs[i : i + BATCH].reshape(-1), axis=0).T @ d_starts.reshape(-1, 4 * SIZE)
        by_place += d_starts.sum(axis=0)
    projections = _projections(weights)
    _, query, key, value = _parts(weights["embed"].T @ by_class + weights["place"].T @ by_place)
    return {"embed": by_class @ projections.T, "place": by_place @ projections.T, "query": query * SIZE**-0.5, "key": key, "value": value,
            "out": d_last[:-1], "bias": d_last[-1]}


def windows(bounds: np.ndarray, context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray]:
    """Places and scored places of all windows over texts that begin at ``bounds``: both (windows, WINDOW).

    Windows overlap by ``context`` tokens and every token is scored in exactly one. Places past a text's end repeat its last.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // (WINDOW - context))), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = (bounds[text] + number * (WINDOW - context))[:, None] + np.arange(WINDOW)
    scored = (places < bounds[text + 1][:, None]) & ((number == 0)[:, None] | (np.arange(WINDOW) >= context))
    return np.minimum(places, bounds[text + 1][:, None] - 1), scored
