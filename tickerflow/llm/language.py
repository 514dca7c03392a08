"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in windows of ``WINDOW`` positions, once in
each direction, and gives every position a distribution over the languages.
A document's probabilities are the mean over all its positions.  It is
trained in numpy by backpropagation through time on windows taken from a
bounded number of labelled documents per language.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

WINDOW = 96
WINDOWS_AT_ONCE = 2048
UNKNOWN = "und"


@dataclass
class ByteTagger:
    """Weights of the network; ``forward`` and ``backward`` hold input, recurrent, bias and output arrays."""

    languages: list[str]
    forward: dict[str, np.ndarray] = field(default_factory=dict)
    backward: dict[str, np.ndarray] = field(default_factory=dict)
    bias: np.ndarray | None = None

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities ``[position, window, language]`` of byte windows ``[window, position]``."""
        steps = np.ascontiguousarray(windows.T)
        scores = _read(self.forward, steps)
        scores += _read(self.backward, steps[::-1])[::-1]
        scores += self.bias
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores


def _read(net: dict[str, np.ndarray], steps: np.ndarray) -> np.ndarray:
    """Output scores of one direction at every step."""
    hidden = net["recurrent"].shape[0]
    state = np.zeros((steps.shape[1], hidden), np.float32)
    scores = np.empty((*steps.shape, net["output"].shape[1]), np.float32)
    # A sigmoid is a shifted tanh of half the input, so the halves are folded into the weights.
    scale = np.r_[np.full(2 * hidden, 0.5, np.float32), np.ones(hidden, np.float32)]
    table = (net["input"] + net["bias"]) * scale
    recurrent = net["recurrent"] * scale
    for t, step in enumerate(steps):
        given = table[step]
        from_state = state @ recurrent
        gates = np.tanh(given[:, :2 * hidden] + from_state[:, :2 * hidden])
        gates *= 0.5
        gates += 0.5
        fresh = from_state[:, 2 * hidden:]
        fresh *= gates[:, hidden:]
        fresh += given[:, 2 * hidden:]
        np.tanh(fresh, out=fresh)
        state -= fresh
        state *= gates[:, :hidden]
        state += fresh
        np.matmul(state, net["output"], out=scores[t])
    return scores


def _read_and_keep(net: dict[str, np.ndarray], steps: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction, with what backpropagation needs of every step."""
    hidden = net["recurrent"].shape[0]
    state = np.zeros((steps.shape[1], hidden), np.float32)
    states, kept = [], []
    for step in steps:
        given = net["input"][step] + net["bias"]
        from_state = state @ net["recurrent"]
        gates = 0.5 + 0.5 * np.tanh(0.5 * (given[:, :2 * hidden] + from_state[:, :2 * hidden]))
        hold, reset = gates[:, :hidden], gates[:, hidden:]
        fresh = np.tanh(given[:, 2 * hidden:] + reset * from_state[:, 2 * hidden:])
        kept.append((state, hold, reset, fresh, from_state[:, 2 * hidden:]))
        state = fresh + hold * (state - fresh)
        states.append(state)
    return np.stack(states), kept


def _backpropagate(net: dict[str, np.ndarray], steps: np.ndarray, kept: list, from_output: np.ndarray) -> dict:
    """Gradients of one direction given the loss gradient of every state."""
    grads = {k: np.zeros_like(v) for k, v in net.items()}
    carried = np.zeros_like(from_output[0])
    for t in range(len(steps) - 1, -1, -1):
        before, hold, reset, fresh, candidate = kept[t]
        d_state = from_output[t] + carried
        d_hold = d_state * (before - fresh) * hold * (1 - hold)
        d_fresh = d_state * (1 - hold) * (1 - fresh * fresh)
        d_reset = d_fresh * candidate * reset * (1 - reset)
        d_given = np.concatenate([d_hold, d_reset, d_fresh], axis=1)
        d_recurrent = np.concatenate([d_hold, d_reset, d_fresh * reset], axis=1)
        np.add.at(grads["input"], steps[t], d_given)
        grads["bias"] += d_given.sum(axis=0)
        grads["recurrent"] += before.T @ d_recurrent
        carried = d_state * hold + d_recurrent @ net["recurrent"].T
    return grads


def train_tagger(windows: np.ndarray, labels: np.ndarray, languages: list[str], hidden: int = 12,
                 rounds: int = 160, batch: int = 128, rate: float = 0.02, seed: int = 7) -> ByteTagger:
    """Fit a tagger to labelled byte windows ``[n, position]`` with the Adam rule."""
    rng = np.random.default_rng(seed)
    count = len(languages)

    def direction() -> dict[str, np.ndarray]:
        return {"input": rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32),
                "recurrent": rng.normal(0, 0.5 / np.sqrt(hidden), (hidden, 3 * hidden)).astype(np.float32),
                "bias": np.zeros(3 * hidden, np.float32),
                "output": rng.normal(0, 0.3, (hidden, count)).astype(np.float32)}

    model = ByteTagger(languages, direction(), direction(), np.zeros(count, np.float32))
    weights = [*(model.forward[k] for k in model.forward), *(model.backward[k] for k in model.backward), model.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for turn in range(1, rounds + 1):
        pick = rng.integers(0, len(windows), batch)
        steps = np.ascontiguousarray(windows[pick].T)
        ahead, kept_ahead = _read_and_keep(model.forward, steps)
        back, kept_back = _read_and_keep(model.backward, steps[::-1])
        scores = ahead @ model.forward["output"] + (back @ model.backward["output"])[::-1] + model.bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        error = scores / scores.sum(axis=2, keepdims=True)
        error[:, np.arange(batch), labels[pick]] -= 1
        error /= batch * len(steps)
        grads = []
        for net, states, kept, seen, wrong in ((model.forward, ahead, kept_ahead, steps, error),
                                               (model.backward, back, kept_back, steps[::-1], error[::-1])):
            found = _backpropagate(net, seen, kept, wrong @ net["output"].T)
            found["output"] = np.einsum("tbh,tbk->hk", states, wrong)
            grads += [found[k] for k in net]
        grads.append(error.sum(axis=(0, 1)))
        for w, g, m, s in zip(weights, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(s / (1 - 0.99 ** turn)) + 1e-8)
    return model


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows: ``windows [n, WINDOW]``, the owner of each window, and its used length.

    Unused positions of a text's last window repeat the text's white space.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // WINDOW)
    owners = np.repeat(np.arange(len(texts)), counts)
    used = np.full(len(owners), WINDOW)
    ends = np.cumsum(counts)[counts > 0] - 1
    used[ends] = sizes[counts > 0] - (counts[counts > 0] - 1) * WINDOW
    padded = b"".join(t.ljust(int(n) * WINDOW) for t, n in zip(texts, counts))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), owners, used


def document_probabilities(model: ByteTagger, texts: list[bytes]) -> np.ndarray:
    """Mean position probabilities ``[text, language]`` over each whole text; zeros for an empty one."""
    windows, owners, used = byte_windows(texts)
    pooled = np.zeros((len(texts), len(model.languages)))
    for start in range(0, len(windows), WINDOWS_AT_ONCE):
        part = slice(start, start + WINDOWS_AT_ONCE)
        chances = model.position_probabilities(windows[part])
        short = np.flatnonzero(used[part] < WINDOW)
        chances[:, short] *= (np.arange(WINDOW)[:, None] < used[part][short])[:, :, None]
        np.add.at(pooled, owners[part], chances.sum(axis=0))
    return pooled / np.maximum([[len(t)] for t in texts], 1)


def fit_language_model(labelled: DataFrame, text_col: str, lang_col: str, docs_per_language: int = 300,
                       windows_per_doc: int = 8) -> ByteTagger | None:
    """Train on at most ``docs_per_language`` documents of each language.

    Texts are dealt to that many buckets by their hash, and each bucket gives
    its text of least hash, so copies count once and partial results stay
    small.  Each document gives up to ``windows_per_doc`` windows spread over its
    whole length.  None when no row has both a text and a language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    spread = F.transform(F.sequence(F.lit(0), F.lit(windows_per_doc - 1)), lambda i: F.substring(
        F.col("text"), (1 + F.floor(i * F.length("text") / windows_per_doc)).cast("int"), F.lit(WINDOW)))
    place = F.xxhash64("text")
    found = (rows.groupBy("lang", F.pmod(place, F.lit(docs_per_language)).alias("bucket"))
             .agg(F.min_by(F.array_distinct(spread), place).alias("parts")).select("lang", "parts").toPandas())
    if found.empty:
        return None
    found = found.explode("parts").sort_values(["lang", "parts"])
    languages = sorted(found["lang"].unique())
    texts = [t.encode()[:WINDOW] for t in found["parts"]]
    windows, owners, _ = byte_windows(texts)
    labels = np.searchsorted(languages, found["lang"].to_numpy())[owners]
    # Every language is drawn equally often, however many documents it has.
    most = np.bincount(labels).max()
    even = np.concatenate([np.resize(np.flatnonzero(labels == k), most) for k in range(len(languages))])
    return train_tagger(windows[even], labels[even], languages)


def identify_languages(docs: DataFrame, model: ByteTagger | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred`` and ``score``.

    A null text, a text without any letter, or a missing model give ``und``
    with score 0.  The score is the mean probability of the predicted
    language over all positions.
    """
    text = F.col(text_col)
    rows = docs.select(*keep, F.when(text.rlike(r"\p{L}"), text).cast("binary").alias("_text"))
    schema = StructType([*(rows.schema[c] for c in keep), StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])

    def run(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(len(keep)).to_pylist()]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if model is not None:
                chances = document_probabilities(model, texts)
                best = chances.argmax(axis=1)
                scores = np.clip(chances.max(axis=1), 0, 1)
                names = [model.languages[k] if t else UNKNOWN for k, t in zip(best, texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], names=schema.names)

    return rows.mapInArrow(run, schema)
