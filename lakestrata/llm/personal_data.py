"""Find personal data with patterns and a character-level BiLSTM-CRF.

The patterns find well-formed addresses and numbers. The model, trained in NumPy on labelled
spans, adds what the patterns miss, such as mistyped card numbers. It reads overlapping
windows; the spans found in all windows of a text are then reconciled into the set of
non-overlapping spans with the highest total score.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import by_batch, uniform

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, found by their at-signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _NAME_CHARS:
            start -= 1
        found = _HOST.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done, "email"
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _numbers(text: str, checked: bool) -> Iterator[Span]:
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            yield m.start(), m.end(), "ip"
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and (not checked or luhn(digits)):
            yield m.start(), m.end(), "card"
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.start(), m.end(), "phone"


def by_start(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data: leftmost matches of each kind that pass its checks."""
    return by_start([*_emails(text), *_numbers(text, checked=True)])


def training_spans(text: str) -> list[Span]:
    """Labels for the model: as the patterns find, but a card number counts without its check
    digit unless letters or further digits adjoin it. Where two kinds overlap, the longer stays."""
    out: list[Span] = []
    free = [s for s in (*_emails(text), *_numbers(text, checked=False))
            if s[2] != "card" or not (text[s[0] - 1:s[0]].isalnum() or text[s[1]:s[1] + 1].isalnum())]
    for s in sorted(free, key=lambda s: (s[0] - s[1], s)):
        if all(s[1] <= o[0] or o[1] <= s[0] for o in out):
            out.append(s)
    return by_start(out)


# --- the model -------------------------------------------------------------------------------

WINDOW, STRIDE = 64, 32
HIDDEN, EMBEDDED = 16, 8
LABELS = 1 + 2 * len(KINDS)  # outside, then first and further characters of each kind
#: Texts that the model learns from, and training steps of 64 windows.
TRAINING_TEXTS, STEPS = 1000, 250
SYMBOLS = 1 + 95 + 2  # padding, printable ASCII, other letters, all else
_TRIGGER = re.compile("[0-9@]")


def symbols(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((points >= 32) & (points < 127), points - 31, np.where(points >= 192, 96, 97)).astype(np.int64)


class Model(NamedTuple):
    embed: np.ndarray
    wx: np.ndarray  # both directions: [2, embedded, 4 * hidden]
    wh: np.ndarray  # [2, hidden, 4 * hidden]
    bias: np.ndarray
    out: np.ndarray  # [2 * hidden, labels]
    out_bias: np.ndarray
    moves: np.ndarray  # CRF scores of one label after another


def new_model(seed: int) -> Model:
    r = np.random.default_rng(seed)
    draw = lambda *shape: r.normal(0, 1 / np.sqrt(shape[-2]), shape)
    bias = np.zeros((2, 4 * HIDDEN))
    bias[:, HIDDEN:2 * HIDDEN] = 1  # remember at first
    return Model(r.normal(0, 1, (SYMBOLS, EMBEDDED)), draw(2, EMBEDDED, 4 * HIDDEN), draw(2, HIDDEN, 4 * HIDDEN), bias,
                 draw(2 * HIDDEN, LABELS), np.zeros(LABELS), np.zeros((LABELS, LABELS)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _forward(model: Model, x: np.ndarray, keep: bool = False):
    """Label scores [time, window, label] of windows x [time, window], and the gates if kept.

    The second direction reads the windows backwards; both run in the same matrix products.
    """
    steps, n = x.shape
    inputs = np.einsum("se,deg->dsg", model.embed, model.wx) + model.bias[:, None]
    both = np.stack([x, x[::-1]], 1)
    h, c = np.zeros((2, n, HIDDEN), model.embed.dtype), np.zeros((2, n, HIDDEN), model.embed.dtype)
    hidden, saved = np.empty((steps, 2, n, HIDDEN), model.embed.dtype), []
    for t in range(steps):
        z = np.matmul(h, model.wh)
        z[0] += inputs[0][both[t, 0]]
        z[1] += inputs[1][both[t, 1]]
        gates = _sigmoid(z[..., :3 * HIDDEN])
        i, f, o = gates[..., :HIDDEN], gates[..., HIDDEN:2 * HIDDEN], gates[..., 2 * HIDDEN:]
        g = np.tanh(z[..., 3 * HIDDEN:])
        past, c = c, f * c + i * g
        squashed = np.tanh(c)
        if keep:
            saved.append((i, f, o, g, past, squashed, h))
        h = o * squashed
        hidden[t] = h
    features = np.concatenate([hidden[:, 0], hidden[::-1, 1]], axis=2)
    return features @ model.out + model.out_bias, features, saved, both


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _crf_gradient(scores: np.ndarray, moves: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss per window, and its gradients for label scores and moves (forward-backward)."""
    steps, n, _ = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    at, rows = np.arange(steps)[:, None], np.arange(n)[None, :]
    d_scores = np.exp(ahead + behind - total[:, None])
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
    d_moves = pairs.sum(axis=(0, 1))
    d_scores[at, rows, y] -= 1
    np.subtract.at(d_moves, (y[:-1], y[1:]), 1)
    gold = scores[at, rows, y].sum(axis=0) + moves[y[:-1], y[1:]].sum(axis=0)
    return float((total - gold).mean()), d_scores / n, d_moves / n


def _gradients(model: Model, x: np.ndarray, y: np.ndarray) -> tuple[float, Model]:
    scores, features, saved, both = _forward(model, x, keep=True)
    loss, d_scores, d_moves = _crf_gradient(scores, model.moves, y)
    d_features = d_scores @ model.out.T
    d_hidden = np.stack([d_features[..., :HIDDEN], d_features[::-1, :, HIDDEN:]], 1)
    d_wh, d_inputs = np.zeros_like(model.wh), np.zeros((2, SYMBOLS, 4 * HIDDEN))
    dh, dc = np.zeros_like(d_hidden[0]), np.zeros_like(d_hidden[0])
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, past, squashed, before = saved[t]
        dh = dh + d_hidden[t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * past * f * (1 - f), dh * squashed * o * (1 - o),
                             dc * i * (1 - g**2)], axis=2)
        d_wh += np.matmul(before.transpose(0, 2, 1), dz)
        for d in (0, 1):
            np.add.at(d_inputs[d], both[t, d], dz[d])
        dh, dc = np.matmul(dz, model.wh.transpose(0, 2, 1)), dc * f
    return loss, Model(np.einsum("dsg,deg->se", d_inputs, model.wx), np.einsum("se,dsg->deg", model.embed, d_inputs), d_wh,
                       d_inputs.sum(axis=1), np.einsum("tnf,tnl->fl", features, d_scores), d_scores.sum(axis=(0, 1)), d_moves)


def windows(text: str) -> list[int]:
    """Where windows start so that each digit and at-sign lies well inside one.

    A span of any kind holds such a character. Each block of 32 characters that has one is read
    together with the block before it and with the block after it. Elsewhere only the label
    "outside" is possible, so those stretches need no window.
    """
    out: set[int] = set()
    found = _TRIGGER.search(text)
    while found:
        block = found.start() // STRIDE * STRIDE
        out.add(max(0, block - STRIDE))
        if block + STRIDE < len(text):
            out.add(block)
        found = _TRIGGER.search(text, block + STRIDE)
    return sorted(out)


def _window_symbols(text: str, starts: list[int]) -> np.ndarray:
    out = np.zeros((len(starts), WINDOW), np.int64)
    for k, a in enumerate(starts):
        own = symbols(text[a:a + WINDOW])
        out[k, :len(own)] = own
    return out


def train(texts: list[str], seed: int = 1, steps: int = STEPS) -> Model:
    """Fit the model to the labelled spans of ``texts`` with Adam."""
    xs, ys = [], []
    for text in texts:
        starts = windows(text)
        labels = np.zeros(len(text) + WINDOW, np.int64)
        for a, b, kind in training_spans(text):
            labels[a:b] = 2 + 2 * KINDS.index(kind)
            labels[a] -= 1
        xs.append(_window_symbols(text, starts))
        ys += [labels[a:a + WINDOW] for a in starts]
    model = new_model(seed)
    if not ys:
        return model._replace(out_bias=np.eye(LABELS)[0] * 9)
    x, y, r = np.concatenate(xs), np.stack(ys), np.random.default_rng(seed)
    mean, square = [0.0] * len(model), [0.0] * len(model)
    for step in range(1, steps + 1):
        pick = r.integers(0, len(x), 64)
        _, slope = _gradients(model, x[pick].T, y[pick].T)
        norm = np.sqrt(sum(float((g**2).sum()) for g in slope))
        rate = 0.02 * min(1, 3 * (1 - step / (steps + 1)))
        for k, g in enumerate(slope):
            g = g * min(1, 5 / (norm + 1e-9))
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g**2
            model[k][...] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return Model(*(p.astype(np.float32) for p in model))


def decode(model: Model, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best labels [time, window] by Viterbi, and by how much each label's score exceeds "outside"."""
    scores = _forward(model, x)[0]
    best, back = scores[0], np.empty(scores.shape, np.int8)
    for t in range(1, len(x)):
        ways = best[:, :, None] + model.moves
        back[t] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[t]
    labels = np.empty(x.shape, np.int64)
    labels[-1] = best.argmax(axis=1)
    for t in range(len(x) - 1, 0, -1):
        labels[t - 1] = back[t, np.arange(x.shape[1]), labels[t]]
    return labels, np.take_along_axis(scores, labels[:, :, None], 2)[:, :, 0] - scores[:, :, 0]


def reconcile(found: dict[Span, float]) -> list[Span]:
    """The non-overlapping spans with the highest total score."""
    spans = sorted(found, key=lambda s: (s[1], s))
    ends, best = [s[1] for s in spans], [(0.0, ())]
    for k, s in enumerate(spans):
        score, chain = best[bisect_right(ends, s[0], 0, k)]
        best.append(max(best[-1], (score + found[s], (s, chain)), key=lambda b: b[0]))
    out, chain = [], best[-1][1]
    while chain:
        out.append(chain[0])
        chain = chain[1]
    return out[::-1]


def model_spans(model: Model, texts: list[str]) -> list[list[Span]]:
    """Spans that the model finds in each text.

    A span that touches the edge of its window is left to the neighbouring window, unless the
    text ends there or the span is as long as the overlap.
    """
    starts = [windows(t) for t in texts]
    out: list[dict[Span, float]] = [{} for _ in texts]
    owner = [(i, a) for i, found in enumerate(starts) for a in found]
    for low in range(0, len(owner), 2048):
        part = owner[low:low + 2048]
        x = np.concatenate([_window_symbols(texts[i], [a]) for i, a in part]).T
        labels, gains = decode(model, x)
        for k in np.flatnonzero(labels.any(axis=0)):
            (i, a), own = part[k], labels[:, k]
            size, t = min(WINDOW, len(texts[i]) - a), 0
            while t < size:
                if not own[t]:
                    t += 1
                    continue
                kind, begin = (own[t] - 1) // 2, t
                t += 1
                while t < size and own[t] == 2 + 2 * kind:
                    t += 1
                cut = begin == 0 and a > 0 or t == WINDOW and a + t < len(texts[i])
                if t - begin >= 7 and (not cut or t - begin >= WINDOW - STRIDE):
                    span = (a + begin, a + t, KINDS[kind])
                    out[i][span] = max(out[i].get(span, 0.0), float(gains[begin:t, k].sum()))
    return [reconcile({s: g for s, g in found.items() if g > 0}) for found in out]


# --- on tables -------------------------------------------------------------------------------

def fit(docs: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """Train on at most ``texts`` documents with digits or at-signs, picked by a hash of the id."""
    useful = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", uniform(2, "doc_id").alias("place"), "text")
    share = 1.2 * texts / max(1, useful.count())  # so only about that many texts reach the driver
    picked = sorted(useful.where(F.col("place") < share).collect(), key=lambda r: (r["place"], r["doc_id"] or 0, r["text"]))
    return train([r["text"] for r in picked[:texts]])


def find(docs: DataFrame, model: Model) -> DataFrame:
    """Personal data in every document (doc_id, text); null is empty.

    Returns doc_id, base (spans of the patterns) and spans (these and the model's spans that
    touch none of them), both arrays of (start, end, kind) in code points, end exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "array<struct<start:long,end:long,kind:string>>"
    arrow = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batch: pa.RecordBatch) -> pa.Table:
        out = []
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            texts = [t or "" for t in part.column(1).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            added = model_spans(shared.value, texts)
            spans = [by_start(b + [s for s in more if all(s[1] <= o[0] or o[1] <= s[0] for o in b)])
                     for b, more in zip(base, added)]
            columns = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row] for row in c], arrow)
                       for c in (base, spans)]
            out.append(pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "base", "spans"]))
        return pa.Table.from_batches(out)

    own = docs.schema["doc_id"].dataType.simpleString()
    return by_batch(docs.select("doc_id", "text"), run, f"doc_id {own}, base {kind}, spans {kind}")
