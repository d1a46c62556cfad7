"""Language identification by interpolated Kneser-Ney character models.

Every language gets a model of character 4-grams. All models share one sorted array of
n-gram hashes for each order, beside a matrix of log probabilities with a column for each
language. A text belongs to the language with the lowest cross-entropy per character, and is
rejected when even that is far above what the language's own texts show.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import by_batch, uniform

ORDER, DISCOUNT = 4, 0.75
#: Labelled texts of each language that a model learns from.
TEXTS_PER_LANGUAGE = 400
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Characters that count as independent evidence for a text's score and rejection.
EVIDENCE = 400
#: Share of a language's calibrating texts whose excess is taken as normal; the others may be
#: mislabelled.
NORMAL = 0.9
_SLICE = 1 << 20


class Model(NamedTuple):
    languages: list[str]
    grams: list[np.ndarray]  # sorted hashes, one array for each order from 1
    scores: list[np.ndarray]  # log probability of each n-gram's last character, per language
    unseen: list[np.ndarray]  # log weight that passes from a history to the shorter one
    usual: np.ndarray  # median cross-entropy of each language's own texts
    limit: np.ndarray  # rejection per language: excess over the usual value, times the root of the length


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of every 16-bit code point, 0 for all that is no letter."""
    out = np.zeros(1 << 16, np.uint64)
    for i in range(1 << 16):
        if (c := chr(i)).isalpha():
            out[i] = ord(c.lower()[0]) & 0xFFFF
    return out


def letters(text: str) -> np.ndarray:
    """A text's letters in lower case, with a single 0 wherever others stand between them.

    Letters beyond 16 bits share the 6,400 numbers that stand for no character.
    """
    points = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
    if len(points) != len(text):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        far = np.unique(points[points > 0xFFFF])
        far = far[[chr(p).isalpha() for p in far.tolist()]]
        found = np.where(np.isin(points, far), 0xE000 + points % 6400, _letters()[np.where(points > 0xFFFF, 0, points)])
        found = found.astype(np.uint64)
    else:
        found = _letters()[points]
    keep = found != 0
    keep[1:] |= keep[:-1]
    return np.concatenate([np.zeros(1, np.uint64), found[keep]])


def grams(symbols: np.ndarray) -> np.ndarray:
    """The n-gram of the highest order that ends at each symbol but the first, 16 bits a
    symbol; blanks stand before the text."""
    n = len(symbols) - 1
    padded, out = np.concatenate([np.zeros(ORDER - 2, np.uint64), symbols]), np.zeros(n, np.uint64)
    for i in range(ORDER):
        out = out << np.uint64(16) | padded[i:i + n]
    return out


def last(packed: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` symbols of packed n-grams."""
    return packed & np.uint64((1 << 16 * order) - 1)  # all 64 bits at the highest order


def hashed(packed: np.ndarray) -> np.ndarray:
    return (packed + np.uint64(1)) * SPREAD


def _counts(texts: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order from 1, the n-grams (packed, 16 bits a symbol) and their Kneser-Ney
    counts: occurrences at the highest order, distinct preceding symbols below."""
    packed = np.concatenate([grams(t) for t in texts])
    found = [np.unique(packed, return_counts=True)]
    for order in range(ORDER - 1, 0, -1):
        longer = found[-1][0]
        found.append(np.unique(last(longer, order), return_counts=True))
    return found[::-1]


def train(texts: dict[str, list[str]]) -> Model:
    """Fit a model on texts by language; a fifth of them calibrates the rejection.

    A text is rejected when it is a nat a character worse than usual (more, if it is short),
    beyond twice what is normal for its language. Medians and quantiles keep a few wrong
    labels from moving this limit.
    """
    languages = sorted(texts)
    symbols = {k: [s for t in texts[k] if len(s := letters(t)) > 1] for k in languages}
    languages = [k for k in languages if symbols[k]]
    if not languages:
        return Model([], [], [], [], np.zeros(0), np.zeros(0))
    counts = {k: _counts(symbols[k][len(symbols[k]) // 5:] or symbols[k]) for k in languages}
    keys = [np.unique(np.concatenate([counts[k][n][0] for k in languages])) for n in range(ORDER)]
    size = len(keys[0]) + 1.0
    scores, unseen, below = [], [], np.full((1, len(languages)), 1 / size)
    for n in range(ORDER):
        histories = np.unique(keys[n] >> np.uint64(16))
        own = np.searchsorted(histories, keys[n] >> np.uint64(16))
        lower = below[np.searchsorted(keys[n - 1], last(keys[n], n))] if n else below
        chance, passed = np.empty((len(keys[n]), len(languages))), np.ones((len(histories), len(languages)))
        for j, k in enumerate(languages):
            seen, times = counts[k][n]
            count = np.zeros(len(keys[n]))
            count[np.searchsorted(keys[n], seen)] = times
            total = np.bincount(own, count, len(histories))
            kinds = np.bincount(own, count > 0, len(histories))
            np.divide(DISCOUNT * kinds, total, out=passed[:, j], where=total > 0)
            chance[:, j] = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[own] + passed[own, j] * lower[:, j]
        below = chance
        scores.append(np.log(chance))
        unseen.append((histories, np.log(passed)))
    tables = []
    for n in range(ORDER):
        order = np.argsort(hashed(keys[n]))
        tables.append(hashed(keys[n])[order])
        scores[n] = scores[n][order].astype(np.float32)
        histories, passed = unseen[n]
        order = np.argsort(hashed(histories))
        unseen[n] = hashed(histories)[order], passed[order].astype(np.float32)
    model = Model(languages, tables, scores, unseen, np.zeros(len(languages)), np.full(len(languages), np.inf))
    tests = [[(len(s) - 1, cross_entropy(model, s)[j]) for s in symbols[k][:max(1, len(symbols[k]) // 5)]]
             for j, k in enumerate(languages)]
    usual = np.array([np.median([h for _, h in t]) for t in tests])
    excess = [np.quantile([(h - usual[j]) * min(n, EVIDENCE) ** 0.5 for n, h in t], NORMAL, method="lower")
              for j, t in enumerate(tests)]
    return model._replace(usual=usual, limit=2 * np.maximum(excess, 0) + EVIDENCE**0.5)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def log_chances(model: Model, packed: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log probability in every language of distinct n-grams that occur ``times`` times each."""
    total = np.zeros(len(model.languages))
    for n in range(ORDER - 1, -1, -1):
        packed = last(packed, n + 1)
        at, seen = _find(model.grams[n], hashed(packed))
        total += times[seen] @ model.scores[n][at[seen]]
        packed, times = packed[~seen], times[~seen]
        if not len(packed):
            return total
        histories, passed = model.unseen[n]
        at, seen = _find(histories, hashed(packed >> np.uint64(16)))
        total += times[seen] @ passed[at[seen]]
    return total - times.sum() * np.log(len(model.grams[0]) + 1.0)


def cross_entropy(model: Model, symbols: np.ndarray) -> np.ndarray:
    """Mean negative log probability of the symbols but the first in every language."""
    total = np.zeros(len(model.languages))
    for at in range(0, len(symbols) - 1, _SLICE):
        begin = max(0, at - ORDER + 1)  # symbols before the slice that its first n-grams need
        found = np.sort(grams(symbols[begin:at + _SLICE + 1])[at - begin:])
        new = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        total -= log_chances(model, found[new], np.diff(new, append=len(found)).astype(np.float32))
    return total / (len(symbols) - 1)


def labelled_texts(docs: DataFrame, per_language: int) -> dict[str, list[str]]:
    """Up to ``per_language`` texts for each value of lang, picked by a hash of the id."""
    if "lang" not in docs.columns:
        return {}
    known, place = docs.where("lang IS NOT NULL AND text IS NOT NULL"), uniform(1, "doc_id")
    sizes = known.groupBy("lang").count().collect()  # one row for each language
    out: dict[str, list[str]] = {r["lang"]: [] for r in sizes}
    if sizes:
        shares = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], 1.2 * per_language / r["count"] + 1e-9)])
        picked = known.where(place < shares[F.col("lang")]).select("lang", "text", place.alias("place"), "doc_id")
        for r in sorted(picked.collect(), key=lambda r: (r["place"], r["doc_id"] or 0, r["text"])):
            if len(out[r["lang"]]) < per_language:
                out[r["lang"]].append(r["text"])
    return out


def fit(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Learn from the text and lang of labelled documents (doc_id, text, lang)."""
    return train(labelled_texts(docs, per_language))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Language of every document (doc_id, text): doc_id, lang_pred, score, rejected.

    ``lang_pred`` is ``und`` with score 0 for a text that is null or has no letter.
    ``score`` is the language's probability among the learned ones. ``rejected`` marks
    texts without a letter and those that read like none of the languages. A model that
    learned no language knows none and rejects only texts without a letter. Repeated rows are
    judged each by themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, rows = shared.value, []
        for value in batch.column(1):
            symbols = letters(value.as_py() or "")
            if len(symbols) < 2 or not model.languages:
                rows.append(("und", 0.0, len(symbols) < 2))
                continue
            found, n = cross_entropy(model, symbols), min(len(symbols) - 1, EVIDENCE)
            best = int(found.argmin())
            odd = (found[best] - model.usual[best]) * n ** 0.5 > model.limit[best]
            rows.append((model.languages[best], float(1 / np.exp((found[best] - found) * n).sum()), bool(odd)))
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                          ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_batch(docs.select("doc_id", "text"), run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
