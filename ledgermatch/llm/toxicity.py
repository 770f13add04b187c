"""Toxic spans, tagged by a linear-chain conditional random field.

Labels say which documents are toxic, not which words. So words are labelled
first: words and word beginnings that toxic documents have far more often than
chance allows, and clean ones hardly ever, mark the toxic tokens. The field learns
from these tokens and their surroundings. Forward-backward gives each token's
probability to be toxic; the highest one is the document's score.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.sequences import HashTable, TimeMajor, blocks
from ledgermatch.llm.tasks import map_rows, share
from ledgermatch.llm.words import mix, runs, span_hashes

SAMPLE = 4_000  # labelled documents of each kind that the field is fitted on
BACKGROUND = 8  # of the stretches without any known word, one in so many is learned from
BEGINNINGS = (4, 5, 6)  # bytes
STRETCH = 32
# True at the bytes of letters, and of all characters beyond ASCII.
LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letter runs of lower-cased texts: features (one row for each token: its
    hash and those of its beginnings), starts and ends within the text, and
    tokens by text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts, ends = runs(LETTER[data])
    columns = [span_hashes(data, starts, ends)]
    for i, n in enumerate(BEGINNINGS, 1):
        # Words no longer than a beginning have only the word itself.
        part = mix(span_hashes(data, starts, np.minimum(starts + n, ends)) + np.uint64(i))
        columns.append(np.where(ends - starts > n, part, np.uint64(0)))
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    bounds = np.searchsorted(starts, begins)
    lengths = np.diff(bounds)
    shift = np.repeat(begins[:-1], lengths)
    return np.stack(columns, axis=1), starts - shift, ends - shift, lengths


@dataclass
class ToxicField:
    """Weights of known features and of moves between clean (0) and toxic (1)."""

    features: HashTable
    weights: np.ndarray  # of each feature; then the bias
    moves: np.ndarray  # 2 x 2, as logarithms

    def unary(self, found: np.ndarray) -> np.ndarray:
        """Log-odds of each token by its features alone (positions or -1)."""
        return np.append(self.weights[:-1], 0.0)[found].sum(axis=1) + self.weights[-1]

    def marginals(self, odds: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability to be toxic, and the expected moves."""
        order = TimeMajor(lengths)
        toxic = np.empty_like(odds)
        toxic[order.place] = np.exp(np.clip(odds, -30, 30))
        move, steps = np.exp(self.moves), order.steps()
        forward, state = np.empty((len(odds), 2)), None
        for at in steps:
            state = np.ones((at.stop - at.start, 2)) if state is None else state[:at.stop - at.start] @ move
            state[:, 1] *= toxic[at]
            state /= state.sum(axis=1)[:, None]
            forward[at] = state
        result, expected, after = np.empty(len(odds)), np.zeros((2, 2)), None
        for at, following in zip(reversed(steps), [None, *reversed(steps[1:])]):
            ahead = np.ones((at.stop - at.start, 2))
            if following is not None:
                n = following.stop - following.start
                after[:, 1] *= toxic[following]
                ahead[:n] = after @ move.T
                norm = (forward[at][:n] * ahead[:n]).sum(axis=1)[:, None]
                expected += (forward[at][:n] / norm).T @ after * move
                ahead /= ahead.sum(axis=1)[:, None]
            both = forward[at] * ahead
            result[at] = both[:, 1] / both.sum(axis=1)
            after = ahead
        return result[order.place], expected


def telling_features(toxic: list[np.ndarray], clean: list[np.ndarray]) -> np.ndarray:
    """Features that mark toxic documents and that hardly any clean one has.

    Each list holds the features of one document. A feature is taken if so
    many toxic documents have it that chance can't explain it. What toxic
    documents are left without any are then accounted for by as few further
    features as possible: again and again the one that most of them have.
    """
    if not toxic:
        return np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(toxic)), [len(x) for x in toxic])
    names, feature, n = np.unique(np.concatenate(toxic), return_inverse=True, return_counts=True)
    in_clean = np.zeros(len(names))
    if clean:
        seen, times = np.unique(np.concatenate(clean), return_counts=True)
        at = np.minimum(np.searchsorted(seen, names), len(seen) - 1)
        in_clean = np.where(seen[at] == names, times[at], 0)
    allowed = (in_clean / max(len(clean), 1) <= 0.01 * n / len(toxic))
    share = len(toxic) / (len(toxic) + len(clean) + 1)
    chosen = allowed & (n * -np.log(share) > np.log(len(names)) + 3)

    def without(found: np.ndarray) -> np.ndarray:
        covered = np.zeros(len(toxic), bool)
        covered[owner[found]] = True
        return ~covered[owner]

    left = without(chosen[feature]) & allowed[feature]
    while left.any():
        owner, feature = owner[left], feature[left]
        best = np.bincount(feature)
        if best.max() < 2:
            break
        chosen[best.argmax()] = True
        left = without(feature == best.argmax())
    return names[chosen]


def fit_field(texts: list[str], toxic: list[int], rounds: int = 80, background: int = BACKGROUND) -> ToxicField:
    """A field from documents and their labels (1: toxic).

    It learns from all stretches of text that have a word or word beginning found
    telling, and from one in `background` of the others, which are all alike.
    """
    features, _, _, lengths = tokens([t.encode().lower() for t in texts])
    bounds, label = np.concatenate([[0], np.cumsum(lengths)]), np.asarray(toxic, bool)
    by_doc = [np.setdiff1d(features[a:b], [np.uint64(0)]) for a, b in zip(bounds, bounds[1:])]
    # Near-copies share their rare words; those alike in their least hashes count once.
    apart = {(t, *(mix(f * np.uint64(k)).min(initial=2**64 - 1) for k in (1, 3))): (f, t)
             for f, t in zip(by_doc, label)}.values()
    telling = telling_features([f for f, t in apart if t], [f for f, t in apart if not t])
    marked = (HashTable(telling).find(features.ravel()).reshape(features.shape) >= 0).any(axis=1)
    marked &= np.repeat(label, lengths)
    known = np.setdiff1d(features[marked], [np.uint64(0)])
    table = HashTable(known)
    found = table.find(features.ravel()).reshape(features.shape)

    count = -(-lengths // STRETCH)
    stretch = np.repeat(np.cumsum(count) - count, lengths) + (np.arange(len(features)) - np.repeat(bounds[:-1], lengths)) // STRETCH
    useful = np.arange(count.sum()) % background == 0
    useful[stretch[(found >= 0).any(axis=1)]] = True
    use = useful[stretch]
    found, marked, sizes = found[use], marked[use].astype(float), np.bincount(stretch[use])
    sizes = sizes[sizes > 0]
    last = np.zeros(len(marked), bool)
    last[np.cumsum(sizes) - 1] = True
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (marked[:-1][~last[:-1]].astype(int), marked[1:][~last[:-1]].astype(int)), 1)

    n = len(table.hashes)
    field = ToxicField(table, np.append(np.zeros(n), -4.0), np.zeros((2, 2)))
    values, slots = np.concatenate([field.weights, field.moves.ravel()]), np.where(found < 0, n + 1, found)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1 if len(marked) else 1):  # Adam on the penalised log-likelihood
        chance, expected = field.marginals(field.unary(found), sizes)
        wrong = marked - chance
        slope = np.bincount(slots.ravel(), np.repeat(wrong, slots.shape[1]), n + 2)
        slope[n] = wrong.sum()
        slope = np.concatenate([slope[:n + 1], (pairs - expected).ravel()]) - 0.05 * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values = values + 0.2 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        field = ToxicField(table, values[:n + 1], values[n + 1:].reshape(2, 2))
    return field


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, background: int = BACKGROUND) -> ToxicField:
    """Fit on the documents of `labels` (doc_id, toxic), up to `sample` toxic
    and as many clean ones, chosen by a hash of their doc_id.

    Only this bounded sample is gathered, in one task. Null labels are left
    out. Without labelled documents every token gets the same low chance.
    """
    chosen = [labels.filter(F.col("toxic") == kind).select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for kind in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .filter("text is not null").select("doc_id", "text", "toxic"))

    def learn(documents: Iterator[tuple]) -> Iterator[tuple]:
        found = sorted({(text, toxic) for _, text, toxic in documents})  # copies count once
        yield pickle.dumps(fit_field([text for text, _ in found], [toxic for _, toxic in found], background=background)),

    fitted = map_rows(rows.repartition(1), learn, "field binary").collect()
    return pickle.loads(fitted[0]["field"]) if fitted else fit_field([], [])


def tag(docs: DataFrame, field: ToxicField) -> DataFrame:
    """Scores and toxic spans of all rows of `docs` (doc_id, text).

    score: the highest chance of any token to be toxic, 0 for texts without
    letters. spans: character offsets of the tokens that are likelier toxic
    than not, neighbours joined.
    """
    shared = share(docs.sparkSession, field)

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in blocks(rows, lambda r: len(r[1] or "")):
            texts = [(r[1] or "").encode().lower() for r in block]
            features, starts, ends, lengths = tokens(texts)
            found = shared.value.features.find(features.ravel()).reshape(features.shape)
            chance, _ = shared.value.marginals(shared.value.unary(found), lengths)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            for (doc_id, _), text, a, b in zip(block, texts, bounds, bounds[1:]):
                first, last = runs(chance[a:b] >= 0.5)
                spans = []
                if len(first):  # characters before each byte, counted once for all spans
                    before = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
                    spans = [{"start": int(before[i]), "end": int(before[j])}
                             for i, j in zip(starts[a + first], ends[a + last - 1])]
                yield doc_id, float(chance[a:b].max(initial=0)), spans

    return map_rows(docs.select("doc_id", "text"), score,
                    "doc_id long, score double, spans array<struct<start: long, end: long>>", rows=2_000)
