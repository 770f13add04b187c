"""A hidden Markov language model, trained on and applied to whole corpora.

A word is drawn in two steps. The hidden state draws a symbol: frequent words
have symbols of their own, all others share symbols by their endings. A shared
symbol then draws the word by its smoothed count among the words that share it.
Baum-Welch trains the states: every task adds up expected counts over its
texts, and their sums give the next model. The forward recursion, scaled at
each step, gives a text's exact probability.

Words are known by 64-bit hashes throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.sequences import HashTable, TimeMajor, blocks
from ledgermatch.llm.tasks import map_columns, map_rows, share, written
from ledgermatch.llm.words import SPACE, runs, span_hashes

END = np.uint64(1)  # the hash of the token that ends every text
OWN_SYMBOLS = 4_000
ENDINGS = 1_000
COMMON_WORDS = 200_000  # words whose counts every task knows
STRETCH = 256  # tokens that training looks at in one piece


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the texts' words and ends, the words' endings as numbers below
    ENDINGS, and each text's number of tokens. A-Z are lower-cased."""
    # Byte 0xFF is in no UTF-8 text, so it can stand for the ends.
    data = np.frombuffer(b"".join((t or "").encode().lower() + b" \xff " for t in texts), np.uint8)
    starts, ends = runs(~SPACE[data])
    hashes = span_hashes(data, starts, ends)
    endings = (span_hashes(data, np.maximum(starts, ends - 3), ends) % np.uint64(ENDINGS)).astype(np.int64)
    last = np.flatnonzero(data[starts] == 0xFF)
    hashes[last] = END
    return hashes, endings, np.diff(last, prepend=-1)


def text_bytes(row: tuple) -> int:
    return len(row[-1] or "")


@dataclass
class Vocabulary:
    """Counts of the common words, and of what shares a symbol."""

    common: HashTable
    counts: np.ndarray
    own: int  # so many of the first common words have their own symbol
    shared_totals: np.ndarray  # by ending: tokens of the words that share it
    shared_words: np.ndarray
    total: int
    distinct: int

    @property
    def symbols(self) -> int:
        return self.own + ENDINGS

    def base_norm(self) -> float:
        return float(np.log10(self.total + 0.5 * (self.distinct + 1)))


def count_words(texts: DataFrame) -> DataFrame:
    """Every distinct token of `texts` (text): word, ending, n."""
    def count(rows: Iterator[tuple]) -> Iterator[list]:
        for block in blocks(rows, text_bytes):
            hashes, endings, _ = tokens([r[-1] for r in block])
            words, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield [words.view(np.int64), endings[first], n]

    def columns(batches: Iterator[list]) -> Iterator[list]:
        return count((text.as_py(),) for (column,) in batches for text in column)

    parts = map_columns(texts.select("text"), columns, "word long, ending int, n long")
    return written(parts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "words")


def vocabulary(words: DataFrame, own: int = OWN_SYMBOLS, common: int = COMMON_WORDS) -> Vocabulary:
    """What tasks need to know of the counts; its size has a bound.

    Common words are those above the lowest count that at most `common` reach,
    with counts in steps of one per cent.
    """
    level = F.floor(100 * F.log("n"))
    levels = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    fitting = [r["level"] for r, n in zip(levels, np.cumsum([r["count"] for r in levels])) if n <= common]
    top = (words.filter(level >= fitting[-1] if fitting else F.lit(False)).toPandas()
           .sort_values(["n", "word"], ascending=[False, True], ignore_index=True))
    own = min(own, len(top))
    totals = np.zeros((2, ENDINGS), np.int64)
    for row in words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[:, row["ending"]] = row["n"], row["words"]
    total, distinct = (int(x) for x in totals.sum(axis=1))
    np.subtract.at(totals[0], top["ending"][:own], top["n"][:own])
    np.subtract.at(totals[1], top["ending"][:own], 1)
    return Vocabulary(HashTable(top["word"].to_numpy(np.int64).view(np.uint64)), top["n"].to_numpy(np.int64),
                      own, totals[0], totals[1], total, distinct)


def read_tokens(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Each text as symbols, with the parts of its scores that common words
    make up and the words whose counts are still to be looked up."""
    shared = share(docs.sparkSession, vocab)

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        v = shared.value
        norms = np.log10(v.shared_totals + 0.5 * (v.shared_words + 1))
        logs = np.log10(v.counts + 0.5)
        for block in blocks(rows, text_bytes):
            hashes, endings, lengths = tokens([r[-1] for r in block])
            known = v.common.find(hashes)
            is_common, has_own = known >= 0, (known >= 0) & (known < v.own)
            symbols = np.where(has_own, known, v.own + endings).astype(np.uint16)
            base = np.where(is_common, logs[known] if len(logs) else 0.0, 0.0)
            word = np.where(has_own, 0.0, base - norms[endings])
            ends = np.cumsum(lengths)
            for (*keys, _), a, b in zip(block, ends - lengths, ends):
                yield (*keys, b - a, int(is_common[a:b].sum()), float(base[a:b].sum()), float(word[a:b].sum()),
                       symbols[a:b].tobytes(), hashes[a:b][~is_common[a:b]].view(np.int64))

    return written(map_rows(docs, read, (
        "doc_id long, held_out boolean, n_tokens long, n_common long, base double, word double, "
        "symbols binary, rare array<long>"), rows=2_000).withColumn("row", F.monotonically_increasing_id()),
        "token-symbols")


@dataclass
class HiddenStates:
    """Probabilities of the first state, of moves and of symbols by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # symbols x states

    def log10(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The exact log10 probability of each sequence."""
        order = TimeMajor(lengths)
        seen = np.empty_like(symbols)
        seen[order.place] = symbols
        out = np.zeros(len(lengths))
        state = None
        for at in order.steps():
            n = at.stop - at.start
            state = (self.start if state is None else state[:n] @ self.move) * self.emit[seen[at]]
            scale = state.sum(axis=1)
            out[:n] += np.log10(scale)
            state /= scale[:, None]
        return out[order.rank]

    def expect(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, moves and symbols by state."""
        order = TimeMajor(lengths)
        seen = np.empty_like(symbols)
        seen[order.place] = symbols
        emitted, steps = self.emit[seen], order.steps()
        states = np.empty_like(emitted)
        state = None
        for at in steps:
            state = (self.start if state is None else state[:at.stop - at.start] @ self.move) * emitted[at]
            state /= state.sum(axis=1)[:, None]
            states[at] = state
        moves, after = np.zeros_like(self.move), None
        for at, following in zip(reversed(steps), [None, *reversed(steps[1:])]):
            ahead = np.ones((at.stop - at.start, len(self.start)), self.emit.dtype)
            if following is not None:
                n = following.stop - following.start
                to = emitted[following] * after
                ahead[:n] = to @ self.move.T
                norm = (states[at][:n] * ahead[:n]).sum(axis=1)[:, None]
                moves += (states[at][:n] / norm).T @ to * self.move
                ahead /= ahead.sum(axis=1)[:, None]
            after = ahead
            # `after` of this step must still see the states before they turn into shares.
            share_ = states[at] * ahead
            states[at] = share_ / share_.sum(axis=1)[:, None]
        emit = np.stack([np.bincount(seen, states[:, k], len(self.emit)) for k in range(len(self.start))], axis=1)
        return states[steps[0]].sum(axis=0), moves, emit


def train(texts: DataFrame, vocab: Vocabulary, states: int = 8, rounds: int = 6, seed: int = 7) -> HiddenStates:
    """Baum-Welch over all rows of `texts` (symbols), in stretches of 256 tokens."""
    rng = np.random.default_rng(seed)
    frequency = np.concatenate([vocab.counts[:vocab.own], vocab.shared_totals]) + 0.5
    emit = frequency[:, None] * np.exp(rng.normal(0, 0.5, (vocab.symbols, states)))
    model = HiddenStates(np.full(states, 1 / states, np.float32),
                         (np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)).astype(np.float32),
                         (emit / emit.sum(axis=0)).astype(np.float32))
    prior = frequency / frequency.sum()
    names = [f"s{k}" for k in range(states)]
    for _ in range(rounds):
        shared = share(texts.sparkSession, model)

        def expect(batches: Iterator[list]) -> Iterator[list]:
            total = np.zeros((1 + states + vocab_symbols, states))
            rows = ((s.as_py(),) for (column,) in batches for s in column)
            for block in blocks(rows, lambda r: 8 * len(r[0])):
                lengths = np.concatenate([[STRETCH] * (n // STRETCH) + [n % STRETCH] * (n % STRETCH > 0)
                                          for n in (len(r[0]) // 2 for r in block)]).astype(np.int64)
                start, move, emitted = shared.value.expect(
                    np.frombuffer(b"".join(r[0] for r in block), np.uint16), lengths)
                total += np.concatenate([start[None], move, emitted])
            used = np.flatnonzero(total.any(axis=1))
            yield [used, *total[used].T]

        vocab_symbols = vocab.symbols
        sums = (map_columns(texts.select("symbols"), expect, ", ".join(["part int", *(f"{n} double" for n in names)]))
                .groupBy("part").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
        total = np.zeros((1 + states + vocab.symbols, states))
        total[sums["part"]] = sums[names]
        start, move, emit = total[0] + 1, total[1:1 + states] + 1, total[1 + states:] + 5 * prior[:, None]
        model = HiddenStates(*(x.astype(np.float32) for x in (
            start / start.sum(), move / move.sum(axis=1)[:, None], emit / emit.sum(axis=0))))
    return model


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows of `docs` (doc_id, text) that aren't held out, and
    score all: doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score.

    Tokens are the words, A-Z lower-cased, and one end for each text, so a null
    or empty text has one token. base_score is that of single words with
    smoothed counts; score is the hidden Markov model's. Both are log10
    probabilities. Repeated rows are scored, and counted, each time. Without
    training rows all words are unknown and share what is left to them.
    """
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    words = count_words(docs.filter(~F.col("held_out")))
    vocab = vocabulary(words)
    read = read_tokens(docs, vocab)
    model = share(docs.sparkSession, train(read.filter(~F.col("held_out")), vocab))

    def forward(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in blocks(rows, lambda r: len(r[-1])):
            lengths = np.array([len(r[-1]) // 2 for r in block])
            symbols = np.frombuffer(b"".join(r[-1] for r in block), np.uint16)
            for (*keys, _), value in zip(block, model.value.log10(symbols, lengths)):
                yield *keys, float(value)

    kept = ["row", "doc_id", "held_out", "n_tokens", "n_common", "base", "word"]
    scored = map_rows(read.select(*kept, "symbols"), forward, (
        "row long, doc_id long, held_out boolean, n_tokens long, n_common long, base double, word double, "
        "hidden double"))
    rare = (read.select("row", F.explode("rare").alias("word")).join(words.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("n_found"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("found")))
    found = F.coalesce("found", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        F.lit(vocab.total).cast("long").alias("train_tokens"),
        (F.col("base") + found - F.col("n_tokens") * vocab.base_norm()).alias("base_score"),
        (F.col("hidden") + F.col("word") + found).alias("score"))
