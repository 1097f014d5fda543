"""Scores of texts under an n-gram language model of the corpus.

The model is a trie of three levels: words, the words that follow each of them, and the
words that follow each such pair. It is split by first word over shards. A shard counts what
the training texts of all blocks hold, stores its part of the trie in Elias-Fano form with
quantised smoothed probabilities, and looks up every word, pair and triple that any block
asks about. A word is searched only among those that follow its context.

Smoothing is interpolated absolute discounting. A word that follows context ``v``, which is
one word or two, has

    P(w | v) = max(c(v w) - D, 0) / c(v) + D * t(v) / c(v) * P(w | v without its first word)

with ``t(v)`` the number of different words seen after ``v``. D is the same for all contexts,
so scores don't depend on how the model is split. ``P(w)`` is discounted by how many words
the corpus holds once and twice; what this sets free is the probability of a word that
training has not seen. The probabilities of all known words and "an unseen word" add up to one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField

from ledgerloom.llm import blocks
from ledgerloom.llm.elias_fano import EliasFano, mapped
from ledgerloom.llm.textarrays import distinct, find_words, slices

# Marks before the first and after the last word of a text.
BEGIN, END = np.uint64(0x0123456789ABCDEF), np.uint64(0xFEDCBA9876543210)

GRAM_DISCOUNT = 0.75
STEPS = 4000  # quantisation steps of a factor of ten
NEVER = np.uint16(65535)

# The words after one context are told apart by the first 32 bits of their hash.
_FOLLOWER_SHIFT = np.uint64(32)

# Compressed questions that are looked up at a time.
_LOOK_UP_BYTES = 4 << 20


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """16-bit codes of probabilities, exact to 0.03 percent; zero stays zero."""
    with np.errstate(divide="ignore"):
        codes = np.minimum(-np.log10(probabilities) * STEPS, 65535)
    return np.rint(codes).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    """The probabilities behind the codes."""
    return np.where(codes == NEVER, 0.0, 10.0 ** (-codes.astype(np.float64) / STEPS))


def discount(ones: int, twos: int) -> float:
    """The share of a count to set free, from how many things were seen once and twice."""
    return min(0.99, max(0.05, ones / max(1, ones + 2 * twos)))


class _Tokens:
    """The tokens of a block, and its distinct words, pairs and triples in order of their hashes.

    A triple is a pair and the word after it. The first token of a text ends no triple.
    """

    def __init__(self, table: pa.Table, text_column: str, learn_column: str):
        words = find_words(table[text_column], lower=True)
        texts = len(words.first) - 1
        self.first = words.first + np.arange(texts + 1)  # with one end for each text
        tokens = np.insert(words.hashes, words.first[1:], END)
        self.keys, place = distinct(np.concatenate([tokens, [BEGIN]]))
        self.word, begin = place[:-1], place[-1]
        self.before = np.concatenate([[begin], self.word[:-1]])
        self.before[self.first[:-1]] = begin
        learn = np.repeat(table[learn_column].fill_null(False).to_numpy(zero_copy_only=False), np.diff(self.first))
        size = len(self.keys)
        self.counts = np.bincount(self.word[learn], minlength=size).astype(np.uint32)
        self.pairs, self.pair = distinct((self.before * size + self.word).astype(np.uint64))
        self.pair_counts = np.bincount(self.pair[learn], minlength=len(self.pairs)).astype(np.uint32)
        later = np.ones(len(self.word), dtype=bool)
        later[self.first[:-1]] = False
        self.later = np.flatnonzero(later)
        self.triples, self.triple = distinct((self.pair[self.later - 1] * size + self.word[self.later]).astype(np.uint64))
        self.triple_counts = np.bincount(self.triple[learn[self.later]], minlength=len(self.triples)).astype(np.uint32)

    def _followers(self, grams: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many grams each context has, where they start, and the shortened hash of each last word."""
        context, follower = np.divmod(grams.astype(np.int64), len(self.keys))
        runs = np.bincount(context, minlength=contexts).astype(np.uint32)
        return runs, np.concatenate([[0], np.cumsum(runs, dtype=np.int64)]), (self.keys[follower] >> _FOLLOWER_SHIFT).astype(np.uint32)

    def questions(self, shards: int) -> list[bytes]:
        runs, at, follower = self._followers(self.pairs, len(self.keys))
        triple_runs, triple_at, last = self._followers(self.triples, len(self.pairs))
        cut = blocks.shard_bounds(self.keys, shards)
        questions = []
        for i, j in zip(cut[:-1], cut[1:], strict=True):
            pairs = slice(at[i], at[j])
            triples = slice(triple_at[at[i]], triple_at[at[j]])
            questions.append(blocks.squeeze_sorted(
                self.keys[i:j], self.counts[i:j], runs[i:j], follower[pairs], self.pair_counts[pairs],
                triple_runs[pairs], last[triples], self.triple_counts[triples],
            ))
        return questions


class _Level:
    """All grams of one length: the last word of each, in order of context and word.

    Pointers tell where the grams of each context start. Word hashes begin anew in each
    context; stored on top of the last one of the context before, they never fall.
    """

    def __init__(self, grams: np.ndarray, times: np.ndarray, contexts: int):
        context, word = np.divmod(grams.astype(np.int64), 1 << 32)
        bounds = np.searchsorted(context, np.arange(contexts + 1))
        kinds = np.diff(bounds)
        last = np.zeros(contexts, np.int64)
        last[kinds > 0] = word[bounds[1:][kinds > 0] - 1]
        self.pointers = EliasFano(bounds)
        self.words = EliasFano(word + (np.cumsum(last) - last)[context])
        events = np.bincount(context, times, minlength=contexts)
        self.direct = mapped(quantise((times - GRAM_DISCOUNT) / events[context]))
        # a context that training never saw leaves all to the shorter one
        self.backoff = mapped(quantise(np.where(events > 0, GRAM_DISCOUNT * kinds / np.maximum(events, 1), 1.0)))

    def look_up(self, context: np.ndarray, runs: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each gram (-1: never seen) and the code of its own share of probability.

        Each context (-1: never seen) goes with a run of words that are looked for after it.
        """
        places, codes = np.full(len(word), -1), np.full(len(word), NEVER)
        if not self.words.n:
            return places, codes
        asked = np.flatnonzero(np.repeat(context >= 0, runs))
        runs, context = runs[context >= 0], context[context >= 0]
        start, stop = (self.pointers.at(context + k).astype(np.int64) for k in (0, 1))
        base = np.where(start > 0, self.words.at(np.maximum(start - 1, 0)), np.uint64(0))
        base, start, stop = (np.repeat(x, runs) for x in (base, start, stop))
        place, found = self.words.successor(word[asked] + base, start, stop)
        places[asked[found]] = place[found]
        codes[asked[found]] = self.direct[place[found]]
        return places, codes


def _join(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (context.astype(np.uint64) << np.uint64(32)) | word


class _Trie:
    """One shard of the model: words, the words after each, and the words after those."""

    def __init__(self, asked: list[list[np.ndarray]]):
        keys, counts, runs, follower, seen, triple_runs, last, triple_seen = (np.concatenate(x) for x in zip(*asked, strict=True))
        vocabulary, place = distinct(keys)
        totals = np.bincount(place, counts).astype(np.int64)
        self.statistics = np.array([totals.sum(), (totals > 0).sum(), (totals == 1).sum(), (totals == 2).sum()], np.int64)
        self.vocabulary, self.totals = EliasFano(vocabulary), mapped(totals.astype(np.uint32))

        learned, triple_learned = np.flatnonzero(seen), np.flatnonzero(triple_seen)
        pairs, pair = distinct(_join(np.repeat(place, runs)[learned], follower[learned]))
        self.pairs = _Level(pairs, np.bincount(pair, seen[learned]), len(vocabulary))
        # the pair that a learned triple begins with was learned from the same text
        place = np.zeros(len(seen), np.int64)
        place[learned] = pair
        triples, triple = distinct(_join(np.repeat(place, triple_runs)[triple_learned], last[triple_learned]))
        self.triples = _Level(triples, np.bincount(triple, triple_seen[triple_learned]), len(pairs))

    def look_up(self, asked: list[list[np.ndarray]]) -> list[bytes]:
        """A reply to each question; all are looked up together, as small ones are many."""
        keys, _, runs, follower, _, triple_runs, last, _ = (np.concatenate(x) for x in zip(*asked, strict=True))
        place, _ = self.vocabulary.successor(keys)
        pair, direct = self.pairs.look_up(place, runs, follower)
        backoff = np.zeros(len(pair), np.uint16)
        backoff[pair >= 0] = self.triples.backoff[pair[pair >= 0]]
        _, triple_direct = self.triples.look_up(pair, triple_runs, last)
        ends = [np.cumsum([len(question[k]) for question in asked])[:-1] for k in (0, 3, 6)]
        found = (self.totals[place], ends[0]), (self.pairs.backoff[place], ends[0]), (direct, ends[1]), (backoff, ends[1]), (triple_direct, ends[2])
        return [blocks.squeeze(*parts, self.statistics) for parts in zip(*(np.split(*f) for f in found), strict=True)]


def _answer(questions: list[bytes]) -> list[bytes]:
    trie = _Trie([blocks.expand_sorted(q) for q in questions])
    bounds = np.cumsum([0, *map(len, questions)])
    replies = []
    for i, j in slices(bounds, _LOOK_UP_BYTES):
        replies += trie.look_up([blocks.expand_sorted(q) for q in questions[i:j]])
    return replies


def score_texts(docs: DataFrame, learn_column: str, text_column: str = "text") -> DataFrame:
    """Documents with the log10 probability of their whole text.

    The model learns from the rows where the boolean ``learn_column`` is true. Tokens are
    the words of the text with A to Z in lower case, then one end of text. Added columns:
    ``n_tokens``; ``n_known``, those of a kind seen in training; ``train_tokens``, all
    tokens of training; ``base_score``, the log10 probability under single words with one
    added to each count; and ``score``, that of the model. Columns of these names are
    replaced, others stay.

    A null or blank text is just its end. A null in ``learn_column`` is false. Repeated
    rows count as often as they occur.
    """
    schema = blocks.with_fields(
        docs.schema, *(StructField(name, LongType()) for name in ("n_tokens", "n_known", "train_tokens")),
        StructField("base_score", DoubleType()), StructField("score", DoubleType()),
    )

    def ask(table: pa.Table, shards: int) -> list[bytes]:
        return _Tokens(table, text_column, learn_column).questions(shards)

    def finish(table: pa.Table, answers: list[bytes]) -> pa.Table:
        own = _Tokens(table, text_column, learn_column)
        counts, backoff, direct, pair_backoff, triple_direct, statistics = zip(*map(blocks.expand, answers), strict=True)
        tokens, kinds, ones, twos = np.sum(statistics, axis=0).tolist()
        counts = np.concatenate(counts).astype(np.float64)
        free = discount(ones, twos)
        single = np.where(counts > 0, counts - free, free * kinds) / max(1, tokens)
        if not kinds:
            single[:] = 1.0
        chance = restore(np.concatenate(direct))[own.pair]
        chance += restore(np.concatenate(backoff))[own.before] * single[own.word]
        chance[own.later] *= restore(np.concatenate(pair_backoff))[own.pair[own.later - 1]]
        chance[own.later] += restore(np.concatenate(triple_direct))[own.triple]
        base = np.log10((counts + 1) / (tokens + kinds + 1))
        total = lambda values: np.add.reduceat(values, own.first[:-1])
        return blocks.with_arrays(
            table, schema, n_tokens=pa.array(np.diff(own.first), pa.int64()),
            n_known=pa.array(total((counts > 0)[own.word].astype(np.int64))),
            train_tokens=pa.array(np.full(table.num_rows, tokens, np.int64)),
            base_score=pa.array(total(base[own.word])), score=pa.array(total(np.log10(chance))),
        )

    packed = blocks.pack(docs, text_column)
    return blocks.resolve(packed, blocks.consult(packed, ask, _answer), finish, schema)
