"""A model of text: what follows in many contexts, mixed bit by bit.

The bytes of a text are split into binary decisions by a Huffman code, so that frequent letters take
few. For every decision, six predictors say how often either way was taken in their context: the last
one, two, three, four or six bytes, which run on across words, or the word so far.

A context and the byte that follows make a *pair*, a 64-bit number: the predictor, the context and
the byte. The bytes of a context are held as they are, the word so far as a hash of 53 bits of its last
six letters and of a hash of 8 bits of those before. All six pairs of a byte follow from one number, its
*key*, and so does its probability: each different key is worked out once. How often a corpus takes
either way at a pair's decisions is held in a byte for each, its *state*.

The predictions are mixed in the logistic domain. Which set of weights is used depends on how much
the two longest contexts have seen. The weights are learned online, with the place at hand taken out
of the counts: so they learn what to trust in new text. An adaptive probability map then corrects the
mixed probability by what came true at that probability.
"""

from __future__ import annotations

from collections.abc import Iterator
import heapq

import numpy as np
import pyarrow as pa

BYTES_BACK = (6, 4, 3, 2, 1)
CONTEXTS = len(BYTES_BACK) + 1
#: Bytes of text that are worked on at once; their arrays stay in the processor's cache.
PORTION = 4_000
SPACE = 32
#: Counts that a state tells apart.
LEVELS = np.array([0, 1, 2, 3, 4, 6, 8, 12, 20, 40, 100, 300, 1_000, 4_000, 20_000, 100_000])
_GATES = 8 * 8
_STEPS = 33
_PRIOR = 0.4
_WORD = np.uint64(len(BYTES_BACK))
#: By number of bytes: the bits of a key that hold so many of the last bytes.
_FIRST = [(1 << 64) - (1 << 64 - 8 * back) for back in range(7)]


def huffman_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A binary code for the 256 bytes: first decision and number of decisions of each, and all of them.

    A decision is the number of its inner node in the code tree, doubled, plus the way taken.
    """
    heap = [(int(n) + 1, byte) for byte, n in enumerate(counts)]
    heapq.heapify(heap)
    above = {}
    for node in range(256, 511):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[left], above[right] = (node, 0), (node, 1)
        heapq.heappush(heap, (a + b, node))
    paths = []
    for byte in range(256):
        path, node = [], byte
        while node in above:
            node, way = above[node]
            path.append(2 * (node - 256) + way)
        paths.append(path[::-1])
    lengths = np.array([len(p) for p in paths])
    return np.cumsum(lengths) - lengths, lengths, np.array([d for p in paths for d in p], np.int64)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash. Every bit depends on all bits of ``x``, so that sums of hashes tell their parts apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its size, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, sorted, and which of them stands at each place."""
    coded = pa.array(keys).dictionary_encode()
    found, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    order = np.argsort(found)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return found[order], rank[which]


def _words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and their sizes. The end of a text is a word without letters."""
    ends = np.flatnonzero(text == SPACE)
    begins = np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
    return begins, ends - begins


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, the last of them on top; nothing is copied."""
    return np.lib.stride_tricks.as_strided(text[:8].view(np.uint64), (len(text) - 7,), (1,))


def word_keys(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in their order."""
    begins, sizes = _words(text)
    eights = _eights(np.concatenate([text, np.zeros(8, np.uint8)]))
    keys, own = scrambled(sizes.astype(np.uint64) + np.uint64(1)), np.flatnonzero(sizes)
    done = 0
    while len(own):
        over = np.maximum(8 - (sizes[own] - done), 0).astype(np.uint64) * np.uint64(8)
        keys[own] = scrambled(keys[own] ^ (eights[begins[own] + done] << over)) + np.uint64(done)
        done += 8
        own = own[sizes[own] > done]
    return keys


def place_keys(text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All that the predictors look at, for each byte of some texts, as one number.

    From the top: the last six bytes, the nearest one first; a hash of the letters that the word so far
    has before these; the byte itself. ``text`` has the bytes of all texts, ``sizes`` says how many
    belong to each. No context reaches into the text before: a text has one space before it.
    """
    eights = _eights(np.concatenate([np.full(7, SPACE, np.uint8), text]))
    keys = eights << np.uint64(8)
    keys &= np.uint64(0xFFFFFFFFFFFF0000)
    keys |= text
    starts = np.cumsum(sizes) - sizes
    for back in range(5):
        keys[starts[sizes > back] + back] &= np.uint64(_FIRST[back + 1] | 255)
    begins, letters = _words(text)
    begins, more = begins[letters > 6], letters[letters > 6] - 6
    early = ranges(begins, more)
    at = ranges(np.zeros(len(more), np.int64), more)
    sums = np.cumsum(scrambled(text[early].astype(np.uint64) + np.uint64(1) + (at.astype(np.uint64) << np.uint64(9))), dtype=np.uint64)
    before = np.concatenate([np.zeros(1, np.uint64), sums])[np.cumsum(more) - more]
    keys[early + 7] |= scrambled(sums - np.repeat(before, more)) >> np.uint64(56) << np.uint64(8)
    return keys


def key_pairs(keys: np.ndarray) -> list[np.ndarray]:
    """The pair that each key makes with each context.

    A word so far of one letter or none is the same context as the last two bytes or the last one.
    """
    byte = keys & np.uint64(255)
    pairs = [np.uint64(number << 61) | keys >> np.uint64(64 - 8 * back) << np.uint64(8) | byte for number, back in enumerate(BYTES_BACK)]
    word = keys ^ byte
    for back in range(6, 2, -1):
        word = np.where(keys >> np.uint64(64 - 8 * back) & np.uint64(255) == SPACE, keys & np.uint64(_FIRST[back]), word)
    word = scrambled(word) >> np.uint64(11) << np.uint64(8) | byte | _WORD << np.uint64(61)
    for back in (2, 1):
        word = np.where(keys >> np.uint64(64 - 8 * back) & np.uint64(255) == SPACE, pairs[BYTES_BACK.index(back)], word)
    return [*pairs, word]


def text_pairs(text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different pairs in some texts, sorted, and which of them each byte makes with each context."""
    pairs, which = distinct(np.concatenate(key_pairs(place_keys(text, sizes))))
    return pairs, np.split(which, CONTEXTS)


def is_short(pairs: np.ndarray) -> np.ndarray:
    """Which pairs have a context of one or two bytes."""
    number = pairs >> np.uint64(61)
    return (number == BYTES_BACK.index(2)) | (number == BYTES_BACK.index(1))


def _by_context(pairs: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of pairs by context, then by the rank of their byte, and the number of each pair's context.

    Equal contexts must stand together.
    """
    context = np.cumsum(np.diff(pairs >> np.uint64(8), prepend=~pairs[:1] >> np.uint64(8)) != 0).astype(np.uint64)
    mixed = context << np.uint64(36) | rank[pairs & np.uint64(255)] << np.uint64(28) | np.arange(len(pairs), dtype=np.uint64)
    mixed.sort()  # much faster than to sort their places
    return (mixed & np.uint64((1 << 28) - 1)).astype(np.int64), context.astype(np.int64)


def _numbered(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs, and which of them stands at each place. Equal contexts must stand together."""
    order, _ = _by_context(pairs, np.arange(256, dtype=np.uint64))
    ordered = pairs[order]
    new = np.diff(ordered, prepend=~ordered[:1]) != 0
    which = np.empty(len(pairs), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], which


def counted_pairs(keys: np.ndarray, times: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The different pairs of sorted keys, their counts, and which of them each key makes with each context.

    ``times`` says how often a corpus has each key. ``short`` has all short pairs of the corpus, sorted, and their counts.
    """
    found, counts, places, held = [short[0]], [short[1]], [], len(short[0])
    for pairs in key_pairs(keys):
        few, place = is_short(pairs), np.empty(len(keys), np.int64)
        place[few] = np.searchsorted(short[0], pairs[few])
        own, place[~few] = _numbered(pairs[~few])
        found.append(own)
        counts.append(np.bincount(place[~few], times[~few], len(own)).astype(np.int64))
        place[~few] += held
        held += len(own)
        places.append(place)
    return np.concatenate(found), np.concatenate(counts), places


def pair_states(pairs: np.ndarray, counts: np.ndarray, code: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The states of the decisions of different pairs, and how many decisions each pair has.

    All pairs of a context that the corpus holds must be there, and stand together.
    """
    begins, lengths, taken = code
    ways = [tuple(taken[b : b + n] & 1) for b, n in zip(begins, lengths)]
    rank = np.empty(256, np.uint64)
    rank[sorted(range(256), key=ways.__getitem__)] = np.arange(256)  # the bytes below a node of the code tree stand together
    order, context = _by_context(pairs, rank)
    byte, context, counts = (pairs[order] & np.uint64(255)).astype(np.int64), context[order] << 9, counts[order]
    size = lengths[(pairs & np.uint64(255)).astype(np.int64)]
    states, first, step = np.empty(size.sum(), np.uint8), (np.cumsum(size) - size)[order], 0
    while len(byte):
        way = context | taken[begins[byte] + step]
        new = np.flatnonzero(np.diff(way, prepend=~way[:1]))
        total, node = np.add.reduceat(counts, new), way[new] >> 1
        both, other = node[1:] == node[:-1], np.zeros(len(new), np.int64)
        other[:-1] += total[1:] * both
        other[1:] += total[:-1] * both
        level = lambda n: np.searchsorted(LEVELS, n, "right") - 1
        states[first + step] = np.repeat((level(total) << 4 | level(other)).astype(np.uint8), np.diff(new, append=len(way)))
        step += 1
        more = lengths[byte] > step
        byte, context, counts, first = byte[more], context[more], counts[more], first[more]
    return states, size


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _predictions(own: int) -> tuple[np.ndarray, np.ndarray]:
    """By state: the log odds of the way taken, and how much was seen, in eight levels, without ``own`` places."""
    taken, other = np.maximum(np.repeat(LEVELS, 16) - own, 0), np.tile(LEVELS, 16)
    return np.log((taken + _PRIOR) / (other + _PRIOR)), (np.minimum(np.log2(taken + other + 1), 14) / 2).astype(np.int64)


class TextModel:
    """Weights and a probability map, to give bytes a probability by the states of their pairs."""

    def __init__(self, code: tuple):
        self.code = code
        self.weights = np.full((CONTEXTS, _GATES), 0.3)
        self.map = np.tile(_logistic(np.linspace(-12, 12, _STEPS)), (_GATES, 1))
        odds, seen = zip(_predictions(0), _predictions(1))
        self.odds, self.seen = np.concatenate(odds), np.concatenate(seen)

    def _mixed(self, text: np.ndarray, learned: np.ndarray, places: list[np.ndarray], first: np.ndarray, states: np.ndarray, portion: int) -> Iterator[tuple]:
        """Portions of decisions: their bytes, the way taken, each context's odds, the gate, and the mixed odds of the way."""
        begins, lengths, taken = self.code
        for begin in range(0, len(text), portion):
            part = slice(begin, begin + portion)
            size = lengths[text[part]]
            step = ranges(np.zeros(len(size), np.int64), size)
            way = taken[np.repeat(begins[text[part]], size) + step] & 1
            own = np.repeat(learned[part].astype(np.int64) << 8, size)
            state = [states[np.repeat(first[p[part]], size) + step] + own for p in places]
            gate = 8 * self.seen[state[0]] + self.seen[state[-1]]
            odds = [self.odds[s] for s in state]
            mixed = np.clip(sum(w[gate] * o for w, o in zip(self.weights, odds)), -12, 12)
            yield np.repeat(np.arange(begin, begin + len(size)), size), way, odds, gate, mixed

    @staticmethod
    def _cell(way: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        return np.rint((np.where(way == 1, mixed, -mixed) + 12) / 24 * (_STEPS - 1)).astype(np.int64)

    def learn(self, times: np.ndarray, *seen: np.ndarray, rate: float = 0.02) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Learn the weights from known bytes, each of which occurs so many times.

        Returns the weights, what came true, and how often, by gate and probability.
        """
        hits, total = np.zeros((_GATES, _STEPS)), np.zeros((_GATES, _STEPS))
        for at, way, odds, gate, mixed in self._mixed(*seen, portion=1_000):
            often = times[at]
            error, share = often * (1 - _logistic(mixed)), np.maximum(np.bincount(gate, often, _GATES), 20)
            for weight, o in zip(self.weights, odds):
                weight += rate * np.bincount(gate, error * o, _GATES) / share
            if 2 * at[-1] + 2 >= len(seen[0]):
                cell = gate * _STEPS + self._cell(way, mixed)
                hits += np.bincount(cell, way * often, hits.size).reshape(hits.shape)
                total += np.bincount(cell, often, hits.size).reshape(hits.shape)
        return self.weights, hits, total

    def settle(self, weights: np.ndarray, hits: np.ndarray, total: np.ndarray) -> None:
        """Take over what was learned."""
        self.weights, self.map = weights, (hits + 20 * self.map) / (total + 20)

    def log10_probability(self, *seen: np.ndarray) -> np.ndarray:
        """The base-10 logarithm of each byte's probability after what stands before it.

        Takes the bytes, whether the corpus counts hold them, the pair of each with each context, and
        the first state of each pair among all states.
        """
        found = [np.zeros(0)]
        for at, way, _, gate, mixed in self._mixed(*seen, portion=PORTION):
            yes = self.map[gate, self._cell(way, mixed)]
            true = np.clip((_logistic(mixed) + np.where(way == 1, yes, 1 - yes)) / 2, 1e-6, 1 - 1e-6)
            found.append(np.bincount(at - at[0], np.log10(true)))
        return np.concatenate(found)
