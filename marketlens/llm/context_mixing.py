"""Log-probability of texts under a bit predictor that mixes several contexts.

A text is a sequence of words and an end.  A word is coded byte by byte, each
byte bit by bit, with a terminating line feed.  Four predictors look up how
often a bit was 0 and 1 after the same 2, 3, 5 or 14 bytes of the word (hashed
into tables of fixed size).  Their log-odds are added with weights chosen by a
gate (the bit's position, and how often the longest context was seen), and the
mixed probability is refined by what really followed such probabilities before.

A fifth predictor knows the word before: it counts what followed the same
beginning of a word after the same previous word.  Its counts outweigh the
others' prediction the more often it has seen that context, and where it has
not, theirs stands alone.

One more bit stands before each line: whether it repeats a line of the training
texts as a whole.  Its probability is the share of training lines that recur.

What the first four predict depends on the word alone, so they learn and score
distinct words, which Spark gathers from all documents.  Blocks of documents
keep their words as numbers; the distinct words of a block come back with their
counts and scores.  There each distinct pair of neighbouring words is followed
for as long as the fifth predictor knows its context.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import stored
from marketlens.session import ship_package

#: Bytes of history and binary logarithm of the table size of each predictor.
ORDERS = ((2, 18), (3, 20), (5, 21), (14, 22))
#: Occurrences from which a block counts a beginning after a previous word, most of these in the model, and parts of their keys.
LEAST, KEPT, RANGES = 8, 1 << 21, 1 << 8
#: Occurrences that the prediction without the previous word weighs.
OTHERS = 3.0
#: Neighbouring words of the sorted words of a block, their bytes, and tokens, whose pairs are followed together at most.
PART, PART_BYTES, TOGETHER = 20_000, 1 << 20, 500_000
#: Tokens whose words form one block, and distinct words that one learner reads.
BLOCK_TOKENS, LEARNER_WORDS = 5_000_000, 500_000
#: Slots of a count table that are shuffled together.
SLICE = 1 << 16
#: Bytes up to which equal beginnings of neighbouring words are handled once.
SHARED = 24
#: Classes of how often the longest context was seen, and of mixed log-odds.
SEEN, BINS = 18, 33
END = b"\n"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bits(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Bytes of the words with terminators, and their hashed history for each order.

    What follows a beginning depends on it alone, so one that neighbouring
    words share is returned once; sorted words share most.  Two more arrays
    tell the word of every byte before that, and its place among the bytes
    returned.
    """
    flat = np.frombuffer(b"".join(w + END for w in words), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    history, out = np.zeros(len(flat), np.uint64), {}
    for back in range(1, ORDERS[-1][0] + 1):
        earlier = np.zeros(len(flat), np.uint64)
        earlier[back:] = flat[:-back] + np.uint64(1)
        earlier[place < back] = 0
        history = history * np.uint64(257) + earlier
        if any(back == order for order, _ in ORDERS):
            out[back] = history * _MIX

    head = np.flatnonzero(place < SHARED)
    begins = np.zeros((len(words), SHARED), np.uint8)
    begins[owner[head], place[head]] = flat[head]
    first = np.repeat(np.arange(len(words))[:, None], SHARED, axis=1)
    first[1:][np.logical_and.accumulate(begins[1:] == begins[:-1], axis=1)] = 0
    first = np.maximum.accumulate(first, axis=0)
    stands = np.arange(len(flat))
    stands[head] = (np.cumsum(lengths) - lengths)[first[owner[head], place[head]]] + place[head]
    kept = stands == np.arange(len(flat))
    return flat[kept], owner, (np.cumsum(kept) - 1)[stands], [out[order][kept] for order, _ in ORDERS]


def _events(flat: np.ndarray, histories: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For each of the eight bits of the bytes: its position, its value, and its slot in each table."""
    for bit in range(8):
        node = (np.uint64(1) << np.uint64(bit)) | (flat >> np.uint64(8 - bit))
        value = ((flat >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int64)
        slots = [(((h ^ node) * _MIX) >> np.uint64(64 - size)).astype(np.int64) for h, (_, size) in zip(histories, ORDERS)]
        yield bit, value, slots


def _slices(k: int, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(table), SLICE):
        part = table[at : at + SLICE].astype(np.float32)
        if part.any():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([at]), pa.array([part.tobytes()])], names=["k", "at", "counts"])


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = [np.zeros(2 << size, np.float64) for _, size in ORDERS]
    for words, counts in _pieces(batches):
        flat, owner, node, histories = _bits(words)
        weight = np.bincount(node, counts[owner])
        for _, value, slots in _events(flat, histories):
            for table, at in zip(tables, slots):
                np.add.at(table, 2 * at + value, weight)
    for k, table in enumerate(tables):
        yield from _slices(k, table)


def _add_slices(keys: tuple, slices: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in slices["counts"])
    return pa.table({"k": [keys[0].as_py()], "at": [keys[1].as_py()], "counts": [total.astype(np.float32).tobytes()]})


def _pieces(batches: Iterator[pa.RecordBatch], size: int = 4_000, most: int = 1 << 20) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words with their counts, ``size`` at a time, or fewer where these have more than ``most`` bytes."""
    for batch in batches:
        words, counts = batch.column("word").to_pylist(), batch.column("c").to_numpy(zero_copy_only=False).astype(np.float32)
        at = 0
        while at < len(words):
            piece = words[at : at + size]
            while len(piece) > 1 and sum(map(len, piece)) > most:
                piece = piece[: len(piece) // 2]
            yield [b"" if w == END else w for w in piece], counts[at : at + len(piece)]
            at += len(piece)


class Mixer:
    """Gated weights over the predictors' log-odds and the map that refines the result."""

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables
        self.weights = np.full((len(ORDERS), 8 * SEEN), 0.3)
        self.map = np.zeros((8 * SEEN * BINS, 2))

    def _inputs(self, bit: int, slots: list[np.ndarray], left_out: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        odds = np.empty((len(ORDERS), len(slots[0])), np.float32)
        for k, (table, at) in enumerate(zip(self.tables, slots)):
            both = table[at]
            if left_out is not None:
                both[np.arange(len(at)), left_out] -= 1
                np.maximum(both, 0, out=both)
            both += np.float32(0.02)
            odds[k] = np.log(both[:, 1] / both[:, 0])
        seen = np.minimum(np.log2(both[:, 0] + both[:, 1] + np.float32(0.96)).astype(np.int64), SEEN - 1)
        return odds, bit * SEEN + seen

    def _mix(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        mixed = sum(row * w[gate] for row, w in zip(odds, self.weights.astype(np.float32)))
        return np.clip(mixed, -12, 12)

    @staticmethod
    def _bin(gate: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        return gate * BINS + np.rint((mixed + 12) * (BINS - 1) / 24).astype(np.int64)

    def learn(self, words: list[bytes], counts: np.ndarray, rate: float) -> None:
        """One online step; an occurrence is predicted from the counts of all others."""
        order = sorted(range(len(words)), key=words.__getitem__)
        flat, owner, node, histories = _bits([words[i] for i in order])
        weight = np.bincount(node, counts[order][owner])
        for bit, value, slots in _events(flat, histories):
            odds, gate = self._inputs(bit, slots, value)
            mixed = self._mix(odds, gate)
            self.map += np.bincount(2 * self._bin(gate, mixed) + value, weight, self.map.size).reshape(-1, 2)
            error = weight * (value.astype(np.float32) - 1 / (1 + np.exp(-mixed)))
            mass = np.bincount(gate, weight, 8 * SEEN) + 2_000
            for row, w in zip(odds, self.weights):
                w += rate * np.bincount(gate, error * row, len(w)) / mass

    def predict(self, flat: np.ndarray, histories: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each of the eight bits of the bytes: its position, its value, and the probability that it is 1."""
        seen = self.map.sum(1)
        after, trust = (self.map[:, 1] / np.maximum(seen, 1)).astype(np.float32), (seen / (2 * seen + 40)).astype(np.float32)
        for bit, value, slots in _events(flat, histories):
            odds, gate = self._inputs(bit, slots, None)
            mixed = self._mix(odds, gate)
            one = 1 / (1 + np.exp(-mixed))
            known = self._bin(gate, mixed)
            yield bit, value, np.clip(one + trust[known] * (after[known] - one), 1e-6, 1 - 1e-6)

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word."""
        flat, owner, node, histories = _bits(words)
        total = np.zeros(len(flat))
        for _, value, one in self.predict(flat, histories):
            total += np.log10(np.where(value == 1, one, 1 - one))
        return np.bincount(owner, total[node], len(words))


def _keys(contexts: np.ndarray, more: np.ndarray | int) -> np.ndarray:
    """40 bits that name a previous word and a beginning of the next."""
    mixed = (contexts ^ np.asarray(more, np.uint64)) * _MIX
    return ((mixed ^ (mixed >> np.uint64(32))) * _MIX) >> np.uint64(24)


class Pairs:
    """Distinct pairs of neighbouring words, followed byte by byte through their second words.

    ``tokens`` are places in ``words``.  Every text has an end, which thus also
    stands before the first word of the next text.
    """

    def __init__(self, words: pa.Array, tokens: np.ndarray):
        self.words, self.tokens, self.previous = words, tokens, np.roll(tokens, 1)

    def hashes(self, places: np.ndarray) -> np.ndarray:
        out = np.empty(len(places), np.uint64)
        for at in range(0, len(places), 50_000):
            found = self.words.take(pa.array(places[at : at + 50_000])).to_pylist()
            out[at : at + len(found)] = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
        return out

    def parts(self, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words that neighbour each other when sorted, their ranks from 0, and the tokens among them that follow a word with a ``place``."""
        order = pc.array_sort_indices(self.words).to_numpy()
        lengths = pc.fill_null(pc.binary_length(self.words), 0).to_numpy().astype(np.int64)[order] + 1
        before, group = np.cumsum(lengths) - lengths, np.arange(len(order)) // PART
        long = (before - before[group * PART]) // PART_BYTES  # 0 for words of usual length
        part = np.cumsum(np.diff(group, prepend=0) + np.diff(long, prepend=0) != 0, dtype=np.int32)
        of_word, rank = np.empty_like(part), np.empty_like(part)
        of_word[order] = part
        starts = np.searchsorted(part, np.arange(part[-1] + 2))
        rank[order] = np.arange(len(part)) - starts[part]
        of_token = of_word[self.tokens]
        of_token[place[self.previous] < 0] = -1
        for k, (start, end) in enumerate(zip(starts, starts[1:])):
            chosen = np.flatnonzero(of_token == k)
            if len(chosen):
                yield order[start:end], rank, chosen

    def follow(self, roots: np.ndarray, visit: Callable[..., np.ndarray], most: int | None = None) -> None:
        """Go through the pairs whose first word is one of ``roots``; ``visit`` tells which are followed further.

        Pairs that agree in the first word and in a beginning of the second are
        one up to there.  ``visit`` gets the places of the next bytes among
        those of the part, the keys of the beginnings with them, the pairs, and
        where in these each byte's pairs start.  Pairs are gathered from all
        tokens of a part of the words, or from ``most`` of them at a time.
        """
        place = np.full(len(self.words), -1, np.int32)
        place[roots] = np.arange(len(roots))
        hashes = self.hashes(roots)
        for words, rank, chosen in self.parts(place):
            part = [b"" if w is None or w == END else w for w in self.words.take(pa.array(words)).to_pylist()]
            self.flat, owner, node, self.histories = _bits(part)
            ends = np.append(np.cumsum(np.bincount(owner, minlength=len(part))), 0)
            self.alone = np.full(len(self.flat), np.nan)
            for tokens in np.split(chosen, range(most, len(chosen), most)) if most else [chosen]:
                keys = place[self.previous[tokens]].astype(np.int64) * len(part) + rank[self.tokens[tokens]]
                keys, *where, self.counts = np.unique(keys, return_inverse=most is not None, return_counts=True)
                self.root, after = np.divmod(keys, len(part))
                self.start()
                pairs, depth, at = np.arange(len(keys)), 0, ends[after - 1]
                while len(pairs):
                    before, places = self.root[pairs], node[at]
                    new = np.ones(len(pairs), bool)
                    new[1:] = (places[1:] != places[:-1]) | (before[1:] != before[:-1])
                    heads, depth = np.flatnonzero(new), depth + 1
                    places = places[heads]
                    names = _keys(self.histories[-1][places] ^ hashes[before[heads]], self.flat[places] + np.uint64(256 * depth))
                    further = visit(places, names, pairs, heads)[np.cumsum(new) - 1] & (at + 1 < ends[after[pairs]])
                    pairs, at = pairs[further], at[further] + 1
                self.finish(tokens, *where)


class PairCounts(Pairs):
    """How often each beginning of a word followed each previous word, for those that occur often enough."""

    def start(self) -> None:
        self.above = self.root.copy()

    def finish(self, tokens: np.ndarray) -> None:
        pass

    def count(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys in ascending order, their occurrences, and how many of these go on to another key."""
        totals = np.bincount(self.previous, minlength=len(self.words))
        roots = np.flatnonzero(totals >= LEAST)
        found = [(_keys(self.hashes(roots), 0), totals[roots], np.full(len(roots), -1))]
        size = len(roots)

        def visit(_, names: np.ndarray, pairs: np.ndarray, heads: np.ndarray) -> np.ndarray:
            nonlocal size
            weight = np.add.reduceat(self.counts[pairs], heads)
            often = weight >= LEAST
            found.append((names[often], weight[often], self.above[pairs[heads[often]]]))
            self.above[pairs] = np.repeat(size + np.cumsum(often) - 1, np.diff(heads, append=len(pairs)))
            size += int(often.sum())
            return often

        self.follow(roots, visit)
        keys, counts, above = (np.concatenate(x) for x in zip(*found))
        going_on = np.bincount(above[above >= 0], counts[above >= 0], size)
        return _merge(keys, counts, going_on)


class PairGains(Pairs):
    """What the word before adds to the log10 probability of each token."""

    def start(self) -> None:
        self.gains, self.at = np.zeros(len(self.root)), self.known[self.root]

    def finish(self, tokens: np.ndarray, pairs: np.ndarray) -> None:
        self.of_token[tokens] = self.gains[pairs]

    def alone_at(self, mixer: Mixer, places: np.ndarray) -> np.ndarray:
        """Probability of the bytes at ``places`` by the word alone, computed once for each place."""
        new = np.unique(places[np.isnan(self.alone[places])])
        alone = np.ones(len(new))
        for _, value, one in mixer.predict(self.flat[new], [h[new] for h in self.histories]):
            alone *= np.where(value == 1, one, 1 - one)
        self.alone[new] = alone
        return self.alone[places]

    def gain(self, mixer: Mixer, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        keys, counts, going_on = model
        self.of_token = np.zeros(len(self.tokens))
        if not len(keys):
            return self.of_token

        marked, low = np.zeros(1 << 23, bool), np.uint64((1 << 23) - 1)
        marked[keys & low] = True  # most names are no keys, which this tells sooner than a search

        def find(names: np.ndarray) -> np.ndarray:
            maybe, found = np.flatnonzero(marked[names & low]), np.full(len(names), -1)
            at = np.minimum(np.searchsorted(keys, names[maybe]), len(keys) - 1)
            found[maybe] = np.where(keys[at] == names[maybe], at, -1)
            return found

        def visit(places: np.ndarray, names: np.ndarray, pairs: np.ndarray, heads: np.ndarray) -> np.ndarray:
            above, own = self.at[pairs[heads]], find(names)
            known, seen = np.flatnonzero(own >= 0), np.zeros(len(own))
            seen[known] = np.minimum(counts[own[known]], going_on[above[known]]) / self.alone_at(mixer, places[known])
            ratio = (seen + counts[above] - going_on[above] + OTHERS) / (counts[above] + OTHERS)
            sizes = np.diff(heads, append=len(pairs))
            self.gains[pairs] += np.repeat(np.log10(ratio), sizes)
            self.at[pairs] = np.repeat(own, sizes)
            return own >= 0

        occurs = np.zeros(len(self.words), bool)
        occurs[self.previous] = True
        places = np.flatnonzero(occurs)
        found = find(_keys(self.hashes(places), 0))
        self.known = found[found >= 0]
        self.follow(places[found >= 0], visit, TOGETHER)
        return self.of_token


def _merge(keys: np.ndarray, counts: np.ndarray, going_on: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, where = np.unique(keys, return_inverse=True)
    return keys, np.bincount(where, counts, len(keys)), np.bincount(where, going_on, len(keys))


def _pack(numbers: list[int] | np.ndarray) -> bytes:
    """Compressed numbers; their high bytes, mostly zero, lie together."""
    flat = np.array(numbers, np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(4, "little") + pa.compress(flat, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    flat = pa.decompress(data[4:], 4 * n, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(flat, np.uint8).reshape(4, n).T).view(np.int32).ravel()


def _add_pairs(keys: tuple, found: pa.Table) -> pa.Table:
    """Sums of the blocks' counts of pairs in one range of keys; the most frequent stay if there are too many."""
    names, *counts = np.concatenate([_unpack(x.as_py()).reshape(3, -1) for x in found["pairs"]], axis=1)
    names, *counts = _merge(names.view(np.uint32), *counts)
    if len(names) > KEPT // RANGES:
        often = counts[0] > np.partition(counts[0], -KEPT // RANGES)[-KEPT // RANGES]
        names, counts = names[often], [c[often] for c in counts]
    whole = [names.astype(np.uint32).view(np.int32), *(np.minimum(c, 2**31 - 1).astype(np.int32) for c in counts)]
    return pa.table({"slot": [keys[0].as_py()], "pairs": [_pack(np.concatenate(whole))]})


def _is_line(word: bytes) -> bool:
    return len(word) > 1 and word[:1] == END


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers of words and lines, then the block's distinct words and lines with their training counts.

    A line is named by a line feed and a hash of its words, which no word can be.
    Last come the counts of frequent pairs of words and beginnings, by range of their keys.
    """
    kinds = {"block": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "ids": pa.binary(), "lines": pa.binary(), "slot": pa.int64(), "word": pa.binary(), "c": pa.int64(), "pairs": pa.binary()}
    task, number = TaskContext.get().partitionId() << 32, 0
    slots: defaultdict[bytes, int] = defaultdict(count().__next__)
    docs: list[tuple] = []
    running: list[np.ndarray] = []
    repeated: list[np.ndarray] = []
    size = 0

    def rows(n: int, **columns) -> pa.RecordBatch:
        columns["block"] = [task + number] * n
        return pa.RecordBatch.from_arrays([pa.array(columns[c], kind) if c in columns else pa.nulls(n, kind) for c, kind in kinds.items()], names=list(kinds))

    def flush() -> Iterator[pa.RecordBatch]:
        # what has been handed on is let go, since counting pairs needs memory too
        for at in range(0, len(docs), 5_000):
            ids, out, words, lines = zip(*docs[at : at + 5_000])
            yield rows(len(ids), doc_id=ids, held_out=out, ids=words, lines=lines)
        docs.clear()
        tokens = np.concatenate([np.zeros(0, np.int32), *running])
        counts = np.bincount(tokens, minlength=len(slots)) + np.bincount(np.concatenate([np.zeros(0, np.int32), *repeated]), minlength=len(slots))
        running.clear()
        repeated.clear()
        words = list(slots)
        slots.clear()
        slots.default_factory = count().__next__
        for at in range(0, len(words), 50_000):
            part = words[at : at + 50_000]
            yield rows(len(part), slot=range(at, at + len(part)), word=part, c=counts[at : at + len(part)])
        if len(tokens):
            known = pa.array([None if _is_line(w) else w for w in words], pa.binary())
            del words, part, counts
            keys, *found = PairCounts(known, tokens).count()
            ends = np.searchsorted(keys, np.arange(1, RANGES, dtype=np.uint64) << np.uint64(32))
            parts = zip(*(np.split(x.astype(np.uint32).view(np.int32), ends) for x in (keys & np.uint64(2**32 - 1), *found)))
            filled = [(at, _pack(np.concatenate(part))) for at, part in enumerate(parts) if len(part[0])]
            if filled:
                yield rows(len(filled), slot=[at for at, _ in filled], pairs=[part for _, part in filled])

    for batch in batches:
        for doc_id, out, text in zip(*(c.to_pylist() for c in batch.columns)):
            ids, lines = [], []
            for line in (text or b"").lower().split(END):
                if words := line.split():
                    ids += map(slots.__getitem__, words)
                    name = END + xxhash.xxh3_128_digest(b" ".join(words))
                    lines += [slots[name], len(words)]
            ids.append(slots[END])
            if not out:
                running.append(np.array(ids, np.int32))
                repeated.append(np.array(lines[::2], np.int32))
            docs.append((doc_id, out, _pack(ids), np.array(lines, np.int32).tobytes()))
            size += len(ids)
            if size >= BLOCK_TOKENS:
                yield from flush()
                size, number = 0, number + 1
    if docs:
        yield from flush()


def _add_up(recurring: float, lines: int, smoothed: float, mixer: Callable[[], tuple[Mixer, tuple]]):
    """Sums over each document of a block; a training line's own occurrence doesn't count as a repetition."""

    def text_score(tokens: np.ndarray, spans: np.ndarray, held_out: bool, counts: np.ndarray) -> float:
        total = tokens[-1]
        if len(spans):
            spelled = np.add.reduceat(tokens[:-1], np.cumsum(spans[:, 1]) - spans[:, 1]) + np.log10(1 - recurring)
            others = counts[spans[:, 0]] - (not held_out)
            with np.errstate(divide="ignore"):
                repeated = np.log10(recurring * others / max(lines, 1))
            total += (np.logaddexp(spelled * np.log(10), repeated * np.log(10)) / np.log(10)).sum()
        return float(total)

    def run(docs: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("slot")  # slots are all numbers from 0
        counts, score = (words[c].to_numpy() for c in ("total", "score"))
        base = np.log10((counts + 0.1) / smoothed)
        rows = [_unpack(x.as_py()) for x in docs["ids"]]
        spans = [np.frombuffer(x.as_py(), np.int32).reshape(-1, 2) for x in docs["lines"]]
        flat, ends = np.concatenate(rows), np.cumsum([len(r) for r in rows])[:-1]
        rows = np.split(flat, ends)
        tokens = PairGains(words["word"].combine_chunks(), flat).gain(*mixer())
        tokens += score[flat]
        tokens = np.split(tokens, ends)
        scores = [text_score(t, s, out, counts) for t, s, out in zip(tokens, spans, docs["held_out"].to_pylist())]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "held_out": docs["held_out"],
                "n_tokens": pa.array([len(r) for r in rows], pa.int64()),
                "n_known": pa.array([int((counts[r] > 0).sum()) for r in rows], pa.int64()),
                "base_score": pa.array([float(base[r].sum()) for r in rows]),
                "score": pa.array(scores),
            }
        )

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, any others) by a model learned from those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score
    and score.  A-Z are lower-cased; tokens are the words between
    ASCII white space and one end.  ``n_known`` counts tokens that the
    ``train_tokens`` training tokens hold; ``base_score`` is the log10
    probability by their smoothed frequencies alone, ``score`` that of the
    mixed model.

    A null text counts as empty: only its end is scored.  Rows with equal ids
    are scored each for itself.  A null in ``held_out`` means training.  Without
    training documents every word has the same base probability.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    schema = "block long, doc_id long, held_out boolean, ids binary, lines binary, slot long, word binary, c long, pairs binary"
    blocks = stored(texts.mapInArrow(_blocks, schema), "word-blocks")
    # a word has one row for each block that holds it, and one of them is its first
    same = Window.partitionBy("word")
    used = blocks.where("word is not null").select("block", "slot", "word", "c")
    places = stored(used.select("block", "slot", "word", F.sum("c").over(same).alias("total"), (F.row_number().over(same.orderBy("block")) == 1).alias("first")), "words")
    is_line = (F.substring("word", 1, 1) == F.lit(END)) & (F.length("word") > 1)
    words = places.where("first").select("word", F.col("total").alias("c"))
    c = F.when(~is_line, F.col("c"))
    total, known, distinct, lines, again = words.agg(
        F.coalesce(F.sum(c), F.lit(0)), F.count_if(c > 0), F.count(c),
        F.coalesce(F.sum(F.when(is_line, F.col("c"))), F.lit(0)), F.coalesce(F.sum(F.when(is_line & (F.col("c") > 1), F.col("c"))), F.lit(0)),
    ).first()
    recurring = (again + 0.5) / (lines + 1)

    learners = max(1, -(-distinct // LEARNER_WORDS))
    training = words.where((F.col("c") > 0) & ~is_line).coalesce(learners)
    form = "k long, at long, counts binary"
    slices = training.sortWithinPartitions("word").mapInArrow(_count_bits, form).groupBy("k", "at").applyInArrow(_add_slices, form)
    tables = [np.zeros(2 << size, np.float32) for _, size in ORDERS]
    for k, at, counts in slices.toLocalIterator():  # the size of the tables is fixed
        tables[k][at : at + SLICE] = np.frombuffer(counts, np.float32)
    shared = spark.sparkContext.broadcast([t.reshape(-1, 2) for t in tables])
    pairs = [[np.zeros(0, np.uint64)], [np.zeros(0, np.float32)], [np.zeros(0, np.float32)]]
    for at, packed in blocks.where("pairs is not null").groupBy("slot").applyInArrow(_add_pairs, "slot long, pairs binary").orderBy("slot").toLocalIterator():  # KEPT keys at most
        names, *found = _unpack(packed).reshape(3, -1)
        pairs[0].append(names.view(np.uint32) + (np.uint64(at) << np.uint64(32)))
        for held, part in zip(pairs[1:], found):
            held.append(part.astype(np.float32))
    followers = spark.sparkContext.broadcast(tuple(map(np.concatenate, pairs)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, mass = Mixer(shared.value), 0.0
        for step, (part, counts) in enumerate(_pieces(batches)):
            mixer.learn(part, counts, max(0.02, 0.5 / (1 + step / 20)))
            mass += float(counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array([mass]), pa.array([mixer.weights.tobytes()]), pa.array([mixer.map.tobytes()])], names=["mass", "weights", "map"])

    mixer, mass = Mixer([]), 0.0
    weights = np.zeros_like(mixer.weights)
    for own, w, m in training.sortWithinPartitions(F.xxhash64("word")).mapInArrow(learn, "mass double, weights binary, map binary").collect():  # 80 KB for each half a million words
        weights += own * np.frombuffer(w).reshape(weights.shape)
        mixer.map += np.frombuffer(m).reshape(mixer.map.shape)
        mass += own
    learned = (weights / mass if mass else mixer.weights, mixer.map)

    def trained() -> Mixer:
        mixer = Mixer(shared.value)
        mixer.weights, mixer.map = learned
        return mixer

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = trained()
        for batch in batches:
            if batch.num_rows:
                first = batch.column("first").to_numpy(zero_copy_only=False).copy()
                first[0] = True  # rows of a word follow each other
                one = pa.RecordBatch.from_arrays([batch.column("word").filter(pa.array(first)), batch.column("total").filter(pa.array(first))], names=["word", "c"])
                scores = np.concatenate([mixer.score(part) for part, _ in _pieces([one])]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("block", "slot", "word", "total")), pa.array(scores[np.cumsum(first) - 1])], names=["block", "slot", "word", "total", "score"])

    form = "block long, slot long, word binary, total long, score float"
    unspelled = places.where(is_line).select("block", "slot", F.lit(None).cast("binary").alias("word"), "total", F.lit(0).cast("float").alias("score"))
    valued = places.where(~is_line).mapInArrow(score, form).unionByName(unspelled)
    result = (
        blocks.where("ids is not null").select(F.col("block").alias("of"), "doc_id", "held_out", "ids", "lines").groupBy("of").cogroup(valued.groupBy("block"))
        .applyInArrow(_add_up(min(recurring, 0.99), lines, total + 0.1 * (known + 1), lambda: (trained(), followers.value)), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    )
    return result.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark, root: str) -> DataFrame:
    """Scores of all texts of ``documents``; a tenth of them, by a checksum of the id, is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
