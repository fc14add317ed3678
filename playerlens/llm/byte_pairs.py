"""Byte-level BPE without regular expressions: encoding to ids, and back.

Such a vocabulary first splits a text into runs of letters, digits, other signs
and white space, with a few English endings apart. Here many texts are split at
once. A table gives each code point its class; whether a sign opens a new run
depends on the run before it, which is a small state machine. Each code point's
step is a function from state to state, and composing functions is associative:
whole stretches are composed side by side, and a scan over the stretches tells
each the state it starts in.

The slices between those places are views of the texts' bytes. Each distinct
slice is merged once, and short ones are remembered for later texts. Every token keeps the
offset in bytes where it ends, from which decoding knows where each text ends.

Whole texts are encoded, however long. Null counts as empty; an empty text has
no tokens. The text of a special token is ordinary text. Other columns stay as they are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, functions as F

from playerlens.llm.byte_tokens import read_ranks

TOKENS = "struct<ids:array<int>,ends:array<int>>"
BYTES_AT_ONCE, ROWS_AT_ONCE = 1 << 20, 500
STRETCH = 64
CACHED_SLICES, SHORT_BYTES = 200_000, 64
NO_RANK = 1 << 30

# What a code point is. White space counts by what follows it: more of it (or the
# text's end), or a sign that a single blank joins. Quotes open an ending of one or two letters.
LETTER, DIGIT, SIGN, WHITE, BLANK, LAST_WHITE, QUOTE_1, QUOTE_2 = range(8)
# What is open after a code point: nothing, a run of one class, a blank that joins
# the next run, or an ending that lacks one or two letters.
NOTHING, LETTERS, DIGITS, SIGNS, WHITES, JOINING, LACKS_1, LACKS_2 = range(8)
ENDINGS_1, ENDINGS_2 = ("s", "t", "m", "d"), ("re", "ve", "ll")


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library's own Unicode tables have it."""
    single, table = {bytes([i]): i for i in range(256)}, np.full(0x110000, SIGN, dtype=np.uint8)
    for name, kind in ((r"\p{L}", LETTER), (r"\p{N}", DIGIT), (r"\s", WHITE)):
        members = tiktoken.Encoding(name, pat_str=name, mergeable_ranks=single, special_tokens={})
        for start in range(0, 0x110000, 0x800):
            if start != 0xD800:  # halves of surrogate pairs are no characters
                held = bytes(members.encode_ordinary("".join(map(chr, range(start, start + 0x800)))))
                table[np.frombuffer(held.decode().encode("utf-32-le"), dtype="<u4")] = kind
    return table


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """For each class and state: the next state, and whether a new slice opens."""
    after, opens = np.zeros((8, 8), dtype=np.uint8), np.ones((8, 8), dtype=bool)
    for kind, run in ((LETTER, LETTERS), (DIGIT, DIGITS), (SIGN, SIGNS), (WHITE, WHITES), (BLANK, JOINING), (LAST_WHITE, NOTHING)):
        after[kind] = run
        if kind in (LETTER, DIGIT, SIGN):
            opens[kind, [run, JOINING]] = False
    opens[WHITE, WHITES] = False
    after[LETTER, [LACKS_2, LACKS_1]] = LACKS_1, NOTHING
    opens[LETTER, [LACKS_2, LACKS_1]] = False
    for kind, lacking in ((QUOTE_1, LACKS_1), (QUOTE_2, LACKS_2)):
        after[kind] = lacking
        after[kind, [SIGNS, JOINING]] = SIGNS  # amid other signs a quote is one of them
        opens[kind, [SIGNS, JOINING]] = False
    # A text's first code point finds nothing open, whatever came before.
    return np.vstack([after, after[:, :1].repeat(8, 1)]), np.vstack([opens, np.ones_like(opens)])


AFTER, OPENS = _machine()


def _kinds(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The classes of code points; those that are ``first`` in their text are 8 higher."""
    kinds = _classes()[points]
    # Neighbours to the right within the same text; 0 past its end.
    one = np.append(np.where(first[1:], 0, points[1:]), 0)
    two = np.append(np.where(first[1:], 0, one[1:]), 0)
    white = kinds == WHITE
    last = white & (one != 0) & np.append(~white[1:], False)
    # A code point 0 in a text is a sign, but looks like the end here.
    last |= white & (one == 0) & np.append((points[1:] == 0) & ~first[1:], False)
    kinds[last] = np.where(points[last] == ord(" "), BLANK, LAST_WHITE)
    quotes = np.flatnonzero(points == ord("'"))
    kinds[quotes[np.isin(one[quotes], [ord(c) for c in ENDINGS_1])]] = QUOTE_1
    for a, b in ENDINGS_2:
        kinds[quotes[(one[quotes] == ord(a)) & (two[quotes] == ord(b))]] = QUOTE_2
    return kinds + 8 * first.astype(np.uint8)


def _states(kinds: np.ndarray) -> np.ndarray:
    """The state after every code point."""
    lines = -(-len(kinds) // STRETCH)
    grid = np.zeros(lines * STRETCH, dtype=np.uint8)
    grid[: len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(lines, STRETCH).T)
    steps = np.tile(np.arange(8, dtype=np.uint8), (lines, 1))  # each stretch as one function
    for column in grid:
        steps = AFTER[column[:, None], steps]
    span = 1
    while span < lines:  # compose each with the ones before it
        steps[span:] = np.take_along_axis(steps[span:], steps[:-span].copy(), axis=1)
        span *= 2
    state = np.append(np.uint8(NOTHING), steps[:-1, NOTHING])
    found = np.empty_like(grid)
    for i, column in enumerate(grid):
        found[i] = state = AFTER[column, state]
    return found.T.ravel()[: len(kinds)]


def slice_starts(data: bytes, edges: np.ndarray) -> np.ndarray:
    """Where slices start in the UTF-8 ``data`` of texts that lie between ``edges``."""
    points = np.frombuffer(data.decode("utf-8").encode("utf-32-le"), dtype="<u4")
    if not len(points):
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80)
    first = np.zeros(len(points), dtype=bool)
    first[np.searchsorted(at, edges[:-1][np.diff(edges) > 0])] = True
    kinds = _kinds(points, first)
    before = np.append(np.uint8(NOTHING), _states(kinds)[:-1])
    return at[OPENS[kinds, before]]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one slice: the neighbours of lowest rank are merged first, leftmost if equal."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end, before, queue = list(range(1, size + 1)), list(range(-1, size)), []

    def offer(start: int, middle: int) -> None:
        rank = ranks.get(piece[start : end[middle]])
        if rank is not None:
            heapq.heappush(queue, (rank, start, middle, end[middle]))

    for i in range(size - 1):
        offer(i, i + 1)
    while queue:
        _, start, middle, stop = heapq.heappop(queue)
        if end[start] != middle or end[middle] != stop:
            continue  # one of the two has been merged since
        end[start], end[middle], before[stop] = stop, 0, start
        if stop < size:
            offer(start, stop)
        if start:
            offer(before[start], start)
    return [ranks[piece[i:stop]] for i, stop in enumerate(end) if stop]


class _Encoder:
    """Merges distinct slices, and remembers the short ones."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known = ranks, {}
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        # Every two tokens that stand for a third one together.
        joined = [(ranks[p[:i]] * len(self.sizes) + ranks[p[i:]], rank)
                  for p, rank in ranks.items() for i in range(1, len(p)) if p[:i] in ranks and p[i:] in ranks]
        self.pairs, self.merged = np.array(sorted(joined), dtype=np.int64).reshape(-1, 2).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * len(self.sizes) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_RANK)

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """:func:`merge_pairs` of many short slices side by side, one merge in each at a time."""
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        tokens, line = self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)], np.repeat(np.arange(len(pieces)), lengths)
        rank = np.append(np.where(line[1:] == line[:-1], self._rank(tokens[:-1], tokens[1:]), NO_RANK), NO_RANK)
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            going_on = best >> 32 < NO_RANK
            kept = np.repeat(going_on, np.diff(np.append(starts, len(line))))
            done.append((line[~kept], tokens[~kept]))
            at = best[going_on] & 0xFFFFFFFF
            tokens[at] = rank[at]
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            tokens, line, rank = tokens[kept], line[kept], rank[kept]
            beside = np.concatenate([at, at - 1])
            beside = beside[(beside >= 0) & (beside + 1 < len(line))]
            rank[at[at == len(rank) - 1]] = NO_RANK
            rank[beside] = np.where(line[beside] == line[beside + 1], self._rank(tokens[beside], tokens[beside + 1]), NO_RANK)
        line, tokens = map(np.concatenate, zip(*done))
        tokens = tokens[np.argsort(line, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(line, minlength=len(pieces)))).tolist()
        return [tokens[a:b] for a, b in zip([0, *ends], ends)]

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each slice, as 4 bytes each."""
        new = [p for p in pieces if p not in self.known]
        short = [p for p in new if len(p) <= SHORT_BYTES]
        found = {p: np.array(merge_pairs(p, self.ranks), dtype=np.int32).tobytes() for p in new if len(p) > SHORT_BYTES}
        if short:
            if len(self.known) > CACHED_SLICES:
                self.known = {}
                return self._ids(pieces)
            self.known |= zip(short, self._merge_short(short))
        return [found[p] if p in found else self.known[p] for p in pieces]

    def __call__(self, data: bytes, edges: np.ndarray) -> pa.StructArray:
        starts = slice_starts(data, edges)
        places = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        slices = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, places, pa.py_buffer(data)]).dictionary_encode()
        ids = self._ids(slices.dictionary.to_pylist())
        which, counts = slices.indices.to_numpy(), np.array([len(x) // 4 for x in ids], dtype=np.int64)
        pool, offset = np.frombuffer(b"".join(ids), dtype=np.int32), np.cumsum(counts) - counts
        held = np.append(0, np.cumsum(counts[which]))
        found = pool[np.repeat(offset[which] - held[:-1], counts[which]) + np.arange(held[-1])]
        # Tokens before each text's start, and each token's end within its text.
        cuts = held[np.searchsorted(starts, edges)]
        ends = np.cumsum(self.sizes[found]) - np.repeat(edges[:-1], np.diff(cuts))
        lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, pa.int32())) for x in (found, ends)]
        return pa.StructArray.from_arrays(lists, ["ids", "ends"])


def _chunks(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """The texts' bytes and the edges between texts, about a megabyte at a time."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, at = texts.buffers()[2], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + BYTES_AT_ONCE, side="right")) - 1)
        yield (data[edges[at] : edges[to]].to_pybytes() if edges[to] > edges[at] else b""), edges[at : to + 1] - edges[at]
        at = to


def encode(text: Column, ranks: dict[bytes, int] | None = None) -> Column:
    """The token ids of a text, and the byte offset where each token ends."""
    ranks = ranks or read_ranks()

    @F.arrow_udf(TOKENS)
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(ranks)
        for batch in batches:
            for data, edges in _chunks(batch):
                yield encoder(data, edges)

    return tokens(text)


def decode(tokens: Column, ranks: dict[bytes, int] | None = None) -> Column:
    """The bytes that encoded tokens stand for."""
    ranks = ranks or read_ranks()
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece

    @F.arrow_udf("binary")
    def joined(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_id = pa.array(pieces, pa.large_binary())
        for batch in ids:
            last = np.append(batch.field("ends").values.to_numpy(), 0)
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.field("ids").slice(at, ROWS_AT_ONCE)
                cuts, data = np.array(rows.offsets), by_id.take(rows.flatten()).buffers()[2]
                sizes = np.where(np.diff(cuts) > 0, last[cuts[1:] - 1], 0)
                edges = pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int64))
                yield pa.Array.from_buffers(pa.large_binary(), len(rows), [None, edges, data]).cast(pa.binary())

    return joined(tokens)
