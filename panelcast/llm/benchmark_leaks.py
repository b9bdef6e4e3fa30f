"""Benchmark items that leaked into documents, found by edit distance.

An item is covered by short runs of bytes that do not overlap, more of them than a copy may have
edits. An edit spoils at most one run, so every copy keeps some of them, at nearly the same
distances. Only where a text has enough runs of an item in step can a copy stand. There the item is cut
into pieces of at most 64 bytes, and each is looked for by itself, many places at a time: a copy has at
least as many edits as the closest matches of all pieces together. Where that allows a copy, the closest run
of words is found by exact edit distance, so that lost and added spaces count as single edits.
No copy within the allowed distance is lost, however common its words are.

Items go to the executors in blocks of bounded size, one pass for each block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import record_batch, utf8_values, window_hashes, word_hashes
from panelcast.llm.workspace import Workspace


_RUN = 4
_SLOT_BITS = 18
# Shifts between item and text are counted in cells of 2 ** _CELL_BITS bytes.
_CELL_BITS = 7
_PART_CHARS = 65_536
# Bytes of text whose runs are counted at a time, and of texts that are searched together.
_SHEET = 32_768
_GROUP = 2_097_152
# Bytes that are compared with pieces of items at a time, counted once for each piece.
_COMPARED = 2_097_152


@dataclass(frozen=True)
class LeakConfig:
    #: Largest edit distance, in percent of the item's characters.
    max_edit_percent: int = 20
    #: Items of fewer words match only word for word: a few edits make them ordinary writing.
    min_words: int = 8
    #: Runs of an item looked for beyond its allowed edits, if it is long enough: more turn more texts away, but cost more.
    spare_runs: int = 8
    #: Characters of benchmark text that one pass may hold in memory.
    block_chars: int = 4_000_000


def distances(masks: dict[int, int], size: int, text: bytes, anywhere: bool = False) -> list[int]:
    """Levenshtein distance of a pattern to each prefix of `text`, by Myers' bit vectors.

    `masks` has the places of each byte in the pattern of `size` bytes. With `anywhere`, it is the
    distance to the closest string that ends there, wherever it starts.
    """
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, distance, first = full, 0, size, int(not anywhere)
    found = [distance]
    held, add = masks.get, found.append
    for c in text:
        match = held(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right = down | (diagonal | up) ^ full
        left = diagonal & up
        if right & last:
            distance += 1
        elif left & last:
            distance -= 1
        add(distance)
        right = (right << 1 | first) & full
        up = (left << 1) & full | (diagonal | right) & full ^ full
        down = right & diagonal
    return found


def run_slots(text: np.ndarray) -> np.ndarray:
    """A hash of _SLOT_BITS bits for each run of four bytes."""
    codes = text.astype(np.uint32)
    runs = codes[:-3] | codes[1:-2] << np.uint32(8) | codes[2:-1] << np.uint32(16) | codes[3:] << np.uint32(24)
    return runs * np.uint32(0x9E3779B1) >> np.uint32(32 - _SLOT_BITS)


def places_of_bytes(text: bytes) -> dict[int, int]:
    where = defaultdict(int)
    for k, c in enumerate(text):
        where[c] |= 1 << k
    return dict(where)


def edit_distance(a: bytes, b: bytes) -> int:
    return distances(places_of_bytes(a), len(a), b)[-1] if a else len(b)


def rare_runs(places: list[int], wanted: int) -> list[int]:
    """Starts of at least `wanted` runs that do not overlap, of the least total of `places`, or of all that fit."""
    size, price = len(places), 2.0
    while True:
        cost = [0.0] * (size + _RUN)
        for k in range(size - 1, -1, -1):
            cost[k] = min(cost[k + 1], cost[k + _RUN] + places[k] - price)
        found, k = [], 0
        while k < size:
            taken = cost[k] < cost[k + 1]
            if taken:
                found.append(k)
            k += _RUN if taken else 1
        if len(found) >= min(wanted, (size + _RUN - 1) // _RUN):
            return found
        price *= 1.5


class Stream:
    """Texts one after the other. Places count `gap` more bytes between two texts, so that no copy reaches from one into the next."""

    def __init__(self, texts: list[bytes], gap: int):
        self.codes = np.frombuffer(b"".join(texts).ljust(_RUN), np.uint8)
        self.slots = run_slots(self.codes)
        self.ends = np.cumsum([len(text) for text in texts])
        self.starts = np.append(0, self.ends[:-1])
        self.gaps = gap * np.arange(len(texts))
        self.length = int(self.ends[-1] + self.gaps[-1])

    def sheet(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The slots between two places, and where they stand from the first."""
        low, high = np.searchsorted(self.ends + self.gaps, start, side="right"), np.searchsorted(self.starts + self.gaps, end)
        gaps = self.gaps[low:high]
        first, last = np.maximum(self.starts[low:high], start - gaps), np.minimum(self.ends[low:high], end - gaps)
        if not len(gaps):
            return self.slots[:0], first
        slots = self.slots[first[0] : last[-1]]
        return slots, np.arange(first[0], first[0] + len(slots)) + np.repeat(gaps - start, last - first)[: len(slots)]


class RunIndex:
    """Runs of some items, given as (number, bytes, allowed edits), and where texts have enough of them in step."""

    def __init__(self, items: list[tuple[int, bytes, int]], config: LeakConfig):
        items = sorted(items, key=lambda item: item[2])
        slots = [run_slots(np.frombuffer(text, np.uint8)) for _, text, _ in items]
        places = np.bincount(np.concatenate(slots), minlength=2**_SLOT_BITS)
        starts = [np.array(rare_runs(places[s].tolist(), most + config.spare_runs), np.int64) for s, (_, _, most) in zip(slots, items, strict=True)]
        numbers, texts, edits = zip(*items, strict=True)
        self.numbers, self.sizes, self.edits = np.array(numbers), np.array([len(text) for text in texts]), np.array(edits)
        self.longest, self.reach = int(self.sizes.max()), int((self.sizes + self.edits).max()) + 1
        keys = np.concatenate([s[at] for s, at in zip(slots, starts, strict=True)])
        order = np.argsort(keys, kind="stable")
        self.count = np.bincount(keys, minlength=2**_SLOT_BITS).astype(np.int32)
        self.first = (np.cumsum(self.count) - self.count).astype(np.int32)
        # Runs that every copy keeps; where that is none, the item is looked for everywhere.
        self.kept = np.array([len(at) for at in starts]) - self.edits
        self.everywhere = self.numbers[self.kept <= 0].tolist()
        self.kept[self.kept <= 0] = np.iinfo(np.int32).max // 2
        # A vote for an item and a shift against the text is one number.
        self.sheet = max(_SHEET, 4 * self.reach)
        self.bits = max(_CELL_BITS, (self.sheet + self.longest).bit_length())
        votes = (np.repeat(np.arange(len(items)), [len(at) for at in starts]) << self.bits) + self.longest - np.concatenate(starts)
        self.votes = votes[order].astype(np.int32 if len(items) << self.bits < 2**31 else np.int64)
        # Edits move the runs of a copy by at most their number against each other.
        width = (self.edits >> _CELL_BITS) + 2
        self.by_width = [(int(w), slice(*np.searchsorted(width, [w, w + 1]).tolist())) for w in np.unique(width)]

    def regions(self, stream: Stream) -> np.ndarray:
        """Rows (item, text, lowest, highest byte) wherever the stream may hold a copy: between these bytes it would start, but for its edits."""
        found = [np.empty((4, 0), np.int64)]
        for start in range(0, max(1, stream.length - self.reach), self.sheet - self.reach):
            item, low, high = self._in_step(*stream.sheet(start, start + self.sheet))
            text = np.searchsorted(stream.starts + stream.gaps, start + high + self.sizes[item], side="right") - 1
            before = start - stream.gaps[text]
            found.append(np.stack([self.numbers[item], text, before + low, before + high]))
        return np.concatenate(found, axis=1).T

    def _in_step(self, slots: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, and the lowest and highest shift from which enough runs agree on the place of the item."""
        count = self.count.take(slots)
        at = np.flatnonzero(count)
        count = count.take(at)
        posting = np.repeat(self.first.take(slots.take(at)) - np.cumsum(count, dtype=np.int32) + count, count)
        posting += np.arange(len(posting), dtype=np.int32)
        votes = self.votes.take(posting)
        votes += np.repeat(places.take(at).astype(votes.dtype), count)
        cells, columns = votes >> _CELL_BITS, 1 << (self.bits - _CELL_BITS)
        size, widest = len(self.sizes) * columns, self.by_width[-1][0]
        total = np.zeros(size + widest + 1, np.int64)
        np.cumsum(np.bincount(cells, minlength=size + widest), out=total[1:])
        near = np.zeros(size + widest, bool)
        for width, items in self.by_width:
            first, end = items.start * columns, items.stop * columns
            inside = (total[first + width : end + width] - total[first:end]).reshape(-1, columns)
            enough = np.flatnonzero(inside >= self.kept[items, None]) + first
            for step in range(width):
                near[enough + step] = True
        # Cells only tell where to look: there, the runs are counted over the exact range of shifts.
        votes = np.sort(votes[near.take(cells)]).astype(np.int64)
        item = votes >> self.bits
        last = np.arange(len(votes)) + self.kept[item] - 1
        inside = last < len(votes)
        votes, item, last = votes[inside], item[inside], votes[last[inside]]
        inside = last - votes <= self.edits[item]
        votes, item = votes[inside], item[inside]
        new = np.append(True, (item[1:] != item[:-1]) | (votes[1:] - votes[:-1] > self.edits[item[1:]]))[: len(votes)]
        low, high = votes[new], votes[np.append(new[1:], True)[: len(votes)]]
        shift = (1 << self.bits) - 1
        return item[new], (low & shift) - self.longest, (high & shift) - self.longest


class PieceIndex:
    """Pieces of at most 64 bytes of each item, to see at many places at a time how close a copy could be."""

    def __init__(self, texts: list[bytes]):
        self.count = np.array([-(-len(text) // 64) for text in texts], np.int64)
        self.first = np.cumsum(self.count) - self.count + 1
        pieces = [b""] + [text[len(text) * k // n : len(text) * (k + 1) // n] for text, n in zip(texts, self.count.tolist(), strict=True) for k in range(n)]
        self.sizes = np.array([len(piece) for piece in pieces])
        self.offsets = np.array([0] + [len(text) * k // n for text, n in zip(texts, self.count.tolist(), strict=True) for k in range(n)])
        # The places of each byte in a piece, which ends at the highest bit. Bits before it match everything, and so does
        # the empty piece. Bytes that differ in their highest bit only count as equal: that finds no copy less.
        self.before = np.array([(1 << (64 - len(piece))) - 1 for piece in pieces], np.uint64)
        self.masks = np.repeat(self.before, 128)
        piece = np.repeat(np.arange(len(pieces)), self.sizes)
        bit = np.arange(len(piece)) + np.repeat(64 - np.cumsum(self.sizes), self.sizes)
        code = np.frombuffer(b"".join(pieces), np.uint8) & 127
        np.bitwise_or.at(self.masks, 128 * piece + code, np.uint64(1) << bit.astype(np.uint64))

    def least_edits(self, items: np.ndarray, first: np.ndarray, length: int, codes: np.ndarray, share: int = 1) -> np.ndarray:
        """For each item, the edits of the closest matches of its pieces, or of one in `share` of them.

        A piece is looked for in so many bytes, which start as far after `first` as the piece after the start
        of the item. The steps are those of `distances`, for one byte of every place at a time.
        """
        number = np.arange(0, self.count[items].max(), share)[:, None]
        piece = np.where(number < self.count[items], self.first[items] + number, 0)
        length = min(length, len(codes))
        at = np.clip(first + self.offsets[piece], 0, len(codes) - length)
        seen = np.lib.stride_tricks.sliding_window_view(codes, length)[at]
        masks, up, down = 128 * piece, ~self.before[piece], np.zeros(piece.shape, np.uint64)
        distance = self.sizes[piece].astype(np.uint64)
        least, one, last = distance.copy(), np.uint64(1), np.uint64(63)
        for code in np.ascontiguousarray(np.moveaxis(seen, 2, 0)) & 127:
            match = self.masks.take(masks + code)
            diagonal = match & up
            diagonal += up
            diagonal ^= up
            diagonal |= match
            match |= down
            right = diagonal | up
            np.invert(right, out=right)
            right |= down
            left = up & diagonal
            distance += right >> last
            distance -= left >> last
            np.minimum(least, distance, out=least)
            right <<= one
            left <<= one
            down = right & match
            right |= match
            up = np.invert(right, out=right)
            up |= left
        return least.sum(axis=0).astype(np.int64)


class ItemIndex:
    """Items of one block: long ones by their runs of bytes, short ones by all their words."""

    def __init__(self, items: list[tuple[int, str]], config: LeakConfig):
        split = [(item, text.encode().lower().split()) for item, text in items]
        self.items = [(item, b" ".join(words), len(words)) for item, words in split if words]
        self.short = defaultdict(lambda: defaultdict(list))
        self.most = np.array([len(text) * config.max_edit_percent // 100 for _, text, _ in self.items], np.int64)
        self.sizes = np.array([len(text) for _, text, _ in self.items], np.int64)
        self.masks, parts, held = {}, [[]], 0
        for k, ((_, text, size), (_, words)) in enumerate(zip(self.items, [s for s in split if s[1]], strict=True)):
            if size < config.min_words:
                self.short[size][int(window_hashes(word_hashes(words), size)[0])].append(k)
                continue
            if held > _PART_CHARS:
                parts, held = [*parts, []], 0
            parts[-1].append((k, text, int(self.most[k])))
            held += len(text)
        self.parts = [RunIndex(part, config) for part in parts if part]
        self.pieces = PieceIndex([text for _, text, _ in self.items])

    def places(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """(item, text, first byte, end) of all parts of texts that are close enough to hold a copy, as far as the pieces of the item tell."""
        for part in self.parts:
            stream = Stream(texts, part.reach)
            yield from ((item, k, 0, len(text)) for item in part.everywhere for k, text in enumerate(texts))
            item, text, low, high = part.regions(stream).T
            # Long ranges are cut into some of the size of the item.
            size = self.sizes[item]
            count = (high - low) // size + 1
            part_of = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            item, text, low, high, size = (np.repeat(values, count) for values in (item, text, low, high, size))
            low = low + part_of * size
            high = np.minimum(high, low + size)
            most = self.most[item]
            first, length = low - most, high - low + 2 * most + 64
            order = np.lexsort((item, -length))
            while len(order):
                longest = order[0]
                some, order = np.split(order, [max(1, _COMPARED // int(length[longest] * self.pieces.count[item[longest]]))])
                for share in (2, 1):  # half of the pieces turn most places away
                    if len(some):
                        some = some[self.pieces.least_edits(item[some], first[some], int(length[some[0]]), stream.codes, share) <= most[some]]
                start, end = stream.starts[text[some]], np.minimum(high[some] + size[some] + 2 * most[some] + 1, stream.ends[text[some]])
                yield from zip(item[some].tolist(), text[some].tolist(), np.maximum(0, first[some] - start).tolist(), (end - start).tolist(), strict=True)

    def closest(self, k: int, text: bytes, first: int, end: int) -> tuple[int, int, int] | None:
        """(distance, first word, words) of the run of words between two places of a text that is closest to an item."""
        target, most = self.items[k][1], int(self.most[k])
        if k not in self.masks:
            self.masks[k] = places_of_bytes(target), places_of_bytes(target[::-1])
        ahead, back = self.masks[k]
        near, best = text[first:end], None
        ends = distances(ahead, len(target), near, anywhere=True)
        for least, at in sorted((ends[at], at) for at, c in enumerate(near) if c == 32 and ends[at] <= most):
            if best and least >= best[0]:
                break
            stop = first + at
            reverse = text[max(0, stop - len(target) - most - 1) : stop][::-1]
            starts = distances(back, len(target), reverse)
            whole = [(starts[n], n) for n in range(1, len(starts)) if n == stop or reverse[n : n + 1] == b" "]
            distance, length = min(whole, default=(most + 1, 0))
            if distance <= most and (best is None or distance < best[0]):
                best = distance, stop - length, length
        if best is None:
            return None
        distance, start, length = best
        return distance, text.count(b" ", 0, start), text.count(b" ", start, start + length) + 1

    def word_for_word(self, words: list[bytes]) -> dict[int, tuple[int, int, int]]:
        """The first place of each short item in a text, as (0, first word, words)."""
        hashes, found = word_hashes(words) if self.short else None, {}
        for size, held in self.short.items():
            runs = window_hashes(hashes, size)
            for at in np.flatnonzero(np.isin(runs, np.array(list(held), np.uint64))).tolist():
                for item in held[int(runs[at])]:
                    found.setdefault(item, (0, at, size))
        return found

    def leaks(self, texts: Iterable[bytes | None]) -> list[tuple[int, int, int, int, int]]:
        """(text, item, first word, words, edit distance) of every leaked item, each at its best place."""
        split = ((value or b"").lower().split() for value in texts)
        found, first = [], 0
        for group in groups((b" ".join([*words, b""]), self.word_for_word(words)) for words in split):
            joined, best = zip(*group, strict=True)
            for item, k, start, end in self.places(list(joined)):
                if place := self.closest(item, joined[k], start, end):
                    best[k][item] = min(best[k].get(item, place), place)
            for k, places in enumerate(best, first):
                found += [(k, self.items[item][0], start, size, distance) for item, (distance, start, size) in sorted(places.items())]
            first += len(group)
        return found


def groups(texts: Iterable[tuple[bytes, dict]]) -> Iterator[list[tuple[bytes, dict]]]:
    """Texts in lists of about _GROUP bytes."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text[0])
        if size >= _GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group


LEAK = pa.schema([("id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("distance", pa.int64())])


def _search(items: list[tuple[int, str]], config: LeakConfig):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, config)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [(ids[k], *leak) for k, *leak in index.leaks(utf8_values(batch.column(1)))]
            yield record_batch(rows, LEAK)

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds.

    `benchmark` has (item_id, text). Returns (id_column, item_id, first_word, n_words, distance):
    the place of the closest copy, in words, and its edit distance over lower-cased words
    joined by single spaces. Items of fewer than `min_words` words match word for word only. Null
    or empty texts and items match nothing.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // config.block_chars + 1
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    store, found = Workspace(docs.sparkSession, "benchmark-leaks"), None
    for block in range(blocks):
        held = [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        part = texts.mapInArrow(_search(sorted(held), config), "id long, item_id long, first_word long, n_words long, distance long")
        part = store.put(f"block_{block}", part)  # no later plan carries the items of this block
        found = part if found is None else found.union(part)
    return found.withColumnRenamed("id", id_column)
