"""Find texts that contain items of a benchmark.

The items form an inverted index with BM25 impacts. Every passage of every text
queries it: upper bounds per block of items, the sum of the block's highest
impacts, rule out the blocks in which no item can reach the threshold, and the
items of the other blocks are scored exactly. Items above the threshold count as
found if both their question and their answer are in the passage, apart from a few
words: a changed, missing or added word costs no more than itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import distinct, in_short_batches, values

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
# Items scored together once their common upper bound reaches the threshold.
BLOCK = 4
# Words that occur in more than this share of the blocks are bounded together.
COMMON = 0.1


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def close_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of every two words with at most two words between them."""
    return ((k, k + step) for step in (1, 2, 3) for k in range(len(words) - step))


def covered(words: list[str], passage: set[tuple[str, str]]) -> float:
    """Share of ``words`` that stand close to each other in the passage as well.

    ``passage`` has the passage's close pairs. One or two changed words leave
    their neighbours covered, since those still form a pair.
    """
    found = {place for a, b in close_pairs(words) if (words[a], words[b]) in passage for place in (a, b)}
    return len(found) / len(words)


@dataclass
class Item:
    """A benchmark item; its words are the question's followed by the answer's."""

    key: object
    question: list[str]
    answer: list[str]

    @property
    def words(self) -> list[str]:
        return self.question + self.answer

    def is_in(self, passage: list[str], percent: int) -> bool:
        """Whether ``percent`` percent of the item's words stand together in the passage.

        The answer may also stand apart from the question, in any order.
        """
        present = set(passage)
        if len(self.words) == 1:
            return self.words[0] in present
        pairs = {(passage[a], passage[b]) for a, b in close_pairs(passage)}
        if 100 * covered(self.words, pairs) >= percent:
            return True
        question = covered(self.question, pairs) if len(self.question) > 1 else float(self.question[0] in present)
        answer = sum(word in present for word in self.answer)
        return 100 * question >= percent and 100 * answer >= percent * len(self.answer)


class PassageIndex:
    """Inverted index of items of at most ``length`` words.

    Passages are ``2 * length`` words long and start every ``length`` words, so
    each occurrence of an item lies whole in one of them. Impacts are shares of
    an item's own score: 1 means that all its words are present.
    """

    def __init__(self, items: list[Item], length: int):
        counts = [Counter(item.words) for item in items]
        frequency = Counter(word for one in counts for word in one)
        total, mean = len(items), sum(len(item.words) for item in items) / len(items)
        rare = {word: math.log(1 + (total - n + 0.5) / (n + 0.5)) for word, n in frequency.items()}
        # Items with the same most frequent word stand together: their language or topic is the same.
        order = sorted(range(total), key=lambda k: (max(counts[k], key=lambda word: (frequency[word], word)), k))
        self.items, self.length = [items[k] for k in order], length
        self.numbers = {word: k for k, word in enumerate(frequency)}
        self.impacts: list[tuple[np.ndarray, np.ndarray]] = []
        highest: dict[int, dict[int, float]] = defaultdict(dict)
        for place, k in enumerate(order):
            norm = K1 * (1 - B + B * len(items[k].words) / mean)
            scores = {self.numbers[word]: rare[word] * n * (K1 + 1) / (n + norm) for word, n in counts[k].items()}
            ids = np.array(sorted(scores), np.int64)
            share = np.array([scores[one] for one in ids.tolist()]) / sum(scores.values())
            self.impacts.append((ids, share))
            for one, impact in zip(ids.tolist(), share.tolist(), strict=True):
                highest[one][place // BLOCK] = max(impact, highest[one].get(place // BLOCK, 0.0))
        self.blocks = -(-total // BLOCK)
        common = np.zeros(len(self.numbers), bool)
        for one, maxima in highest.items():
            common[one] = len(maxima) > max(8, COMMON * self.blocks)
        # Common words count as present in every passage: their whole share is added to each bound.
        self.base = np.zeros(self.blocks)
        for place, (ids, share) in enumerate(self.impacts):
            self.base[place // BLOCK] = max(self.base[place // BLOCK], share[common[ids]].sum())
        postings = [[] if common[one] else sorted(highest[one].items()) for one in range(len(self.numbers))]
        self.starts = np.cumsum([0, *map(len, postings)])
        self.block_of = np.array([block for one in postings for block, _ in one], np.int64)
        self.maxima = np.array([impact for one in postings for _, impact in one])

    def candidates(self, words: list[str], threshold: float) -> Iterator[tuple[int, Item, float]]:
        """Every passage and item whose score reaches ``threshold``: start word, item and score."""
        numbers = np.fromiter((self.numbers.get(word, -1) for word in words), np.int64, len(words))
        places = np.flatnonzero(numbers >= 0)
        if not len(places):
            return
        size, part = len(self.numbers), places // self.length
        first = part * size + numbers[places]
        # Distinct words of passage p, which covers the parts p - 1 and p.
        present = distinct(np.concatenate([first, first + size]))
        passage, word = present // size, present % size
        lengths = self.starts[word + 1] - self.starts[word]
        posting = np.repeat(self.starts[word] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        cell = np.repeat(passage, lengths) * self.blocks + self.block_of[posting]
        cells, inverse = np.unique(cell, return_inverse=True)
        bounds = np.bincount(inverse, self.maxima[posting], len(cells)) + self.base[cells % self.blocks]
        open_cells = cells[bounds >= threshold - 1e-9].tolist()
        if (low := np.flatnonzero(self.base >= threshold - 1e-9)).size:
            # Items made of common words alone are scored in every passage.
            open_cells = sorted({*open_cells, *(np.unique(passage)[:, None] * self.blocks + low).ravel().tolist()})
        for one in open_cells:
            number, block = divmod(one, self.blocks)
            here = word[np.searchsorted(passage, number):np.searchsorted(passage, number, "right")]
            for place in range(block * BLOCK, min(len(self.items), (block + 1) * BLOCK)):
                ids, share = self.impacts[place]
                spot = np.minimum(np.searchsorted(here, ids), len(here) - 1)
                score = float(share[here[spot] == ids].sum())
                if score >= threshold - 1e-9:
                    yield (number - 1) * self.length, self.items[place], score


def build_indexes(items: list[Item], shortest: int = 64) -> list[PassageIndex]:
    """One index for each class of item lengths, doubling from ``shortest`` words."""
    classes: dict[int, list[Item]] = defaultdict(list)
    for item in items:
        if item.words:
            classes[max(shortest, 1 << (len(item.words) - 1).bit_length())].append(item)
    return [PassageIndex(members, length) for length, members in sorted(classes.items())]


def find_items(text: str | None, indexes: list[PassageIndex], threshold: float, percent: int) -> dict[object, float]:
    """Keys of the items that ``text`` contains, with their best score."""
    words, found = words_of(text), {}
    for index in indexes if words else []:
        for start, item, score in index.candidates(words, threshold):
            if item.key in found and found[item.key] >= score:
                continue
            if item.is_in(words[max(0, start):start + 2 * index.length], percent):
                found[item.key] = score
    return found


def split_item(key: object, text: str | None, answer_percent: int = 30) -> Item:
    """An item without a marked answer: its last words count as the answer."""
    words = words_of(text)
    cut = len(words) - len(words) * answer_percent // 100
    return Item(key, words[:cut], words[cut:])


def _search(items: Broadcast, threshold: float, percent: int) -> Callable[[Column], Column]:
    @F.arrow_udf("array<struct<item:bigint,score:double>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = build_indexes(items.value)
        kind = pa.list_(pa.struct([("item", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            found = (find_items(one, indexes, threshold, percent) for one in values(batch))
            yield pa.array([[{"item": key, "score": score} for key, score in one.items()] for one in found], kind)

    return search


def contained_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
                    item_text: str = "text", threshold: float = 0.6, percent: int = 80,
                    index_bytes: int = 16 << 20) -> DataFrame:
    """Add ``items``: the benchmark items found in each text, as (item, score) in item order.

    The benchmark is indexed in parts of about ``index_bytes`` of text, chosen
    by a hash of the item, and every text queries every part; so memory stays
    bounded for any benchmark. Items without words and null or empty texts
    match nothing. Items that repeat a key count as one, the best score stays.
    Repeated rows are all kept. A column ``items`` that ``docs`` has is replaced.
    """
    sizes = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    parts, columns = 1 + sizes // index_bytes, []
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64(item_key, item_text), F.lit(parts)) == part).select(
            F.col(item_key).cast("bigint"), item_text).orderBy(item_key, item_text).collect()
        items = docs.sparkSession.sparkContext.broadcast([split_item(key, one) for key, one in rows])
        columns.append(_search(items, threshold, percent)(F.col(text)))
    return in_short_batches(docs).withColumn("items", F.array_sort(F.flatten(F.array(*columns))))
