"""Collocations: neighbouring words that occur together far more often than apart.

Phrases are counted by direct-address tiling.  Words are numbered by frequency,
so most neighbouring pairs have two small numbers and fall into few square tiles
of the table of all pairs.  A well-filled tile is counted in a dense array, by cell
address; the pairs of thin tiles are sorted.  Then frequent pairs are numbered in
turn: two of them that share a word make three words, and so on for longer phrases.

A task holds a bounded number of words and pairs at a time and hands on partial
counts, which Spark adds up by phrase.  The numbers of the most frequent units come
from a table of fixed size; a task numbers others as it meets them.  A bitmap of
fixed size tells most of the units that are too rare for any counted phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navscore.llm.common import ROWS_AT_ONCE, arrow_schema
from navscore.sources.tables import saved

# Characters that end a piece of text; phrases do not reach across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"."
_FOLDED = bytes.maketrans(PIECE_ENDS + b"\t", END * len(PIECE_ENDS) + b" ")
UNKNOWN_LANG = "und"

SIDE = 256  # units along a tile
GRID = 64  # tiles along the part of the table that may be dense
RANKED_BYTES = 64  # longer units are never numbered by frequency
FILTER_BITS = 1 << 26  # size of the bitmap of frequent units
TEXT_AT_ONCE = 1_000_000  # characters of text that a task reads at once
HELD_UNITS = 200_000  # units that a task remembers at a time
HELD_PAIRS = 1 << 19  # pairs that a task counts at a time
HASH_SHIFT = 13  # tells the places of a unit's words apart in its hash

COUNTS = "lang string, phrase string, n bigint"


def read_words(texts: list[str]) -> tuple[np.ndarray, list[bytes]]:
    """All words of some texts in order, as numbers into the list of different words.

    A-Z are in lower case; ``END`` stands where a piece ends, also after each text.
    """
    spaced = [text.encode().lower().translate(_FOLDED).replace(END, b" . ") + b" ." for text in texts]
    split = pc.split_pattern(pa.array(spaced, pa.large_binary()), b" ").flatten()
    found = split.filter(pc.not_equal(pc.binary_length(split), 0)).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False).tolist()


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs ``(left, right)`` and how often each occurs."""
    cells = SIDE * SIDE
    near = (left < SIDE * GRID) & (right < SIDE * GRID)
    tile = np.where(near, left // SIDE * GRID + right // SIDE, GRID * GRID)
    dense = np.bincount(tile, minlength=GRID * GRID + 1) >= cells // 2
    dense[-1] = False
    inside = dense[tile]
    slot = np.cumsum(dense) - 1
    address = slot[tile[inside]] * cells + left[inside] % SIDE * SIDE + right[inside] % SIDE
    counted = np.bincount(address)
    held = np.flatnonzero(counted)
    of_tile = np.flatnonzero(dense)[held // cells]
    keys, n = np.unique(left[~inside] << 32 | right[~inside], return_counts=True)
    return (
        np.concatenate([of_tile // GRID * SIDE + held % cells // SIDE, keys >> 32]),
        np.concatenate([of_tile % GRID * SIDE + held % SIDE, keys & 0xFFFFFFFF]),
        np.concatenate([counted[held], n]),
    )


class Units(dict):
    """Numbers of units of one length, given in the order in which they are met.

    A word's key is ``(lang, word)``; the key of a longer unit joins the numbers of
    its two overlapping parts, which are one word shorter.
    """

    def __init__(self, shorter: Units | None = None):
        super().__init__()
        self.shorter = shorter
        self.langs: list[str] = []
        self.names: list[bytes] = []
        self.last_words: list[bytes] = []

    def __missing__(self, key) -> int:
        if self.shorter is None:
            lang, name = key
            last = name
        else:
            left, right = key >> 32, key & 0xFFFFFFFF
            lang, last = self.shorter.langs[left], self.shorter.last_words[right]
            name = self.shorter.names[left] + b" " + last
        self.langs.append(lang)
        self.names.append(name)
        self.last_words.append(last)
        self[key] = len(self.names) - 1
        return self[key]

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = pa.array(left << 32 | right).dictionary_encode()
        numbers = np.array([self[key] for key in found.dictionary.to_numpy().tolist()], np.int64)
        return numbers[found.indices.to_numpy()]


class PairCounter:
    """Counts pairs of overlapping units, each of ``length`` words, in bounded memory.

    ``ranked`` are the most frequent units, most frequent first, and ``bits`` the
    bitmap of all frequent ones.
    """

    def __init__(self, ranked: list[tuple[str, bytes]], bits: bytes, length: int):
        self.ranked, self.bits, self.length = ranked, np.frombuffer(bits, np.uint8), length
        self.start()

    def start(self) -> None:
        self.levels = [Units()]
        for _ in range(1, self.length):
            self.levels.append(Units(self.levels[-1]))
        self.pairs = [np.zeros((2, 0), np.int64)]
        for lang, unit in self.ranked:
            numbers = [self.levels[0][lang, word] for word in unit.split(b" ")]
            for level in self.levels[1:]:
                numbers = [level[a << 32 | b] for a, b in pairwise(numbers)]

    def read(self, lang: str, texts: list[str]) -> None:
        found, words = read_words(texts)
        hashes = np.array([xxhash.xxh64_intdigest(word, 42) for word in words], np.uint64)
        within = np.array([word != END for word in words])
        n = len(found) - self.length + 1
        place, fits = np.zeros(n, np.uint64), np.ones(n, bool)
        for k in range(self.length):
            part = found[k : k + n]
            place ^= hashes[part] >> np.uint64(HASH_SHIFT * k)
            fits &= within[part]
        place = (place & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        fits &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        starts = np.flatnonzero(fits[:-1] & fits[1:])
        spans = [found[starts + k] for k in range(self.length + 1)]
        numbers = np.zeros(len(words), np.int64)
        for word in np.unique(np.concatenate(spans)).tolist():
            numbers[word] = self.levels[0][lang, words[word]]
        columns = [numbers[span] for span in spans]
        for level in self.levels[1:]:
            columns = [level.of_pairs(a, b) for a, b in pairwise(columns)]
        self.pairs.append(np.stack(columns))

    def full(self) -> bool:
        return sum(p.shape[1] for p in self.pairs) > HELD_PAIRS or sum(map(len, self.levels)) > HELD_UNITS

    def take(self) -> list[pa.Array]:
        """The counted phrases as columns of ``COUNTS``; the counter starts anew."""
        left, right, n = count_pairs(*np.concatenate(self.pairs, axis=1))
        units, left = self.levels[-1], pa.array(left)
        names, last = (pa.array(column, pa.binary()) for column in (units.names, units.last_words))
        phrase = pc.binary_join_element_wise(names.take(left), last.take(pa.array(right)), pa.scalar(b" ", pa.binary()))
        lang = pa.array(units.langs, pa.string()).take(left)
        self.start()
        return [lang, phrase.cast(pa.string()), pa.array(n)]


class WordCounter:
    """Counts single words; the empty phrase stands for all words together."""

    def __init__(self) -> None:
        self.counted: list[tuple[list[str], list[bytes], np.ndarray]] = []

    def read(self, lang: str, texts: list[str]) -> None:
        found, words = read_words(texts)
        n = np.bincount(found)
        end = words.index(END)
        words[end], n[end] = b"", len(found) - n[end]
        self.counted.append(([lang] * len(words), words, n))

    def full(self) -> bool:
        return sum(len(words) for _, words, _ in self.counted) > HELD_UNITS

    def take(self) -> list[pa.Array]:
        langs, words, n = zip(*self.counted) if self.counted else ([], [], [])
        self.counted = []
        return [pa.array(chain(*langs), pa.string()), pa.array(chain(*words), pa.string()), pa.array(chain(*n), pa.int64())]


def _by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """A task's texts by language, in runs of about ``TEXT_AT_ONCE`` characters or one longer text."""
    waiting, held = defaultdict(list), 0
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            for lang, text in zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns)):
                waiting[lang].append(text)
                held += len(text)
                if held > TEXT_AT_ONCE:
                    yield from waiting.items()
                    waiting, held = defaultdict(list), 0
    yield from waiting.items()


def _count(docs: DataFrame, new_counter: Callable[[], WordCounter | PairCounter], min_count: int) -> DataFrame:
    """Phrases that occur at least ``min_count`` times in their language."""
    schema = arrow_schema(docs.sparkSession, COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = new_counter()

        def taken() -> list[pa.RecordBatch]:
            return pa.table(counter.take(), schema=schema).to_batches(max_chunksize=1 << 16)

        for lang, texts in _by_lang(batches):
            counter.read(lang, texts)
            if counter.full():
                yield from taken()
        yield from taken()

    texts = docs.where(F.col("text").isNotNull()).select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), "text")
    # The tasks have added up most counts, so doing it again before the shuffle would only cost memory.
    counted = texts.mapInArrow(run, COUNTS).repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return saved(counted.where(F.col("n") >= min_count), "phrase-counts")


def _filter_bits(units: DataFrame) -> bytes:
    """The bitmap of ``FILTER_BITS`` bits in which the place of every unit is set.

    A unit's place joins the hashes of its words, each shifted by its position.
    """
    place = F.expr(
        "aggregate(transform(split(phrase, ' '), (word, k) -> shiftrightunsigned(xxhash64(word), "
        f"{HASH_SHIFT} * k)), 0L, (a, b) -> a ^ b) & {FILTER_BITS - 1}"
    )
    words = units.select(place.alias("place")).groupBy(F.expr("place >> 6").alias("at"))
    held = words.agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, "<i8")
    bits[held["at"].to_numpy()] = held["bits"].to_numpy()
    return bits.tobytes()


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> DataFrame:
    """``lang, phrase, n, words``: phrases of up to ``max_words`` words found ``min_count`` times or more.

    ``n`` counts all contiguous occurrences within pieces of text, overlaps
    included.  The row of ``words`` 0, the empty phrase, counts all words.
    """
    context = docs.sparkSession.sparkContext
    found = _count(docs, WordCounter, min_count)
    levels = [found.withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(1))]
    found = found.where("phrase <> ''")
    for length in range(1, max_words):
        short = found.where(F.octet_length("phrase") <= RANKED_BYTES)
        top = short.orderBy(F.desc("n"), "lang", "phrase").limit(SIDE * GRID).select("lang", F.col("phrase").cast("binary")).toArrow()
        known = context.broadcast((list(zip(*(c.to_pylist() for c in top.columns))), _filter_bits(found)))
        found = _count(docs, lambda known=known, length=length: PairCounter(*known.value, length), min_count)
        levels.append(found.withColumn("words", F.lit(length + 1)))
    counted = levels[0]
    for level in levels[1:]:
        counted = counted.unionByName(level)
    return counted


def _span(first: Column | int, length: Column | int) -> Column:
    """``length`` words of the phrase, from word ``first`` (1 is the first)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's strongest phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase found ``a`` times is cut in two parts found ``l`` and ``r`` times; its
    score is a million times ``a * a / (l * r)``, rounded down, at its weakest cut
    (the first such).  A phrase inside a longer one that is found at least
    ``inside_percent`` percent as often is left out.  ``n`` counts the language's
    words.  A null language is ``und``; null and empty texts hold no phrases;
    repeated rows count each; an empty table gives no rows.
    """
    counted = count_phrases(docs, max_words, min_count)
    phrases = counted.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"))
    parts = counted.where("words >= 1").select("lang", F.col("phrase").alias("part"), "n")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", _span(1, F.col("k")).alias("first"), _span(F.col("k") + 1, F.col("words")).alias("rest"))
    cuts = cuts.join(parts.select("lang", F.col("part").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("part").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # Decimals of 38 digits hold the products exactly up to counts of 10^15.
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.flatten(
        F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda m: F.transform(F.sequence(F.lit(1), F.col("words") - m + 1), lambda at: _span(at, m)))
    )
    inner = phrases.where("words > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counted.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
