"""SimHash near-duplicate groups.

A document's fingerprint has 64 bits: a bit is set when more than half of its
word shingles' hashes set it.  Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and the groups are the connected components.

Links are found with an inverted index over byte positions.  At most
``max_bits`` of the 8 positional bytes can differ, so two linked fingerprints
agree in at least ``8 - max_bits`` of them.  The index lists fingerprints under
combinations of three positional bytes, chosen so that any four agreeing
positions contain one of them; fingerprints that meet in a list have their
shared positional bytes tallied, pairs that reach the guaranteed minimum are
kept, and the exact bit distance decides.

Scale: equal fingerprints are one entry, so copies cost nothing.  A list never
produces all its pairs: a search removes each fingerprint from the open set as
it is reached and gives a spanning tree of links, so output is linear and
a crowded list of near copies empties after a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navscore.llm.common import map_rows
from navscore.operators.components import connected_components
from navscore.sources.tables import saved

SEED = 42
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint as a signed integer; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and repeated
    shingles count each time.  A text shorter than one shingle is one shingle.
    """
    tokens = (text or "").encode().lower().split()
    n = max(1, len(tokens) - shingle_words + 1) if tokens else 0
    counts = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(tokens[i : i + shingle_words]), SEED)
            for i in range(start, min(n, start + HASHES_AT_ONCE))
        ]
        octets = np.array(hashes, "<u8").view(np.uint8)
        counts += np.unpackbits(octets, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) for every row of ``docs``."""

    def run(ids, texts):
        return [ids, [fingerprint(t, shingle_words) for t in texts]]

    return map_rows(docs.select("doc_id", "text"), run, "doc_id bigint, fingerprint bigint")


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Position combinations such that any ``8 - max_bits`` positions contain one.

    With four or more agreeing positions, 20 of the 56 triples are enough: split
    the positions into three rings and take the triples inside a ring, and those
    with two positions in one ring and one in the next.
    """
    agreeing = 8 - max_bits
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must lie between 0 and 7")
    if agreeing < 4:
        return list(combinations(range(8), agreeing))

    def chosen(triple):
        rings = [sum(p % 3 == r for p in triple) for r in range(3)]
        return 3 in rings or any(rings[r] == 2 and rings[(r + 1) % 3] == 1 for r in range(3))

    return [t for t in combinations(range(8), 3) if chosen(t)]


def _near(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Tally the shared positional bytes of aligned pairs, then check the bits."""
    differ = np.ascontiguousarray(one ^ other)
    shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - max_bits
    near[near] = np.bitwise_count(differ[near].view(np.uint64)) <= max_bits
    return near


def _spanning_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect one list's fingerprints exactly as all its near pairs would."""
    open_set = values
    while len(open_set) > 1:
        queue, open_set = [open_set[0]], open_set[1:]
        while queue and len(open_set):
            at = queue.pop()
            near = _near(np.full(len(open_set), at, np.int64), open_set, max_bits)
            if near.any():
                found = open_set[near]
                yield np.full(len(found), at, np.int64), found
                queue.extend(found)
                open_set = open_set[~near]


SHORT_LIST = 16


def _links_of_lists(keys: np.ndarray, values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of sorted, complete lists: short ones all at once, long ones by search."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    short = np.repeat(sizes <= SHORT_LIST, sizes)
    short_keys, short_values = keys[short], values[short]
    for lag in range(1, SHORT_LIST):
        same = np.flatnonzero(short_keys[lag:] == short_keys[:-lag])
        if not len(same):
            break
        one, other = short_values[same], short_values[same + lag]
        near = _near(one, other, max_bits)
        yield one[near], other[near]
    for start, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST]):
        yield from _spanning_links(values[start : start + size], max_bits)


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect near fingerprints of a one-column table."""
    octet = [F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)) for p in range(8)]
    keys = []
    for number, positions in enumerate(index_positions(max_bits)):
        key = F.lit(number).cast("bigint")
        for p in positions:
            key = F.shiftleft(key, 8).bitwiseOR(octet[p])
        keys.append(key)
    lists = (
        distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    out = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys, values):
            for a, b in _links_of_lists(keys, values, max_bits):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=out)

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # this list may go on in the next batch
            if last or (held and held[-1][0][-1] != keys[0]):
                whole = [*held, (keys[:last], values[:last])]
                yield from linked(*(np.concatenate(c) for c in zip(*whole)))
                held = []
            held.append((keys[last:], values[last:]))
        if held:
            yield from linked(*(np.concatenate(c) for c in zip(*held)))

    return lists.mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Every row's fingerprint and group: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hex digits and ``component_id`` the smallest
    ``doc_id`` that can be reached over links, the row's own included.  Null and
    empty texts have fingerprint zero and are linked like any other; repeated
    rows stay; other columns are ignored; an empty table gives no rows.
    """
    marked = saved(fingerprints(docs, shingle_words), "fingerprints")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(marked.select("fingerprint").distinct(), max_bits))
    placed = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = placed.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = placed.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
