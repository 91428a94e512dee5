"""Byte-pair encoding and decoding of whole texts, long ones by tree concatenation.

A text up to ``leaf_chars`` is encoded in one step.  A longer one is cut into
leaves that Spark encodes in parallel, anywhere in the cluster, and the leaves
are put together two by two.  Tokens near a cut depend on both sides, so the
text around it is encoded again, in a window that doubles until a token of the
window agrees with the left side and a later one with the right side, at the
same place in the text.  Pair merging is local: two token lists that share a
token continue alike from there, so the joined list is the one that encoding
the whole text gives.

Token ids are binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navscore.llm.common import map_rows

ID = np.dtype("<u4")
LEAF_CHARS = 16_384
FIRST_WINDOW = 64
REMEMBERED_WORDS = 500_000
REMEMBERED_CHARS = 32  # longer runs are encoded each time, so that memory has a bound
SPACE_BESIDE_SPACE = re.compile(r" (?:\s|$)|\s ")

_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """A tokenizer file with a memory of the runs between single spaces.

    No token reaches over a space into the run before it, so a run's ids depend
    only on the run and on whether a space precedes it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.runs: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as the tokenizer gives them; runs not met before are encoded together."""
        # White space that stands together is encoded together, so such a text is one run.
        whole = [("\0" in t or SPACE_BESIDE_SPACE.search(t)) for t in texts]
        runs = [[t] if w else t.replace(" ", "\0 ").split("\0") for t, w in zip(texts, whole)]
        plain = iter(self.plain([t for t, w in zip(texts, whole) if w]))
        split = [r for r, w in zip(runs, whole) if not w]
        new = set().union(*split).difference(self.runs)
        if len(self.runs) + len(new) > REMEMBERED_WORDS:
            self.runs.clear()
            new = set().union(*split)
        if new:
            new = list(new)
            self.runs.update(zip(new, self.plain(new)))
        found = [next(plain) if w else b"".join(map(self.runs.__getitem__, r)) for r, w in zip(runs, whole)]
        for run in new:
            if len(run) > REMEMBERED_CHARS:
                del self.runs[run]
        return found

    def plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, ID).tobytes() for e in found]

    def placed(self, text: str, shift: int) -> list[tuple[int, int, int]]:
        """``id, start, end`` of each token, ``shift`` characters into a longer text."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return [(i, s + shift, e + shift) for i, (s, e) in zip(found.ids, found.offsets)]


def encoder(path: str) -> Encoder:
    """The tokenizer of a file, loaded once in each Python process."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _same_from(one: list[int], other: list[int]) -> int:
    """How many leading items agree."""
    n = 0
    for a, b in zip(one, other):
        if a != b:
            break
        n += 1
    return n


def join_halves(coder: Encoder, text: str, start: int, cut: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ids of ``text[start:end]`` from those of its two halves."""
    width = FIRST_WINDOW
    while True:
        low, high = max(start, cut - width), min(end, cut + width)
        window = coder.placed(text[low:high], low)
        before, after = coder.placed(text[low:cut], low), coder.placed(text[cut:high], cut)
        # Tokens of the halves whose place in the text is known, counted from the cut.
        n_before = _same_from([t[0] for t in reversed(before)], left[::-1][: len(before)].tolist())
        n_after = _same_from([t[0] for t in after], right[: len(after)].tolist())
        from_cut = {t: n for n, t in enumerate(reversed(before[len(before) - n_before :]))}
        past_cut = {t: n for n, t in enumerate(after[:n_after])}
        first = next((i for i, t in enumerate(window) if t in from_cut), None)
        last = next((i for i in range(len(window) - 1, -1, -1) if window[i] in past_cut), None)
        if low == start:
            head, first = left[:0], 0
        elif first is not None:
            head = left[: len(left) - from_cut[window[first]] - 1]
        if high == end:
            tail, last = right[:0], len(window) - 1
        elif last is not None:
            tail = right[past_cut[window[last]] + 1 :]
        if first is not None and last is not None:
            middle = np.array([t[0] for t in window[first : last + 1]], ID)
            return np.concatenate([head, middle, tail])
        width *= 2


def join_leaves(coder: Encoder, leaves: list[str], ids: list[np.ndarray]) -> np.ndarray:
    """Ids of the text that the leaves make up, joined two by two as a tree."""
    text = "".join(leaves)
    ends = np.cumsum([len(leaf) for leaf in leaves]).tolist()
    nodes = [(e - len(leaf), e, i) for leaf, e, i in zip(leaves, ends, ids)]
    while len(nodes) > 1:
        joined = [
            (a[0], b[1], join_halves(coder, text, a[0], a[1], b[1], a[2], b[2]))
            for a, b in zip(nodes[::2], nodes[1::2])
        ]
        nodes = joined + nodes[len(joined) * 2 :]
    return nodes[0][2]


def encode(docs: DataFrame, tokenizer_path: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the ids of its whole text.

    Special tokens written in a text count as such; none are added.  A null or
    empty text has no ids; repeated rows stay; other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    length = F.char_length("text")

    def whole(ids, texts):
        coder = encoder(tokenizer_path)
        return [ids, coder.ids(texts)]

    short = map_rows(docs.where(length <= leaf_chars), whole, "doc_id bigint, ids binary")

    last_leaf = ((length - 1) / leaf_chars).cast("int")
    leaf = F.substring(F.col("text"), F.col("at") * leaf_chars + 1, F.lit(leaf_chars))
    cut = (
        docs.where(length > leaf_chars)
        .select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.explode(F.sequence(F.lit(0), last_leaf)).alias("at"))
        .select("doc_id", "text_key", "at", leaf.alias("leaf"))
        .repartition("doc_id", "at")
    )

    def leaves(ids, keys, at, texts):
        coder = encoder(tokenizer_path)
        return [ids, keys, at, texts, coder.ids(texts)]

    encoded = map_rows(cut, leaves, "doc_id bigint, text_key bigint, at int, leaf string, ids binary")
    gathered = encoded.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("at", "leaf", "ids")).alias("leaves"))

    def joined(ids, pieces):
        coder = encoder(tokenizer_path)
        out = [[], []]
        for doc_id, found in zip(ids, pieces):
            parts = {p["at"]: p for p in found}
            ordered = [parts[at] for at in sorted(parts)]
            whole_ids = join_leaves(coder, [p["leaf"] for p in ordered], [np.frombuffer(p["ids"], ID) for p in ordered])
            copies = len(found) // len(parts)  # rows repeated in the table share one group
            out[0] += [doc_id] * copies
            out[1] += [whole_ids.tobytes()] * copies
        return out

    long = map_rows(gathered.select("doc_id", "leaves"), joined, "doc_id bigint, ids binary")
    return short.union(long)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids, text``: the text that each row's ids stand for, special tokens included.

    Null ids give an empty text.
    """

    def run(doc_ids, ids):
        tokenizer = encoder(tokenizer_path).tokenizer
        lists = [np.frombuffer(i or b"", ID).tolist() for i in ids]
        return [doc_ids, ids, tokenizer.decode_batch(lists, skip_special_tokens=False)]

    return map_rows(encoded.select("doc_id", "ids"), run, "doc_id bigint, ids binary, text string")
