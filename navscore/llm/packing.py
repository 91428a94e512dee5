"""Packing tokenized documents into sequences of fixed length.

A document's ids, closed by an end id, are cut into full pieces and a rest.
Pieces are dealt into random groups of about ``group_docs`` documents, and each
group is packed on its own, first-fit decreasing: longest pieces first, each
into the first sequence with room.  A tournament tree over the sequences' free
space finds that sequence in logarithmic time.  Groups are large enough for
small gaps and small enough for one task, whatever the size of the table.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navscore.llm.bpe import encoder
from navscore.llm.common import map_rows

ID = np.dtype("<u4")
GROUP_DOCS = 4096

_encodings: dict[str, object] = {}


def byte_level_encoding(path: str):
    """The byte-level tokenizer of a ``tokenizers`` file, as a tiktoken encoding.

    Its merges are in the order of their ids, so ids serve as ranks and both
    libraries give the same ids; this one is about three times as fast.
    """
    import tiktoken

    if path not in _encodings:
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        special = {t["content"]: t["id"] for t in held["added_tokens"]}
        # Byte-level files write bytes as printable characters: those that print stand for themselves.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in held["model"]["vocab"].items() if t not in special}
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        _encodings[path] = tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[path]


def token_ids(path: str, text: str) -> list[int]:
    """Ids of a text as the ``tokenizers`` library gives them."""
    try:
        return byte_level_encoding(path).encode(text, allowed_special="all")
    except ValueError:  # the faster library gives up on about a million white-space characters in a row
        return np.frombuffer(encoder(path).plain([text])[0], ID).tolist()


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int) -> DataFrame:
    """``doc_id, start, ids, doc_tokens``: each document's ids cut every ``length`` ids."""

    def run(doc_ids, texts):
        out = [[], [], [], []]
        for doc_id, text in zip(doc_ids, texts):
            ids = np.array([*token_ids(tokenizer_path, text or ""), end_id], ID)
            for start in range(0, len(ids), length):
                for column, value in zip(out, (doc_id, start, ids[start : start + length].tobytes(), len(ids))):
                    column.append(value)
        return out

    return map_rows(docs.select("doc_id", "text"), run, "doc_id bigint, start bigint, ids binary, doc_tokens bigint")


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item; no item is larger than ``capacity``.

    Node ``i`` of the tournament tree holds the larger free space of nodes ``2i``
    and ``2i + 1``; the leaves are the bins, in order.
    """
    n = max(1, len(sizes))
    leaves = 1 << (n - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, length: int, groups: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    A piece's group is a hash of its document and start, so runs repeat exactly
    and no source, long document or run of copies gathers in one group.
    """
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    schema = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

    def run(key, group):
        import pyarrow as pa

        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sizes = np.array([len(i.as_buffer()) // ID.itemsize for i in group["ids"]], np.int64)
        bins, offsets = first_fit_decreasing(sizes, length)
        group = group.drop_columns(["dealt"])
        group = group.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
        return group.append_column("offset", pa.array(offsets))

    return dealt.groupBy("dealt").applyInArrow(run, schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0, group_docs: int = GROUP_DOCS
) -> DataFrame:
    """Every piece of every document with its place: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are little-endian unsigned 32-bit integers.  A null or empty text is
    its end id alone; repeated rows are packed each; an empty table gives no rows.
    """
    groups = docs.count() // group_docs + 1
    return pack(token_pieces(docs, tokenizer_path, length, end_id), length, groups)
