"""Encoding, decoding and packing against the tokenizers library and by round trip."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from navscore.llm import bpe, packing


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids(blob):
    return np.frombuffer(blob, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_joined_leaves_equal_the_whole_text(name):
    coder, library = bpe.encoder(path(name)), Tokenizer.from_file(path(name))
    rng = random.Random(3)
    letters = "ab'stéÉİßς  \n.,!12½²<|endoftext|>́中文　\x1c\x85\xa0🙂"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(400)]
    texts += ["x" * 3000, "aaaab" * 500, "'" * 500, " " * 500, "don't<|endoftext|>stop" * 40]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids(coder.ids([text])[0]) == expected
        for size in (5, 64):
            leaves = [text[i : i + size] for i in range(0, len(text), size)]
            joined = bpe.join_leaves(coder, leaves, [np.frombuffer(i, "<u4") for i in coder.ids(leaves)])
            assert joined.tolist() == expected


def test_encode_and_decode_every_row(odd_docs, no_docs):
    file = path("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    found = bpe.decode(bpe.encode(odd_docs, file, leaf_chars=4000), file).collect()
    expected = Counter()
    for row in odd_docs.collect():
        own = library.encode(row["text"] or "", add_special_tokens=False).ids
        expected[row["doc_id"], tuple(own), library.decode(own, skip_special_tokens=False)] += 1
    assert Counter((r["doc_id"], tuple(ids(r["ids"])), r["text"]) for r in found) == expected
    assert bpe.encode(no_docs, file).count() == 0


def test_first_fit_decreasing_equals_a_plain_search():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 101, 300)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    used = []
    for item in np.argsort(-sizes, kind="stable"):
        at = next((b for b, u in enumerate(used) if u + sizes[item] <= 100), len(used))
        if at == len(used):
            used.append(0)
        assert (bins[item], offsets[item]) == (at, used[at])
        used[at] += sizes[item]


def test_packing_keeps_every_id_once(odd_docs, no_docs):
    file = path("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    pieces = packing.pack_documents(odd_docs, file, length=256, end_id=0, group_docs=4).collect()
    expected, found = Counter(), Counter()
    for row in odd_docs.collect():
        own = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        expected.update((row["doc_id"], s, tuple(own[s : s + 256]), len(own)) for s in range(0, len(own), 256))
    sequences = {}
    for p in pieces:
        found[p["doc_id"], p["start"], tuple(ids(p["ids"])), p["doc_tokens"]] += 1
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], len(p["ids"]) // 4))
    assert found == expected
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(no_docs, file).count() == 0


def test_packing_survives_endless_white_space():
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + "b"):
        assert packing.token_ids(path("byte_bpe_50k.json"), text) == library.encode(text, add_special_tokens=False).ids


def test_long_runs_are_not_remembered():
    coder = bpe.encoder(path("word_bpe_49k.json"))
    texts = [f"{k} " + "中" * 100 + str(k) for k in range(50)]
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    assert [ids(b) for b in coder.ids(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert max(map(len, coder.runs)) <= bpe.REMEMBERED_CHARS
