"""The digests that the corpus queries report, against plain Python."""

import hashlib
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from navscore.llm import queries


def library_ids(name, text):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text or "", add_special_tokens=False).ids


def test_token_digests_and_packed_pieces(spark, tmp_folder):
    texts = {1: "Hello  wörld, it's 2013!", 2: None, 3: "", 4: "one two " * 1500, 5: "🙂中文<|endoftext|>x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_folder}/documents.parquet")

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in queries.encode_and_decode(spark, tmp_folder).collect():
        ids = library_ids("word_bpe_49k.json", texts[r.doc_id])
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), *digests)

    pieces = queries.packed_sequences(spark, tmp_folder).collect()
    for doc_id, text in texts.items():
        ids, at = [*library_ids("byte_bpe_50k.json", text), 0], 0
        for r in sorted((r for r in pieces if r.doc_id == doc_id), key=lambda r: r.start):
            part = np.array(ids[at : at + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in pieces}:
        at = 0
        for r in sorted((r for r in pieces if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
