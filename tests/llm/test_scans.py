"""Secrets, licences, quality, language and toxicity against plain versions or held-out rows."""

import random
import re
import zlib
from collections import Counter

from navscore.llm import language, licenses, quality, secret_scan, toxicity


def checked_token(prefix, body):
    """A made-up token that carries a right checksum."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, at = divmod(value, 62)
        digits = secret_scan.BASE62[at] + digits
    return f"{prefix}_{body}{digits}"


def test_secrets_equal_whole_text_expressions():
    rng = random.Random(4)
    # Made-up credentials and near misses.
    parts = ["password", "PassWD", "secret", "toKen", "K", "ſecret", "api_key", "apikey", ": ", " = ", "='", '"', "AKIA", "ABCDEFGH12345678", "deadbeef0123456789abcdef", "abc", " ", "\n", "İ", "é"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        expected = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        names = ("assign", "access", "hex")
        assert secret_scan.find_secrets(text) == [(names[k], s, e) for s, k, e in sorted(expected)]


def test_checksums_tell_tokens_from_look_alikes():
    token = checked_token("ghp", "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5")
    assert secret_scan.find_secrets(f"see {token}.") == [("checked", 4, 4 + len(token))]
    assert secret_scan.find_secrets(f"see {token[:-1]}{'0' if token[-1] != '0' else '1'}.") == []


def test_redaction_keeps_rows_and_columns(odd_docs, no_docs):
    clean = secret_scan.redact_secrets(odd_docs)
    assert clean.schema == odd_docs.schema
    texts = Counter((r["doc_id"], r["text"]) for r in clean.collect())
    assert texts == Counter((r["doc_id"], secret_scan.redact(r["text"])) for r in odd_docs.collect())
    assert texts[9, "İstanbul [assign]\" <|endoftext|> ünḯcode 🙂"] == 2
    assert secret_scan.scan_secrets(no_docs).count() == 0


def test_licenses_found_whole_and_nearly_whole(spark, odd_docs, no_docs):
    mit = licenses.NOTICES[2][1]
    texts = ["Some words. Released under the MIT License. More.", mit.replace("merge", "join"), "permission is hereby granted, free of charge, to nobody",
             "Licensed under\nCC BY-NC 4.0", "a " * 500 + licenses.NOTICES[3][1], None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, license string")
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs).collect()}
    assert found == {(0, "MIT"), (1, "MIT"), (3, "CC-BY-NC-4.0"), (4, "Apache-2.0")}
    assert licenses.find_licenses(odd_docs).count() == 0
    assert licenses.find_licenses(no_docs).count() == 0


def test_related_licenses_are_told_apart(spark):
    sentence = "This work is licensed under the GNU {}General Public License, version {}."
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or any later version."
    )
    cases = [
        (sentence.format("", 2), {"GPL-2.0"}),
        (sentence.format("", 3), {"GPL-3.0"}),
        (sentence.format("", 2) + " " + sentence.format("", 3), {"GPL-2.0", "GPL-3.0"}),
        (sentence.format("Lesser ", "2.1"), {"LGPL-2.1"}),
        (sentence.format("Affero ", 3), {"AGPL-3.0"}),
        (notice.format(""), {"GPL"}),
        (notice.format("Affero "), {"AGPL"}),
        (notice.format("Lesser ").replace("program", "library"), {"LGPL"}),
        (notice.format("Affero ") + " " + notice.format(""), {"AGPL", "GPL"}),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id bigint, text string")
    found = {i: set() for i in range(len(cases))}
    for r in licenses.find_licenses(docs).collect():
        found[r["doc_id"]].add(r["license"])
    assert found == {i: expected for i, (_, expected) in enumerate(cases)}


def plain_containment(text, notice):
    """The share of a notice's five-word shingles that a text holds."""

    def shingles(t):
        words = re.findall(r"[^\W_]+", t.lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    return len(shingles(notice) & shingles(text)) / len(shingles(notice))


def test_altered_licenses_equal_plain_containment(spark):
    """Made-up licences from a sentence to thousands of words, with words changed, dropped and added."""
    rng = random.Random(9)
    vocabulary = [a + b for a in ("gr", "pl", "st", "tr", "m", "k", "v") for b in ("ant", "ove", "ill", "ock", "une", "ar")]
    notices = [(f"L{n}", " ".join(rng.choices(vocabulary, k=n))) for n in (5, 9, 13, 14, 24, 30, 60, 150, 400, 3000)]
    texts = []
    for _, notice in notices:
        for rate in (0, 0.01, 0.02, 0.03, 0.04, 0.06):
            words = []
            for word in notice.split():
                change = rng.choice(["swap", "drop", "add"]) if rng.random() < rate else None
                words += {"swap": ["other"], "drop": [], "add": [word, "more"], None: [word]}[change]
            texts.append(" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 2980])) + words + rng.choices(vocabulary, k=7)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r["doc_id"], r["license"]): r["containment"] for r in licenses.find_licenses(docs, notices).collect()}
    plain = {(i, name): plain_containment(text, notice) for i, text in enumerate(texts) for name, notice in notices}
    expected = {pair for pair, share in plain.items() if share >= 0.8}
    assert len(expected) > 30
    assert len(expected & found.keys()) >= 0.95 * len(expected)
    assert all(plain[pair] >= 0.78 for pair in found)  # pieces leave out the shingles across their borders
    short = {pair for pair in expected if pair[1] in ("L5", "L9", "L13", "L14", "L24", "L30")}
    assert {pair: found.get(pair) for pair in short} == {pair: plain[pair] for pair in short}


def plain_statistics(text):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words, lines = word.findall(text or ""), [x for x in (text or "").split("\n") if word.search(x)]
    phrases = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(phrases)
    repeated = {i + k for i, p in enumerate(phrases) if often[p] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_a_plain_count(spark, odd_docs, no_docs):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "b", " ", "\n", "\x0b", "\x1c", "#", "é", "　", "a b a b a b "], k=rng.randint(0, 60))) for _ in range(300)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string"))
    found = quality.text_statistics(docs).collect()
    expected = Counter((r["doc_id"], *plain_statistics(r["text"])) for r in docs.collect())
    assert Counter(tuple(r)[:6] for r in found) == expected
    assert quality.text_statistics(no_docs).count() == 0


def test_rules_learned_from_labels_hold_for_unseen_rows(spark, no_docs):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfg" for b in ("an", "ore", "ilt")]

    def text(i):
        own = [rng.choice(words) + str(rng.randrange(999)) for _ in range(60)]
        return " ".join(w + "###" if i % 4 == 0 else w for w in own)

    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, None if i % 9 == 0 else int(i % 4 != 0)) for i in range(200)], "doc_id bigint, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_documents(docs, labels).collect()}
    assert kept == {i: i % 4 != 0 for i in range(400)}
    assert quality.judge_documents(docs, labels.limit(0)).where("kept").count() == 400
    assert quality.judge_documents(no_docs, labels).count() == 0


ENGLISH = "the house and this thing with water that would bring other children through winter".split()
GERMAN = "das haus und dieses ding mit wasser welches andere kinder durch winterzeit bringt".split()


def test_language_of_words_in_switched_text(spark, odd_docs, no_docs):
    rng = random.Random(6)
    rows = [(" ".join(rng.choices(w, k=40)), n) for w, n in ((ENGLISH, "en"), (GERMAN, "de")) for _ in range(40)]
    labelled = spark.createDataFrame([*rows, (None, "en"), ("words", None), ("12", "xx")], "text string, lang string")
    model = language.train(labelled)
    assert model.labels == ["de", "en"]
    words = ENGLISH[:8] + GERMAN[:8]
    found = [model.labels[i] for i in model.word_probabilities([words])[0].argmax(axis=1)]
    assert found == ["en"] * 8 + ["de"] * 8
    result = {r["doc_id"]: r for r in language.identify(odd_docs, model).collect()}
    assert [result[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["und"] * 4
    assert result[5]["lang_pred"] == "en" and 0.5 < result[5]["score"] <= 1
    assert language.identify(odd_docs, None).where("lang_pred = 'und'").count() == odd_docs.count()
    assert language.train(labelled.limit(0)) is None
    assert language.identify(no_docs, model).count() == 0


def test_training_sees_every_language_despite_copies_and_rarity(spark):
    copied = [("das haus und das wasser", "de"), ("the house and the water", "en"), ("la maison et de l'eau", "fr")]
    labelled = spark.createDataFrame(copied * 30, "text string, lang string")
    assert language.train(labelled, sample_docs=20).labels == ["de", "en", "fr"]
    assert language.train(labelled, sample_docs=20, each_language=0).labels == ["de", "en", "fr"]
    rare = [(f"the house and {w} water {i}", "en") for i in range(30) for w in ENGLISH] + copied
    assert language.train(spark.createDataFrame(rare, "text string, lang string"), sample_docs=6).labels == ["de", "en", "fr"]


def test_forward_backward_equals_all_paths():
    from itertools import product

    import numpy as np

    rng = np.random.default_rng(0)
    evidence, transition = rng.random((2, 9, 3)) + 0.01, rng.random((3, 3)) + 0.1
    lengths = np.array([9, 6])
    evidence[1, 6:] = 1
    single, _ = language.forward_backward(evidence, lengths, transition)
    for chain, length in enumerate(lengths):
        sums = np.zeros((length, 3))
        for path in product(range(3), repeat=int(length)):
            weight = np.prod([evidence[chain, t, y] for t, y in enumerate(path)]) * np.prod([transition[a, b] for a, b in zip(path, path[1:])])
            sums[np.arange(length), path] += weight
        assert np.allclose(single[chain, :length], sums / sums.sum(axis=1, keepdims=True))


def test_chain_finds_toxic_rows_it_was_not_trained_on(spark, odd_docs, no_docs):
    rng = random.Random(9)
    # Made-up sentences; mild insults stand for toxic language.
    def text(i):
        own = rng.choices(ENGLISH, k=30)
        return " ".join([*own, *(["rubbish", "nitwit"][i % 2 :] if i % 5 == 0 else []), *(["zzz"] if i % 7 == 0 else [])])

    docs = spark.createDataFrame([(i, text(i)) for i in range(600)] + [(900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 7 == 0), int(i % 5 == 0)) for i in range(300)] + [(900, 0, 0), (901, None, 1)], "doc_id bigint, junk int, toxic int")
    chain = toxicity.train(docs, labels, ["junk", "toxic"])
    assert [link.category for link in chain.links] == ["junk", "toxic"]
    assert len(chain.links[1].weights) == len(chain.links[0].weights) + 1  # sees the first one's probability
    found = {r["doc_id"]: r["probabilities"] for r in toxicity.score(docs, chain).collect()}
    assert all((found[i][1] >= 0.5) == (i % 5 == 0) for i in range(300, 600))
    assert toxicity.score(odd_docs, chain).count() == odd_docs.count()
    assert toxicity.train(docs, labels.limit(0), ["junk", "toxic"]) is None
    assert toxicity.score(no_docs, chain).count() == 0
