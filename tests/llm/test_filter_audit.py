"""The filter audit against applying the filters one after the other in plain Python."""

import re
from itertools import permutations

from navscore.llm.filter_audit import audit_filters, document_failures

LABELS = "doc_id bigint, quality int, toxic int"


def plain_failures(rows):
    """Letters of the filters that each row fails; ``rows`` are ``(doc_id, text, source)``."""
    texts = [(doc_id, text or "") for doc_id, text, _ in rows]
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "".join(
            letter
            for letter, fails in {
                "A": len(words) < 50,
                "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": re.search("[#$%&*|]", text),
                "E": doc_id is not None and any(i is not None and i < doc_id and t == text for i, t in texts),
            }.items()
            if fails
        )


def plain_audit(rows, good, toxic):
    judged = [(source or "", fails, doc_id) for (doc_id, _, source), fails in zip(rows, plain_failures(rows))]
    out = {}
    for part in {j[0] for j in judged}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = [j for j in judged if j[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [j for j in left if letter in j[1]]
                left = [j for j in left if letter not in j[1]]
                redundant = sum(letter in j[1] for j in gone)
                gone += removed
                removed_by[letter] += len(removed)
                unique = sum(j[1] == letter for j in judged if j[0] == part)
                lost = [sum(j[2] in marked for j in removed) for marked in (good, toxic)]
                out[part, order, step] = [len(left), len(removed), redundant, unique, *lost]
        for (of, order, step), values in out.items():
            if of == part:
                values.append(removed_by[order[step - 1]])
    return sorted((*key, *values) for key, values in out.items())


def test_audit_equals_applying_filters(spark):
    words = [f"w{k}" for k in range(60)]
    long = " ".join(words)
    # Texts made up to fail every mix of filters, with copies across sources, ids missing and repeated.
    texts = [long, long + " #", long.upper(), "too short", "SHORT %", " ".join(words[:10] * 6), "", None, "½ ½ ½ É", long + "$ " + "A" * 90]
    rows = [(10 * k + c, text, ["a", "b", None][(k + c) % 3]) for k, text in enumerate(texts) for c in range(3)]
    rows += [(None, long, "a"), (0, long, "a"), (0, long, "b"), (900, long, "b")]
    docs = spark.createDataFrame([(*r, True, "x") for r in rows], "doc_id bigint, text string, source string, good boolean, part string")
    labels = spark.createDataFrame([(0, 1, 0), (0, 1, 0), (11, 1, 1), (41, 0, 1), (42, None, None), (None, 1, 1)], LABELS)
    got = audit_filters(document_failures(docs.repartition(4), labels), "ABCDE")
    assert sorted(tuple(r) for r in got.collect()) == plain_audit(rows, {0, 11}, {11, 41})


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(document_failures(no_docs, labels), "ABCDE").count() == 0
    rows = [(r.doc_id, r.text, r.source) for r in odd_docs.collect()]
    got = audit_filters(document_failures(odd_docs, labels), "ABCDE")
    assert sorted(tuple(r) for r in got.collect()) == plain_audit(rows, set(), set())
