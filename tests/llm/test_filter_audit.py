import re
from collections import Counter
from itertools import permutations

import numpy as np

from eventide.llm.filter_audit import audit_filters, mark_suspects
from tests.llm.conftest import ODD_TEXTS, words_of

LABELS = "doc_id long, quality int, toxic int, part string, mask string"


def failures(text):
    words = words_of(text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def audited(texts, source, labels):
    """Every order applied to one document after another."""
    docs = []
    for doc_id, text in texts:
        text = text or ""
        ids = [i for i, t in texts if (t or "") == text and i is not None]
        failed = failures(text) | {"E": bool(ids) and (doc_id is None or min(ids) < doc_id)}
        marks = [(quality, toxic) for i, quality, toxic in labels if i is not None and i == doc_id]
        docs.append((source(doc_id) or "", failed, any(q == 1 for q, _ in marks), any(t == 1 for _, t in marks)))
    found, removals = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d[1:] for d in docs if d[0] == part]
            everyone = left
            for step, name in enumerate(order, start=1):
                removed = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                failing = [d for d in everyone if d[0][name]]
                only = [d for d in failing if sum(d[0].values()) == 1]
                removals[part, name] += len(removed)
                found[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed), len(only), sum(d[1] for d in removed), sum(d[2] for d in removed)
                ]
    return {key: (*counts, removals[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def rows_by_key(audit):
    rows = audit.collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_odd_documents(spark, odd_documents):
    labels = [(1, 1, 0), (2, 0, 1), (6, 1, 1), (6, 0, 0), (7, None, 1), (10, 1, None), (None, 1, 1), (99, 1, 1)]
    marks = spark.createDataFrame([(*row, "x", "x") for row in labels], LABELS)
    texts = [*ODD_TEXTS, (11, "a source that is missing")]
    assert rows_by_key(audit_filters(odd_documents, marks)) == audited(texts, lambda i: None if i == 11 else "a", labels)


def test_documents_that_fail_any_mix_of_filters(spark, make_documents):
    plain = " ".join(f"w{i}" for i in range(60))
    texts = [plain, plain + " #", plain.upper(), "word " * 70, "Some SHORT text", plain, "word " * 70, plain, "WORD * " * 50, ""]
    rows = [(i, texts[i * 7 % len(texts)] + ("" if i % 3 else f" {i}")) for i in range(60)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 60, 2)]
    marks = spark.createDataFrame([(*row, "x", "x") for row in labels], LABELS)
    docs = make_documents(rows[:40], source="a").union(make_documents(rows[40:], source="b"))
    assert rows_by_key(audit_filters(docs, marks)) == audited(rows, lambda i: "a" if i < 40 else "b", labels)


def test_no_documents(spark, no_documents):
    assert audit_filters(no_documents, spark.createDataFrame([], LABELS)).count() == 0


def test_the_filter_clears_unique_rows_only(spark):
    numbers = np.arange(40_000)
    rows = spark.createDataFrame([(int(n % 30_000),) for n in numbers], "n long").repartition(5).selectExpr("n", "xxhash64(n) as hash")
    marked = mark_suspects(rows)
    assert marked.count() == len(numbers)
    assert marked.filter("n < 10000 and not suspect").count() == 0
    assert marked.filter("n >= 10000 and suspect").count() < 1_000
