"""The audit of filter orders against applying every order to every document."""

import itertools

import numpy as np
import pytest

from exceedance.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, mask int, n string"
LABELS = "doc_id long, quality int, toxic int, text string"


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts that fail every mixture of filters, with copies, nulls and repeated rows."""
    rng = np.random.default_rng(5)
    texts = [None, "", " \t\n", "\x0bone\x0ctwo\r", "é" * 50 + "ABCDEF"]
    for _ in range(60):
        words = rng.choice([f"w{i}" for i in range(int(rng.choice([40, 4000])))], int(rng.choice([40, 99, 100, 300])))
        text = " ".join(words)
        text = text.upper() if rng.random() < 0.3 else text
        texts.append(text + " #" if rng.random() < 0.3 else text)
    texts += [texts[int(i)] for i in rng.integers(0, len(texts), 60)]
    langs = ["en", "de", None, ""]
    docs = [(int(i), t, langs[i % 4], "x", 1, "y") for i, t in zip(rng.permutation(len(texts)), texts)]
    docs += [docs[7], docs[7], (None, texts[6], "en", None, None, None)]
    labels = [(i, *[None if v > 1 else int(v) for v in rng.integers(0, 3, 2)], None) for i in range(0, len(texts), 2)]
    labels += [labels[3], (4, 1, 1, None), (None, 1, 1, None)]
    return docs, labels, spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)


def fails(letter, doc, docs):
    text = doc[1] or ""
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": doc[0] is not None and any(o[0] is not None and o[0] < doc[0] and (o[1] or "") == text for o in docs),
    }[letter]


def applied(docs, labels):
    """Every order, filter by filter, on the documents of each part."""
    good = {i for i, q, _, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t, _ in labels if t == 1 and i is not None}
    failed = [{f for f in "ABCDE" if fails(f, d, docs)} for d in docs]
    result = {}
    for part in {d[2] or "" for d in docs}:
        members = [k for k, d in enumerate(docs) if (d[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = members
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in failed[k]]
                redundant = sum(f in failed[k] for k in members) - len(gone)
                left = [k for k in left if k not in gone]
                shapley[f] += len(gone)
                result[part, order, step] = [
                    len(left), len(gone), redundant, sum(failed[k] == {f} for k in members),
                    sum(docs[k][0] in good for k in gone), sum(docs[k][0] in toxic for k in gone),
                ]
        for (p, order, step), row in result.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return result


def test_every_order_equals_applying_the_filters(tables):
    docs, labels, doc_table, label_table = tables
    got = filter_audit.filter_interactions(doc_table, label_table).collect()
    expected = applied(docs, labels)
    assert len(got) == len(expected) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == expected


def test_empty_tables(spark, tables):
    docs, labels = tables[2:]
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0
    assert {(r.good_lost, r.toxic_lost) for r in filter_audit.filter_interactions(docs, labels.limit(0)).collect()} == {(0, 0)}


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_intervals_cover_each_order_once(size):
    letters = "ABCDE"[:size]
    orders = ["".join(p) for p in itertools.permutations(letters)]
    assert [filter_audit.order_of(r, letters) for r in range(len(orders))] == orders
    covered = {(m, r): step for m, step, first, end in filter_audit.removal_intervals(size) for r in range(first, end)}
    for (mask, rank), step in covered.items():
        assert step == 1 + min(i for i, f in enumerate(orders[rank]) if mask >> letters.index(f) & 1)
    assert len(covered) == (2**size - 1) * len(orders)
