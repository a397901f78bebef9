"""Text operators on small rows built here; every text, address and credential is made up."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from exceedance.llm import (
    decontamination,
    fingerprints,
    language,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    token_counts,
    tool_calls,
    url_filter,
)

WORDS = [f"word{i}" for i in range(400)]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, found string"


def text(seed: int, n: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, a very long one, a repeated one, and columns with clashing names."""
    texts = [None, "", "   ", text(1), text(1), "x" * 200_000, "é 1 " * 20_000, "one two"]
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "host.org", None, "k", "f") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, text(2), None, None, None, None, None)], DOCS)


def rows_by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_near_duplicates_link_edited_copies(spark, odd):
    base = text(3).split()
    near, far = [*base], [*base]
    near[40] = "changed"  # 5 of 76 shingles differ
    for i in range(4, 80, 8):
        far[i] = "changed"
    rows = [(10, " ".join(base)), (4, " ".join(near)), (7, " ".join(far)), (12, " ".join(base).upper())]
    got = rows_by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.component_id for i, r in got.items()} == {10: 4, 4: 4, 12: 4, 7: 7}
    got = rows_by_id(near_duplicates.near_duplicates(odd))
    assert [got[i].component_id for i in (0, 1, 2, 3, 4, None)] == [0, 1, 2, 3, 3, None]
    assert near_duplicates.one_per_component(odd).columns == odd.columns
    assert near_duplicates.one_per_component(odd).count() == odd.count() - 1
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_links_between_members_far_from_their_centres(spark, monkeypatch):
    """Edited copies of one text, many of them nearer to each other than to the text itself."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = np.random.default_rng(11)
    base = text(12, 200).split()
    texts = [" ".join(base)]
    for family in range(40):
        parent = [*base]
        for i in rng.choice(200, rng.integers(2, 16), replace=False):
            parent[i] = f"family{family}"
        for child in range(4):
            copy = [*parent]
            for i in rng.choice(200, rng.integers(1, 8), replace=False):
                copy[i] = f"child{family}x{child}"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    got = rows_by_id(near_duplicates.near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string")))
    assert len(set(component)) > 5
    assert [got[i].component_id for i in range(len(texts))] == component


def test_components_of_a_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component_id for r in near_duplicates.components(links).collect()} == {0}


def test_benchmark_passages_are_found_with_offsets(spark, odd):
    question = text(5, 14)
    held = "Intro! " + question.replace(" ", ", ").upper() + " end"
    docs = spark.createDataFrame([(1, held), (2, text(6)), (3, " ".join(question.split()[:9]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    got = rows_by_id(decontamination.benchmark_report(docs, items))
    assert (got[1].n_words, got[1].n_hit, got[1].n_items) == (16, 14, 1)
    assert got[1].items_sha256 == hashlib.sha256(b"7").hexdigest()
    (begin, end), = got[1].spans
    assert held[begin:end] == question.replace(" ", ", ").upper()
    assert not got[2].contaminated and not got[3].contaminated
    assert decontamination.benchmark_report(odd, items.limit(0)).where("contaminated").count() == 0
    assert decontamination.without_benchmark_hits(odd, items).columns == odd.columns


def test_language_follows_text_then_other_evidence(spark, odd):
    said = {"en": "the house and the garden with that thing", "de": "das haus und der garten mit dem ding"}
    rows = [(i, said[k], k, f"{k}.site") for i, k in enumerate(["en", "de"] * 30)]
    rows += [(100, said["de"], "en", "de.site"), (101, "", None, "de.site"), (102, None, "en", None)]
    got = rows_by_id(language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all(got[i].language == "de" for i in (1, 100, 101)) and got[102].language == "en"
    assert language.with_known_language(odd).columns == odd.columns
    assert language.identify_languages(odd.limit(0)).count() == 0


def test_language_with_a_small_share(spark):
    said = {"en": "the house and the garden with that thing", "de": "das haus und der garten mit dem ding", "fi": "talo ja puutarha jossa on se asia"}
    rows = [(i, said[k], k, "one.site") for i, k in enumerate(["fi"] * 10 + ["en", "de"] * 995)]
    rows += [(5000, said["fi"], None, None)]
    got = rows_by_id(language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all((got[i].language, got[i].kept) == ("fi", True) for i in [*range(10), 5000])
    assert (got[10].language, got[11].language) == ("en", "de")


def test_spellings_of_one_declared_language(spark):
    said = {"en": "the house and the garden with that thing", "de": "das haus und der garten mit dem ding"}
    ways = ["en", "EN", "en-US", " en_GB"]
    rows = [(i, said["en"], ways[i % 4], "one") for i in range(90)] + [(i, said["de"], "de", "one") for i in range(90, 120)]
    got = rows_by_id(language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all((got[i].language, got[i].declared, got[i].kept) == ("en", "en", True) for i in range(90))
    assert all((got[i].language, got[i].kept) == ("de", True) for i in range(90, 120))


def test_address_suffix_decides_pages_without_text(spark):
    """Made-up pages; the last two have nothing but an address."""
    said = {"fr": "la maison et le jardin avec cette chose", "de": "das haus und der garten mit dem ding"}
    page = lambda k: f"<!DOCTYPE html><HTML class=x lang='{k}-XX'><style>p {{}}</style><p>{said[k]}</p></html>"
    rows = [(i, f"https://www.site{i % 40}.{k}:80/a?b", page(k)) for i, k in enumerate(["fr", "de"] * 100)]
    rows += [(500, "http://me@New.FR/x", None), (501, "http://new.de", "<p></p>"), (502, None, "")]
    pages = language.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    first = pages.where("doc_id = 0").first()
    assert (first.text.split(), first.lang, first.source) == (said["fr"].split(), "fr-XX", "www.site0.fr")
    got = rows_by_id(language.identify_languages(pages))
    assert (got[0].language, got[1].language, got[500].language, got[501].language) == ("fr", "de", "fr", "de")


def plain_personal_data(text):
    """Spans of the checked kinds, by Python's patterns and plain checks."""

    def luhn(digits):
        return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), i, m.end(), kind) for i, (kind, (p, valid)) in enumerate(kinds.items()) for m in re.finditer(p, text) if valid(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_checked_kinds_equal_plain_patterns(spark):
    """Texts put together at random from pieces of all kinds, so that matches touch, overlap and fail."""
    rng = np.random.default_rng(8)
    pieces = ["4111 1111 1111 1111", "5500-0000-0000-0004", "10.0.0.3", "1.2.3.4.5", "999.1.1.1", "+1 (22) 333-4444", "+44 20 7946 0958", "a@b.co",
              "x.y+z@mail.example", "@", "é", "😀", " ", " ", ".", "-", "+", "7", "12", "(", "word", "\n"]
    texts = ["".join(rng.choice(pieces, int(rng.integers(0, 25)))) for _ in range(600)] + [None, "", "1 " * 30_000 + "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.personal_data_report(docs).collect():
        expected = plain_personal_data(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), texts[r.doc_id][:500]
        assert r.n_card == expected.count("card") and set(expected.split(",")) <= {*r.spans.split(","), ""}


def test_a_number_beside_a_phone_number_is_left(spark):
    docs = spark.createDataFrame([(1, "as in 2021 555-123-4567, call 555-123-4567 18"), (2, "1 22 " * 50_000 + "3x")], "doc_id long, text string")
    got = rows_by_id(personal_data.redacted(docs))
    assert got[1].text == "as in 2021 [NUMBER], call [NUMBER] 18" and got[2].text == "1 22 " * 50_000 + "3x"


def test_marks_of_overlapping_spans(spark, monkeypatch):
    """Redaction against cutting the text span by span, with spans given at random."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(40):
        text = "".join(rng.choice(list("abé😀 \n"), int(rng.integers(0, 5000))))
        starts = rng.integers(0, len(text), int(rng.integers(0, 9))).tolist() if text else []
        rows.append((i, text, sorted((s, 0, min(len(text), s + int(rng.integers(1, 1500))), "ip") for s in starts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, given array<struct<start:int,rank:int,end:int,kind:string>>")
    monkeypatch.setattr(personal_data, "with_personal_data", lambda d: d.withColumn("found", F.col("given")))
    for r in personal_data.redacted(docs).collect():
        at, out = 0, ""
        for start, _, end, _ in r.given:
            out += rows[r.doc_id][1][at:start] + "[IP]" if start >= at else ""
            at = max(at, end)
        assert r.text == out + rows[r.doc_id][1][at:]


def test_personal_data_is_found_and_redacted(spark, odd):
    said = "é ann@mail.example.org, 10.0.0.300, 10.0.0.3, 4111 1111 1111 1111, +1 (22) 333-4444 password=7602ad27cf5550de1c in 2021-03-04"
    docs = spark.createDataFrame([(1, said, 5)], "doc_id long, text string, n_chars int")
    row = personal_data.personal_data_report(docs).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert row.spans.startswith("email:2:22,ip:36:44,card:46:65")
    clean = personal_data.redacted(docs).first()
    assert clean.text == "é [EMAIL], 10.0.0.300, [IP], [CARD], [PHONE] password=[SECRET] in 2021-03-04"
    assert clean.n_chars == len(clean.text)
    got = personal_data.redacted(odd)
    assert got.columns == odd.columns and got.count() == odd.count()


def test_selector_is_right_on_unseen_examples(spark):
    probability, threshold = personal_data.fit_selector(spark, 3000)
    names = list(personal_data.FEATURES)
    fresh = personal_data.training_examples(spark, 4000).where("id >= 3000")
    rows = fresh.select("personal", *personal_data._features(F.col("value"), F.col("before")))
    judged = rows.select("personal", (probability(lambda i: F.col(names[i])) >= threshold).alias("chosen")).toPandas()
    assert judged[judged.chosen].personal.mean() > 0.97
    assert judged[judged.personal == 1].chosen.mean() > 0.6


def test_rates_meet_targets_and_drop_toxic_text(spark, odd):
    insult = " ".join(["idiot moron"] * 3)
    rows = [(i, text(i, 60) + (f" {insult}" if i % 5 == 0 else " ||| !!! ###" * 20 if i % 5 == 1 else "")) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 1), int(i % 5 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    got = mixing.with_rates(docs, labels).toPandas()
    unseen = got[got.doc_id >= 600]
    assert (np.stack(unseen.domains).argmax(1) == np.select([unseen.doc_id % 5 == 0, unseen.doc_id % 5 == 1], [2, 1], 0)).mean() > 0.95
    totals = (np.stack(got.domains) * (got.rate * got.tokens).to_numpy()[:, None]).sum(0) / got.tokens.sum()
    assert totals == pytest.approx([0.9, 0.095, 0.005], abs=0.005)
    assert mixing.with_rates(odd, labels.limit(0)).where("rate = 1").count() == odd.count()
    assert mixing.with_rates(odd, labels).count() == odd.count()


def test_fingerprints_locate_edits(spark, odd):
    a = "First line.\nSecond line.\n\nThird line."
    b = a.replace("Second", "Another")
    x, y = fingerprints.fingerprint(a), fingerprints.fingerprint(b)
    assert fingerprints.likeness(x, x) == 1 and 0 < fingerprints.likeness(x, y) < 1
    assert fingerprints.edited_paragraphs(x, y) == [(0, 1)]
    docs = spark.createDataFrame([(5, "abcd"), (9000, "12345678"), (2, "zz")], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next_text(docs).collect()}
    assert got == {9000: "abcd", 5: "zz", 2: "12345678"}
    assert fingerprints.fingerprint_report(odd).count() == odd.count()


def test_fingerprints_of_sparse_ids_against_plain_edits(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "DOCUMENTS_PER_BLOCK", 7)
    rng = np.random.default_rng(9)
    ids = [int(i) for i in rng.integers(-(2**62), 2**62, 60)] + list(range(40))
    texts = [None, "", "\n\n\n", *("".join(rng.choice(list("ab. é😀\n"), int(rng.integers(0, 300)))) for _ in ids[3:])]
    texts[9] = texts[8]
    got = rows_by_id(fingerprints.fingerprint_report(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")))
    order = sorted(zip(ids, (t or "" for t in texts)), reverse=True)
    for (i, own), (_, after) in zip(order, order[1:] + order[:1]):
        r, half = got[i], len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        root, branches = r.fingerprint.split(":")
        assert root == fingerprints.root_of(branches)
        assert (r.fingerprint == r.edited_fingerprint) == (own == edited) == (r.near_edited == 1)
        assert 0 <= r.near_next <= 1 and (r.near_next == 1) == (own == after)
    assert got[ids[8]].fingerprint == got[ids[9]].fingerprint


def test_licenses(spark, odd):
    rows = [(i, text(i)) for i in range(30)]
    rows += [(50, "x. Licensed under the Apache-License, Version 2.0."), (51, "Licensed under CC BY-NC 4.0"), (52, "the mit licenses")]
    got = rows_by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (got[50].n_base, got[50].first_word, got[50].last_word, got[50].base_labels) == (1, 4, 4, "apache")
    assert (got[51].base_labels, got[51].labels) == ("cc-by", "cc-by,cc-by-nc")
    assert (got[52].n_words, got[52].labels, got[1].labels) == (3, "", "")
    assert licenses.scan_licenses(odd).count() == odd.count()


def test_two_licenses_in_one_document(spark):
    pairs = list(itertools.combinations(licenses.TEMPLATES, 2))
    rows = [(i, f"{a[2]} {text(i, 20)} {b[2]}") for i, (a, b) in enumerate(pairs)]
    rows += [(i, text(i)) for i in range(len(pairs), 1000)]
    got = rows_by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(a[0], b[0]) for i, (a, b) in enumerate(pairs) if not {a[0], b[0]} <= set(got[i].labels.split(","))] == []


@pytest.mark.parametrize("every", [1, 3])
def test_license_that_many_documents_carry(spark, every):
    notice = next(t for label, _, t in licenses.TEMPLATES if label == "bsd")
    rows = [(i, text(i, 20) + (f" {notice}" if i % every == 0 else "")) for i in range(90)]
    got = rows_by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(r.labels == ("bsd" if i % every == 0 else "") for i, r in got.items())


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/a?x", "https://a.example.com/en/b#t", "http://example.com", "http://x.net/es/1", "nothing", None, "http://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(list(url_filter.RULES.items()), "rule string, verdict string")
    got = rows_by_id(url_filter.judge_pages(pages, rules), "page_id")
    expected = ["www.example.com/en/", "example.com/en/", None, "net/es/", None, None, "com/"]
    assert [got[i].rule for i in range(7)] == expected
    assert [got[i].verdict for i in range(7)] == ["allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert url_filter.judge_pages(pages, rules.limit(0)).where("verdict = 'allow'").count() == 7


def test_token_batches_count_once(spark, tmp_dir):
    schema = "source string, lang string, tokenizer string, tokens long"
    old = spark.createDataFrame([("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, "en", "v1", 1)], schema)
    assert token_counts.commit_batch(tmp_dir, "first", token_counts.signed_changes(old))
    assert not token_counts.commit_batch(tmp_dir, "first", token_counts.signed_changes(old))
    revised = token_counts.signed_changes(spark.createDataFrame([("a", "en", "v1", 7)], schema), old.where("tokens <> 10"))
    assert token_counts.commit_batch(tmp_dir, "second", revised)
    assert [tuple(r) for r in token_counts.totals(spark, tmp_dir).collect()] == [("a", "en", "v1", 2, 17)]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, "a", "find", '{"q": "x", "n": {"b": 1, "a": [2]}}', None), (1, "b", "find", '{"q": 5}', "a"), (1, "c", "find", '{"q":"x"}', "b"),
        (1, "d", "find", '{"q":"y"}', "e"), (1, "e", "find", '{"q":"y"}', "d"), (1, "f", "other", "{}", None), (1, "g", "find", "{bad", "gone"),
    ]
    results = spark.createDataFrame([(1, "a", "r1"), (2, "z", "stray")], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "object", False)], "name string, argument string, type string, required boolean")
    df = spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, after string")
    got = rows_by_id(tool_calls.link_tool_calls(df, results, tools), "call_id")
    assert {k: (r.step, r.status) for k, r in got.items()} == {
        "a": (0, "ok"), "b": (1, "invalid arguments"), "c": (2, "unanswered"), "d": (None, "circular"), "e": (None, "circular"),
        "f": (0, "unknown tool"), "g": (0, "invalid arguments"), "z": (None, "no call"),
    }
    assert got["a"].json == '{"arguments":{"n":{"a":[2],"b":1},"q":"x"},"call_id":"a","name":"find","result":"r1"}'


def test_conversations_may_use_the_same_call_ids(spark):
    calls = [(c, f"call_{i}", "find", f'{{"q":"{c}"}}', f"call_{i - 1}" if i else None) for c in (1, 2, None) for i in range(2)]
    results = [(c, "call_0", f"result {c}") for c in (1, 2, None)] + [(3, "call_0", "stray")]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame([("find", "q", "string", True)], "name string, argument string, type string, required boolean"),
    ).collect()
    expected = {(c, f"call_{i}", i, "unanswered" if i else "ok") for c in (1, 2, None) for i in range(2)} | {(3, "call_0", None, "no call")}
    assert len(got) == 7 and {(r.conv_id, r.call_id, r.step, r.status) for r in got} == expected
    assert all(f'"result":"result {r.conv_id}"' in r.json for r in got if r.status == "ok")
