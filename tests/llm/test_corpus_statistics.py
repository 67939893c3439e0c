"""Phrases, source vocabularies and fingerprints against brute-force versions, on rows made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from tillhouse.llm import divergence, fingerprints

SCHEMA = "doc_id long, lang string, source string, text string, n long, term string, place long"
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def some_rows() -> list[tuple]:
    rng = random.Random(6)
    words = ["the", "The", "old", "mill", "river", "Übermut", "été", "x1", "a-b", "stone", "bridge", "of"]
    rows = []
    for k in range(160):
        text = ""
        for _ in range(rng.choice([0, 1, 8, 60])):
            text += rng.choice(["old mill river bridge", "of the the the", "stone\tbridge", rng.choice(words), rng.choice(words)])
            text += rng.choice([" ", " ", " ", "  ", ", ", ".\n", "!"])
        rows.append((k * 3, rng.choice(["en", "en", "en", "de", None]), rng.choice(["a", "b", "ä", None]), text))
    rows += [(900, "fr", "only", None), (901, "fr", "other", "1 2"), (902, "und", "a", "the the the the " * 40), (903, "und", "a", "the " * 40)]
    return [(*r, 7, "clash", 1) for r in rows]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(some_rows(), SCHEMA).repartition(3).cache()


def test_source_divergence_matches_a_sum_over_all_terms(documents, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 3)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    counts, seen = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, lang, source, text, *_ in some_rows():
        own = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(own)
        seen[lang or ""].update(set(own))
    want = {}
    for lang in seen:
        terms = [t for t, docs in seen[lang].items() if docs >= 30]
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        whole = sum(groups.values(), collections.Counter())
        price = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in terms) + 5 * len(terms)) for t in terms}
        prices, usual = {s: price(c) for s, c in groups.items()}, price(whole)
        for s in groups:
            pairs = [(-sum(abs(prices[s][t] - prices[o][t]) for t in terms), o.encode(), o) for o in groups if o != s]
            tell = [(usual[t] - prices[s][t], t.encode(), t) for t in terms if groups[s][t] and prices[s][t] > usual[t]]
            for part, own in (("pair", sorted(pairs)), ("term", sorted(tell)[:50])):
                want |= {(lang, s, part, rank): (item, -value) for rank, (value, _, item) in enumerate(own, 1)}
    rows = divergence.audit_sources(documents).collect()
    assert {tuple(r[c] for c in ("lang", "source", "part", "rank")): (r["item"], r["value"]) for r in rows} == want
    assert len(rows) == len(want) and any(k[2] == "term" for k in want)


def test_fingerprints_agree_as_often_as_texts_are_alike(spark):
    rng = random.Random(3)
    texts = {}
    for k in range(60):
        texts[k * 7] = " ".join(rng.choice("abcdefghijklmnopqrst") * rng.randint(1, 9) for _ in range(rng.choice([3, 40, 400])))
    texts |= {500: None, 501: "", 502: " \n", 503: "Ä😀b c", 504: texts[0], 505: texts[0], 506: "x" * 5000}
    rows = [(k, t, "clash", "clash") for k, t in texts.items()] + [(504, texts[0], "", ""), (None, "lost", "", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, next_id string").repartition(3)
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(table).collect()}
    assert got.keys() == texts.keys()

    def similarity(a, b):
        a, b = (collections.Counter(re.findall(r"[^\x20\x09-\x0D]+", t.lower())) for t in (a, b))
        return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0

    off, ids = [], sorted(texts)
    for own, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[own] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[own]["n_chars"] == len(text) and got[own]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        off.append(got[own]["near_edited"] - similarity(text, edited))
        off.append(got[own]["near_next"] - similarity(text, following))
    assert abs(np.mean(off)) < 0.03 and np.std(off) < 0.12
    assert got[504]["fingerprint"] == got[505]["fingerprint"] == got[0]["fingerprint"] != got[7]["fingerprint"]
