"""Classes of similar texts, held against a comparison of every pair."""

import random

from tillhouse.operators import lookalikes


def test_classes_equal_those_of_all_pairs(spark, monkeypatch):
    # Made-up product names, some with long notes of few words that are nearly all alike.
    rng = random.Random(7)
    names = [f"{a} {b}" for a in ("RED", "BLUE", "WOODEN", "PAPER") for b in ("MUG", "LANTERN", "CAKE STAND", "CLOCK")]
    notes = "STOCK AISLE LABEL CRATE SHELF RETURNED COLOUR SUPPLIER BATCH ÜBER".split()
    texts = {*names, *(f"{n}S" for n in names), "?", "X"}
    texts |= {f"{rng.choice(names)} {' '.join(rng.choices(notes, k=rng.choice([5, 20, 60])))}" for _ in range(150)}
    texts = sorted(texts)

    sets = [{f"  {t}  "[i : i + 3] for i in range(len(t) + 2)} for t in texts]
    cluster = list(texts)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if cluster[j] < cluster[i] and 1 - len(a & b) / len(a | b) < 0.25:
                    cluster[i], changed = cluster[j], True

    monkeypatch.setattr(lookalikes, "BLOCK", 16)
    out = lookalikes.lookalike_classes(spark.createDataFrame([(t,) for t in texts], "text string"), 0.25)
    assert sorted(map(tuple, out.collect())) == list(zip(texts, cluster))
    assert 1 < len(set(cluster)) < len(texts) - 50


def test_trigrams_beyond_one_slice_are_compared(monkeypatch):
    sets = [lookalikes.trigrams(t) for t in ("WHITE HANGING HEART", "WHITE HANGING HEARTS", "JUMBO BAG")]
    monkeypatch.setattr(lookalikes, "_TERMS", 4)
    a, b = lookalikes.similar_sets(sets, sets, 0.25)
    assert sorted(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)]
