"""Learnt scorers on held-out rows, and vector operators against all pairs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillhouse.llm import embedding_links, neighbours, quality, toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_quality_agrees_with_labels_it_never_saw(spark, folder):
    found = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet").drop("toxic")
        .withColumnRenamed("quality", "label"), "doc_id").groupBy("label").agg(F.avg(F.col("clean").cast("int"))).collect()
    kept = dict(found)
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_toxicity_holds_on_held_out_labels(spark, folder):
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.learn_severity(documents, labels.where("doc_id % 4 <> 0"))
    scored = toxicity.score_severity(documents, model).withColumnRenamed("toxic", "verdict")
    held_out = scored.join(labels.where("doc_id % 4 = 0"), "doc_id")
    shares = dict(held_out.groupBy("toxic").agg(F.avg(F.col("verdict").cast("int"))).collect())
    assert shares[1] > 0.8 and shares[0] < 0.01
    assert (np.diff(model.thresholds) > 0).all()


def test_scorers_take_odd_rows(spark):
    rows = [(1, None, 9.0), (2, "", 9.0), (3, "fine words", 9.0), (3, "fine words", 9.0)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, quality double")
    for table in (odd, odd.limit(0)):
        scored = quality.score_quality(table, quality.learn_quality(table))
        assert scored.count() == table.count() and scored.columns == ["doc_id", "text", "quality", "clean"]
        labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
        severity = toxicity.score_severity(table, toxicity.learn_severity(table, labels))
        assert severity.where("toxic").count() == 0 and severity.count() == table.count()


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up clusters, copies and vectors that cannot be compared."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16)).round(3)
    x[:150] = x[0] + rng.normal(size=(150, 16)) * 0.12
    x[150:160] = x[150]
    rows = [(i, v.tolist(), int(i % 3) if i % 50 else None) for i, v in enumerate(x)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] * 16, 1)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_embedding_links_match_all_pairs(vectors):
    rows, table = vectors
    x = np.array([r[1] for r in rows[:600]], np.float32).astype(float)
    unit, label = x / np.linalg.norm(x, axis=1, keepdims=True), np.array([-1 - r[0] if r[2] is None else r[2] for r in rows[:600]])
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(600, dtype=bool)
    lowest = np.arange(600)
    for _ in range(600):
        lowest = np.minimum(lowest, np.where(close, lowest, 600).min(axis=1))
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_links.link_vectors(table).collect()}
    want = {i: (int(close[i].sum()), int(lowest[i]), bool(lowest[i] == i)) for i in range(600)}
    assert got == want | {i: (0, i, True) for i in range(1000, 1004)}


def test_neighbours_are_nearly_all_found(vectors):
    rows, table = vectors
    x = np.array([r[1] for r in rows[:600]], np.float32).astype(float)
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        score[query] = np.inf
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(600), score))[:10].tolist()))
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and own["score"].is_monotonic_increasing
        assert np.allclose(own["score"], score[own["vec_id"]])
    assert hits >= 0.9 * 10 * 30


def test_clustered_vectors_need_few_lists():
    rng = np.random.default_rng(8)
    x = (rng.normal(size=(50, 1, 16)) * 10 + rng.normal(size=(50, 40, 16))).reshape(-1, 16)
    x = x[rng.permutation(len(x))]
    apart = rng.normal(size=(2000, 16))
    few, many = (neighbours.visits_needed(v, neighbours.centres(v, 40), 10, 0.97) for v in (x, apart))
    assert few <= 5 < many <= 40
    assert neighbours.visits_needed(x[:1], x[:1], 10, 0.97) == 1


def test_neighbours_across_shelves_and_blocks_of_queries(spark, folder, monkeypatch):
    monkeypatch.setattr(neighbours, "SHELF_ROWS", 300)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 20)
    table = spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 4000")
    rows = table.where(neighbours.is_comparable()).toPandas()
    ids, x = rows["vec_id"].to_numpy(), neighbours.matrix(rows["embedding"])
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for query_id, own in found.groupby("query_id"):
        score = np.sqrt(((x - x[ids == query_id][0]) ** 2).sum(axis=1))
        score[ids == query_id] = np.inf
        hits += len(set(own["vec_id"]) & set(ids[np.lexsort((ids, score))[:10]]))
    assert len(found) == 10 * (ids % 100 == 0).sum() and hits >= 0.9 * len(found)


def test_neighbours_of_tiny_tables(spark):
    rows = [(100, [1.0, 0.0]), (100, [1.0, 0.0]), (7, [1.0, 0.5]), (8, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = table.where("vec_id = 7")
    assert neighbours.nearest(table.limit(0), asked).count() == 0
    assert neighbours.nearest(asked, asked).count() == 0
    assert neighbours.nearest(table, asked.limit(0)).count() == 0
    assert [tuple(r) for r in neighbours.nearest(table, asked).orderBy("rank").collect()] == [(7, 1, 100, 0.5), (7, 2, 100, 0.5)]


def test_pipeline_stages_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, folder).checkpoint()
        assert kept.columns == documents.columns and 0 < kept.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_quality_does_not_depend_on_neighbouring_rows():
    """Random bytes made up for the test, with rows longer than a block."""
    rng = np.random.default_rng(4)
    rows = [rng.integers(32, 127, n).astype(np.uint8) for n in (5, 0, 300, 1, 600_000, 0, 40, 262_144, 7)]
    together = np.concatenate(rows)
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
    found = quality.features(together, offsets, quality.measure(together, offsets))
    for row, own in zip(rows, found):
        alone = np.array([0, len(row)])
        assert np.allclose(own, quality.features(row, alone, quality.measure(row, alone))[0])
        pairs = np.sqrt(np.bincount((row[:-1].astype(int) * 259 + row[1:]) * 40503 >> 4 & 1023, minlength=1024) / max(1, len(row) - 1))
        assert np.isclose(own.sum(), pairs.sum() + len(quality.RULES))


def test_quality_is_the_same_for_every_partitioning(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 3000")
    first = quality.learn_quality(documents, 500)
    again = quality.learn_quality(documents.repartition(7, "text").orderBy(F.desc("doc_id")), 500)
    assert np.array_equal(first.weights, again.weights) and first.intercept == again.intercept
