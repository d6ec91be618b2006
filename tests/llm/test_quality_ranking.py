"""Quality scores on held-out labels and on odd rows."""

from __future__ import annotations

import numpy as np

from headway.llm import quality_ranking as qr


def test_held_out_labels_are_predicted(spark, data_root):
    found = qr.document_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    for kind in (0, 1):
        of_kind = [r.predicted == kind for r in rows if r.quality == kind]
        assert len(of_kind) > 100 and np.mean(of_kind) > 0.95
    assert found.count() == 10_000
    assert found.where("score < 0 or score > 1 or score is null or predicted != int(score >= 0.5)").count() == 0


def test_preferred_rows_score_higher():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(1, 1, (300, 3)), rng.normal(-1, 1, (60, 3))
    ranking = qr.fit_ranking(good, bad, 60 / 360)
    assert (ranking.scores(good) > ranking.cut).mean() > 0.95 and (ranking.scores(bad) < ranking.cut).mean() > 0.85


def test_odd_rows_and_nothing_to_learn(spark, odd):
    docs = spark.createDataFrame([(1, None, "a"), (None, "", "b"), (2, "x " * 100_000, "c"), (2, "one", "d")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (5, None), (None, 0)], "doc_id long, label int")
    assert qr.keep_good_documents(docs, labels).count() == 4
    assert qr.keep_good_documents(docs.limit(0), labels.limit(0)).count() == 0
    given = spark.read.parquet(f"{odd}/documents.parquet")
    assert qr.document_quality(spark, odd).count() == given.count()


def test_features_do_not_depend_on_the_row_before():
    texts = ["One. Two", "", "é x\n", "A", "(b) 12", "\n\n"]
    together = qr.features(next(qr.slices(qr.pa.array(texts))))
    alone = [qr.features(next(qr.slices(qr.pa.array([t]))))[0] for t in texts]
    assert np.array_equal(together, np.array(alone))
