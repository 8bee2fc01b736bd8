"""Held-out accuracy and edge cases of the quality scores."""

import os

import numpy as np
import pyarrow as pa

from feedframe.llm.quality import (
    FEATURES,
    Features,
    QualityModel,
    _margins,
    document_quality,
    features_of,
    train_quality_model,
    with_quality_score,
)


def test_linear_time_sum_equals_all_pairs():
    random = np.random.default_rng(1)
    model = QualityModel(0.3, random.normal(size=FEATURES), random.normal(size=(FEATURES, 4)))
    index, value = random.integers(0, FEATURES, 9), random.normal(size=9)
    pairs = sum(
        value[i] * value[j] * model.vectors[index[i]] @ model.vectors[index[j]]
        for i in range(9)
        for j in range(i)
    )
    margin = _margins(model, Features(np.array([0, 9]), index, value))[0][0]
    assert np.isclose(margin, 0.3 + value @ model.weights[index] + pairs)


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    good = rows.quality == 1
    ranks = rows.score.rank()
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    print("area under the curve", area, "accuracy", (rows.predicted == rows.quality).mean())
    assert area > 0.95 and (rows.predicted == rows.quality).mean() > 0.95


def test_odd_texts_and_columns(spark):
    texts = [None, "", " \n", "x" * 300000, "a b " * 50000]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id long, text string, index string")
    model = train_quality_model(df.selectExpr("text", "CAST(NULL AS INT) AS quality"))
    rows = with_quality_score(df, model).collect()
    assert [(r.id, r.text, r["index"]) for r in rows] == [(i, t, "kept") for i, t in enumerate(texts)]
    assert all(0 <= r.quality_score <= 1 for r in rows)
    assert len(features_of(pa.array([None, ""])).index) == 2
    assert with_quality_score(df.limit(0), model).count() == 0
