import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from donorscope.jobs import models
from donorscope.jobs.inputs import featured_forms
from donorscope.ml import evaluation, preparation
from oracle import sf_dir


def test_fill_values_and_population_scaling(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (4.0, "a"), (None, None)], "x double, c string")
    fills = preparation.fit_fill_values(df, ["x"], ["c"])
    assert fills == {"x": 2.5, "c": "a"}
    stats = preparation.fit_standardizer(df.where("x IS NOT NULL"), ["x"])
    z = [r[0] for r in df.where("x IS NOT NULL").select(preparation.standardize_column("x", *stats["x"])).collect()]
    assert z == pytest.approx([-1.3416, -0.4472, 0.4472, 1.3416], abs=1e-4)
    constant = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    s = preparation.fit_standardizer(constant, ["x"])
    assert [r[0] for r in constant.select(preparation.standardize_column("x", *s["x"])).collect()] == [0.0, 0.0]


def test_metrics_on_a_worked_example(spark):
    preds = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "target int, probability_eligible double") \
        .withColumn("prediction", (F.col("probability_eligible") >= 0.5).cast("int"))
    m = evaluation.classification_metrics(preds).first()
    assert (m.accuracy, m.precision, m.recall) == pytest.approx((0.75, 1.0, 0.5))
    assert m.f1 == pytest.approx(2 / 3)
    cells = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(preds).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    assert evaluation.roc_auc(preds).first().auc == pytest.approx(0.75)


def _trapezoid(points):
    pts = sorted(points, key=lambda r: r.point_order)
    return sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(pts, pts[1:]))


def test_roc_curve_laws_with_ties_and_buckets(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 3000)
    scores = np.round(np.clip(0.3 * labels + rng.normal(0.4, 0.2, 3000), 0, 1), 3)
    preds = spark.createDataFrame([(int(y), float(s)) for y, s in zip(labels, scores)],
                                  "target int, probability_eligible double")
    points = evaluation.roc_curve(preds, buckets=16).collect()
    ordered = sorted(points, key=lambda r: r.point_order)
    assert ordered[0].threshold is None and (ordered[0].fpr, ordered[0].tpr) == (0.0, 0.0)
    assert (ordered[-1].fpr, ordered[-1].tpr) == pytest.approx((1.0, 1.0))
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(ordered, ordered[1:]))
    assert len(points) == len(set(scores)) + 1
    auc = evaluation.roc_auc(preds, buckets=16).first().auc
    assert _trapezoid(points) == pytest.approx(auc)
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc == pytest.approx(brute)


def test_stratified_split_is_exact_and_stable(spark):
    rows = [(i, 1 if i % 3 else 0) for i in range(5000)]
    df = spark.createDataFrame(rows, "form_id long, target int")
    a = preparation.stratified_split(df, test_size=0.2, seed=42, bucket_bits=6)
    b = preparation.stratified_split(df.repartition(7).orderBy(F.rand(3)), test_size=0.2, seed=42, bucket_bits=6)
    sa = {r.form_id: r.split for r in a.collect()}
    assert sa == {r.form_id: r.split for r in b.collect()}
    assert len(sa) == 5000
    for target in (0, 1):
        c = sum(1 for i, t in rows if t == target)
        tests = sum(1 for i, t in rows if t == target and sa[i] == "test")
        assert tests in (int(0.2 * c), int(0.2 * c) + 1)


@pytest.fixture(scope="module")
def trained(spark):
    return models.trained_model(spark, sf_dir("sf0.001"), "rf")


def test_training_report_laws(spark, trained):
    data_dir = sf_dir("sf0.001")
    report = models.train_eligibility_model(spark, data_dir).first()
    total = preparation.modeling_table(models.featured_forms(spark, data_dir)).count()
    assert report.n_train + report.n_test == total
    for value in (report.accuracy, report.precision, report.recall, report.f1, report.auc):
        assert 0.0 <= value <= 1.0
    cells = {(r.actual, r.predicted): r.n for r in models.confusion_matrix(spark, data_dir).collect()}
    assert sum(cells.values()) == report.n_test
    assert (cells[(1, 1)] + cells[(0, 0)]) / report.n_test == pytest.approx(report.accuracy)
    points = models.roc_curve(spark, data_dir).collect()
    assert _trapezoid(points) == pytest.approx(report.auc)


def test_feature_importance_and_round_trip(spark, trained):
    data_dir = sf_dir("sf0.001")
    imp = models.feature_importance(spark, data_dir).orderBy("rank").collect()
    assert len(imp) == 10 and all(r.importance >= 0 for r in imp)
    assert len({r.feature for r in imp}) == 10
    trip = models.model_round_trip(spark, data_dir).collect()
    assert trip and all(r.same_prediction for r in trip)
    assert max(abs(r.probability_saved - r.probability_loaded) for r in trip) <= 1e-12


def test_scoring_rules_first(spark, trained):
    data_dir = sf_dir("sf0.001")
    scored = models.score_eligibility_requests(spark, data_dir).collect()
    requests = spark.read.parquet(f"{data_dir}/eligibility_requests.parquet")
    assert len(scored) == requests.select("request_id").distinct().count()
    for r in scored:
        if r.decided_by == "rule":
            assert r.probability == 0.0 and r.category in (0, 1)
        else:
            assert r.category in (0, 2) and r.reason is None
        assert r.next_step == {2: "schedule", 1: "return_after_wait", 0: "other_support"}[r.category]
    explained = {r.request_id: r for r in models.explain_prediction(spark, data_dir).collect()}
    for r in scored:
        e = explained[r.request_id]
        if r.decided_by == "model":
            assert len(e.factors) == 5 and e.confidence is not None
        else:
            assert e.confidence is None and e.factors[0].startswith(r.reason)


def test_streamed_scores_equal_batch_scores(spark, trained):
    from donorscope.jobs import streams
    data_dir = sf_dir("sf0.001")
    streamed = sorted(streams.stream_score_requests(spark, data_dir).collect())
    batch = sorted(models.score_eligibility_requests(spark, data_dir).collect())
    assert streamed == batch


def _kernel_machine(kernel, labels, limits, steps=200_000):
    """Dual weights and offset of an exact support-vector machine: the pair that violates most is solved again and again."""
    a, slope = np.zeros(len(labels)), -np.ones(len(labels))
    for _ in range(steps):
        rise = -labels * slope
        up = np.where(((labels > 0) & (a < limits)) | ((labels < 0) & (a > 0)), rise, -np.inf)
        down = np.where(((labels > 0) & (a > 0)) | ((labels < 0) & (a < limits)), rise, np.inf)
        i, j = up.argmax(), down.argmin()
        if up[i] - down[j] < 1e-3:
            break
        step = (up[i] - down[j]) / max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(step, limits[i] - a[i] if labels[i] > 0 else a[i], a[j] if labels[j] > 0 else limits[j] - a[j])
        a[i] += labels[i] * step
        a[j] -= labels[j] * step
        slope += labels * step * (kernel[i] - kernel[j])
    return a * labels, (up[i] + down[j]) / 2


def _equal_rows(spark, copies):
    rows = [(Vectors.dense(float(i), 1.0), i % 2, 0.5 + i % 2) for i in range(4)]
    return spark.createDataFrame(rows * copies, ["features", "target", "weight"])


def test_statistics_of_counted_rows_equal_those_of_the_rows(spark):
    rows = spark.createDataFrame([(30.0, "b"), (30.0, "b"), (20.0, "a"), (None, "a"), (50.0, None), (41.0, None)], "x double, c string")
    counted = rows.groupBy("x", "c").agg(F.count(F.lit(1)).alias("rows")).withColumn("constant", F.lit(0.1))
    assert preparation.fit_fill_values(counted, ["x"], ["c"], "rows") == preparation.fit_fill_values(rows, ["x"], ["c"]) == {"x": 30.0, "c": "a"}
    assert preparation.fit_standardizer(counted, ["x"], "rows")["x"] == pytest.approx(preparation.fit_standardizer(rows, ["x"])["x"])
    assert preparation.fit_fill_values(counted.limit(0), ["x"], ["c"], "rows") == {"x": None, "c": "Unknown"}
