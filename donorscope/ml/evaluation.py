"""Held-out evaluation: metrics, confusion matrix, ROC curve and AUC.

The ROC curve needs running sums over scores in descending order. Rather than sorting
every distinct score in one task, scores are grouped into quantile buckets: bucket
totals get a running sum over at most ``buckets`` rows, and rows get a running sum
within their own bucket, a window partitioned by bucket. Their sum is the exact
cumulative count.
"""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorscope.operators.stats import pct

_BUCKETS = 1024


def classification_metrics(preds: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """Accuracy, and precision, recall and F1 of the positive class (0 when undefined)."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    row = preds.agg(F.count(F.lit(1)).alias("n"), F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                    F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    accuracy = pct(F.col("tp") + F.col("tn"), F.col("n")) / 100.0
    return row.select(accuracy.alias("accuracy"), precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def category_metrics(rows: DataFrame, categories: list[int]) -> DataFrame:
    """Per category: its training and test rows, the test rows given it, and precision, recall and F1 (0 when undefined).

    ``rows`` has target, split and, on test rows, the predicted category.
    """
    test = F.col("split") == "test"
    is_in, given = (lambda k: F.col("target") == k), (lambda k: test & (F.col("prediction") == k))
    counts = rows.agg(*[F.count_if(condition).alias(f"{name}{k}") for k in categories for name, condition in [
        ("train", ~test & is_in(k)), ("test", test & is_in(k)), ("given", given(k)), ("hits", given(k) & is_in(k))]])
    cells = [F.struct(F.lit(k).alias("category"), F.col(f"train{k}").alias("n_train"), F.col(f"test{k}").alias("n_test"),
                      F.col(f"given{k}").alias("n_predicted"), F.col(f"hits{k}").alias("hits")) for k in categories]
    ratio = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
    hits = F.col("hits")
    return counts.select(F.inline(F.array(*cells))).select(
        "category", "n_train", "n_test", "n_predicted", ratio(hits, F.col("n_predicted")).alias("precision"),
        ratio(hits, F.col("n_test")).alias("recall"), ratio(2 * hits, F.col("n_predicted") + F.col("n_test")).alias("f1"))


def confusion_matrix(preds: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """Four cells (actual, predicted), each 0 or 1, with their counts (zeros included)."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    row = preds.agg(*[F.count_if((y if a else ~y) & (p if b else ~p)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)])
    cells = [F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"c{a}{b}").alias("n"))
             for a in (0, 1) for b in (0, 1)]
    return row.select(F.inline(F.array(*cells)))


def _score_table(preds: DataFrame, label: str, score: str, buckets: int) -> DataFrame:
    """Per distinct score: positives, negatives and the cumulative counts at or above it.

    Distinct scores are split into ``buckets`` ranges at their approximate quantiles
    (``QuantileDiscretizer``), so each bucket's window partition holds a similar share of
    the scores however they cluster.
    """
    per_score = preds.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    per_score = per_score.where(F.col("score").isNotNull())
    discretizer = QuantileDiscretizer(numBuckets=buckets, inputCol="score", outputCol="_bd",
                                      relativeError=1.0 / (4 * buckets), handleInvalid="keep")
    bucketed = discretizer.fit(per_score).transform(per_score).withColumn("_b", F.col("_bd").cast("int"))
    totals = bucketed.groupBy("_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"),
                                        F.count(F.lit(1)).alias("_bc"))
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
                            F.coalesce(F.sum("_bc").over(above), F.lit(0)).alias("_oc"))
    inside = Window.partitionBy("_b").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (bucketed.join(F.broadcast(offsets), "_b")
            .select("score", "pos", "neg",
                    (F.col("_op") + F.sum("pos").over(inside)).alias("tp"),
                    (F.col("_on") + F.sum("neg").over(inside)).alias("fp"),
                    (F.col("_oc") + F.count(F.lit(1)).over(inside)).alias("point_order")))


def roc_curve(preds: DataFrame, label: str = "target", score: str = "probability_eligible",
              buckets: int = _BUCKETS) -> DataFrame:
    """ROC points: (NULL, 0, 0) first, then one point per distinct score, descending."""
    table = _score_table(preds, label, score, buckets)
    totals = preds.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) != 1).alias("N"))
    p_total = totals.select("P").scalar()
    n_total = totals.select("N").scalar()
    points = table.select(
        F.col("point_order").cast("int").alias("point_order"), F.col("score").alias("threshold"),
        F.coalesce(F.try_divide(F.col("fp").cast("double"), n_total.cast("double")), F.lit(0.0)).alias("fpr"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), p_total.cast("double")), F.lit(0.0)).alias("tpr"))
    origin = preds.sparkSession.createDataFrame([(0, None, 0.0, 0.0)], "point_order int, threshold double, fpr double, tpr double")
    return origin.unionByName(points)


def roc_auc(preds: DataFrame, label: str = "target", score: str = "probability_eligible",
            buckets: int = _BUCKETS) -> DataFrame:
    """Trapezoid area under the ROC curve (0 when a class is absent), as one row.

    Equal to the probability that a positive scores above a negative, ties counting half:
    sum over scores of pos * (negatives below + neg / 2) / (P * N).
    """
    table = _score_table(preds, label, score, buckets)
    row = table.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                    F.sum(F.col("pos") * (F.col("neg") * 0.5 - F.col("fp"))).alias("s"))
    area = F.coalesce(F.try_divide(F.col("s") + F.col("P") * F.col("N"),
                                   (F.col("P") * F.col("N")).cast("double")), F.lit(0.0))
    return row.select(area.cast("double").alias("auc"))
