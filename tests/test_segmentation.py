import numpy as np
import pytest

from pyspark.sql import functions as F

from donorscope.jobs import segments
from donorscope.jobs.inputs import featured_forms
from donorscope.plans.segments import cluster_samples
from oracle import sf_dir


def brute_silhouette(points, labels):
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    out = []
    for i, c in enumerate(labels):
        own = labels == c
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == o].mean() for o in set(labels) if o != c)
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_pca_laws(spark):
    data_dir = sf_dir("sf0.01")
    pcs = segments.pca_projection(spark, data_dir).toPandas()[["pc_1", "pc_2", "pc_3"]].to_numpy()
    assert np.allclose(pcs.mean(0), 0, atol=1e-9)
    cov = np.cov(pcs.T, bias=True)
    assert np.allclose(cov - np.diag(np.diag(cov)), 0, atol=1e-8)
    assert cov[0, 0] >= cov[1, 1] >= cov[2, 2]


def test_cluster_samples_are_seeded_and_bounded(spark):
    data_dir = sf_dir("sf0.01")
    a = segments.cluster_samples(spark, data_dir).collect()
    donors = spark.read.parquet(f"{data_dir}/segmented_donors.parquet").repartition(5)
    b = cluster_samples(donors, 5, 42).collect()
    assert sorted(a) == sorted(b)
    counts = {}
    for r in a:
        counts[r.cluster] = counts.get(r.cluster, 0) + 1
    assert all(v == 5 for v in counts.values())


def test_segment_donors_labels_every_form(spark):
    data_dir = sf_dir("sf0.001")
    table = segments.segment_donors(spark, data_dir, max_clusters=4, search_starts=2, n_init=2)
    rows = table.collect()
    forms = spark.read.parquet(f"{data_dir}/screening_forms.parquet").select("form_id").distinct().count()
    assert len(rows) == forms and len({r.record_id for r in rows}) == forms
    clusters = sorted({r.cluster for r in rows})
    assert clusters == list(range(len(clusters))) and 1 <= len(clusters) <= 4
    assert all(r.pca_1 is not None and r.pca_2 is not None and r.pca_3 is not None for r in rows)


def test_forms_with_ten_thousand_neighborhoods_are_segmented(spark):
    forms = featured_forms(spark, sf_dir("sf0.001")).limit(500).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(19))))
    forms = forms.withColumn("form_id", F.col("form_id") * 20 + F.col("copy")).withColumn("neighborhood", F.concat(F.lit("n"), "form_id"))
    rows = segments.segment_forms(forms, max_clusters=3, search_starts=1, n_init=1, groups=["health", "location"]).collect()
    assert len({r.neighborhood for r in rows}) == len(rows) == 10_000
    assert {r.cluster for r in rows} <= {0, 1, 2} and all(r.pca_3 is not None for r in rows)
    assert segments.segment_forms(forms.limit(0)).isEmpty()
