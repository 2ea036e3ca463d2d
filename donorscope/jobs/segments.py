"""Entry points for segmentation and the reports over a labelled segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope import schema
from donorscope.jobs.inputs import featured_forms, segmented_donors
from donorscope.ml import cluster_choice, preparation, saved_segments, segmentation, wide_features
from donorscope.plans import segments
from donorscope.session import job_dir
from donorscope.sources.published import new_run_id, publish_table

DISPLAY_COORDS = ["pca_1", "pca_2", "pca_3"]


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means segments of the saved donors (best of ten seeded starts)."""
    points = segmentation.segment_points(segmented_donors(spark, data_dir))
    return segmentation.kmeans_segments(points, k=4, n_init=10, seed=42).labels


def forms_with_segments(spark: SparkSession, data_dir: str, k: int = 4, n_init: int = 3) -> DataFrame:
    """All featured forms with a segment fitted on those whose age is known; the others have NULL."""
    forms = publish_table(featured_forms(spark, data_dir), job_dir(spark, "tables"), "forms_to_segment")
    points = segmentation.segment_points(forms.where(F.col("age").isNotNull()), "form_id")
    return segmentation.attach_clusters(forms, segmentation.kmeans_segments(points, k, n_init, key="form_id").labels, "form_id")


def clustering_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default clustering features of every form, in long form."""
    return segmentation.feature_matrix(featured_forms(spark, data_dir))


def label_current_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved segment of every current form (NULL for a form that was not segmented) beside its present values."""
    labels = segmented_donors(spark, data_dir).select(F.col("record_id").alias("form_id"), "cluster")
    return segmentation.attach_clusters(featured_forms(spark, data_dir), labels, "form_id", "cluster").select(
        "form_id", "cluster", "gender", "age", "health_risk_score", "previous_donation", "eligibility", "district")


def segment_new_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest segment of every form that came after the saved segmentation, whose values are stored for later runs."""
    labelled = segmented_donors(spark, data_dir)
    path = saved_segments.summarize_segmentation(labelled).save(spark, job_dir(spark, "segmentations", new_run_id()))
    saved = saved_segments.load_segmentation(spark, path)
    return saved_segments.segment_new_forms(featured_forms(spark, data_dir), saved, labelled)


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette per candidate k for the saved donors and the chosen k; very few donors have only a default."""
    scores = cluster_choice_scores(spark, data_dir).select("k", "silhouette", F.col("is_chosen").alias("chosen"))
    if scores.isEmpty():
        return spark.createDataFrame([(cluster_choice.default_k(segmented_donors(spark, data_dir).count()), None, True)], scores.schema)
    return scores


def cluster_choice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids, cost and exact silhouette of every candidate number of segments of the saved donors."""
    return cluster_choice.cluster_choice_scores(segmentation.segment_points(segmented_donors(spark, data_dir)))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the saved segmentation in its display coordinates."""
    return segmentation.silhouette_score(segmented_donors(spark, data_dir), DISPLAY_COORDS, "cluster")


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled estimate of the saved segmentation's mean silhouette."""
    return segmentation.approx_silhouette(segmented_donors(spark, data_dir), DISPLAY_COORDS, "cluster", "record_id")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three principal-component scores of the saved donors' features."""
    return segmentation.pca_projection(segmentation.segment_points(segmented_donors(spark, data_dir)))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per saved cluster."""
    return segments.cluster_sizes(segmented_donors(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and modes per saved cluster."""
    return segments.cluster_profiles(segmented_donors(spark, data_dir))


def cluster_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median of age and risk score per saved cluster."""
    return segments.cluster_numeric_stats(segmented_donors(spark, data_dir))


def cluster_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value shares of categorical and flag features per saved cluster."""
    return segments.cluster_category_shares(segmented_donors(spark, data_dir))


def cluster_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility and history percentages per saved cluster."""
    return segments.cluster_outcome_rates(segmented_donors(spark, data_dir))


def cluster_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility mix of each saved cluster beside the overall mix."""
    return segments.cluster_vs_overall(segmented_donors(spark, data_dir))


def cluster_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded feature means per saved cluster."""
    return segments.cluster_feature_means(segmented_donors(spark, data_dir))


def cluster_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded example records per saved cluster."""
    return segments.cluster_samples(segmented_donors(spark, data_dir), n=5, seed=42)


REPORT_COLUMNS = ["gender", "age", "age_group", "health_risk_score", *schema.FLAGS, "previous_donation",
                  "eligibility", "district", "neighborhood", "blood_type", "education"]


def segment_donors(spark: SparkSession, data_dir: str, max_clusters: int = 10, search_starts: int = 3,
                   n_init: int = 10, seed: int = 42, groups: list[str] | None = None) -> DataFrame:
    """Segment the featured forms and publish the labelled table; returns it."""
    return segment_forms(featured_forms(spark, data_dir), max_clusters, search_starts, n_init, seed, groups)


def segment_forms(forms: DataFrame, max_clusters: int = 10, search_starts: int = 3, n_init: int = 10, seed: int = 42,
                  groups: list[str] | None = None) -> DataFrame:
    """Segment featured forms and publish the labelled table; returns it.

    Features are those of ``clustering_features``: by default standardised age (median-filled),
    risk score and flags plus 0/1 codes of gender, donation history, age group and blood type,
    a missing one counting as the most frequent; ``groups`` picks named groups instead
    (demographics, health, location, eligibility). Codes are sparse, so columns may have many
    thousand categories. k is chosen by the one-pass silhouette over 2..min(max_clusters, n // 5)
    with ``search_starts`` starts per k, then refitted with ``n_init`` starts; three principal
    components are added for display.

    The forms are cleaned once into a stored input table; the statistics are fitted on
    it, and the points (features plus the columns the labelled table keeps) are one
    projection of it, also stored, so the labels and display coordinates need no join.
    """
    numeric, coded = segmentation.clustering_features(groups)
    base = job_dir(forms.sparkSession, "tables")
    extra = [c for c in coded if c not in REPORT_COLUMNS]
    inputs = publish_table(forms.select(F.col("form_id").alias("record_id"), *REPORT_COLUMNS, *extra), base, "segment_inputs")

    fills = preparation.fit_fill_values(inputs, [], coded) if coded else {}
    as_number = dict(zip(segmentation.POINT_COLUMNS, segmentation.point_numbers(segmentation.typical_age(inputs))))
    prepared = inputs.select(
        "record_id", *[F.coalesce(c, F.lit("Unknown")).alias(c) if c == "blood_type" else c for c in REPORT_COLUMNS],
        *[as_number[c].alias(f"_n_{c}") for c in numeric],
        *[F.coalesce(F.col(c), F.lit(fills[c])).alias(f"_c_{c}") for c in coded])
    stats = preparation.fit_standardizer(prepared, [f"_n_{c}" for c in numeric]) if numeric else {}
    scaled = prepared.withColumns({c: F.coalesce(preparation.standardize_column(c, *stats[c]), F.lit(0.0)) for c in stats})
    encoded, size = wide_features.encode_features(scaled, list(stats), [f"_c_{c}" for c in coded])
    points = publish_table(encoded.select("record_id", *REPORT_COLUMNS, "x", "numbers", "places"), base, "segment_points")

    scores = segmentation.choose_k(points.select("record_id", "x"), max_clusters, search_starts, seed, ["x"])
    k = scores.where("chosen").first()["k"]
    labelled = segmentation.kmeans_segments(points, k, n_init, seed, "record_id", columns=["x"],
                                            keep=REPORT_COLUMNS + ["numbers", "places"]).labels
    display = wide_features.component_scores(*wide_features.principal_components(points, size))
    table = labelled.withColumn("display", display).select(
        "record_id", *REPORT_COLUMNS, F.col("segment").alias("cluster"), *[F.col("display")[j].alias(c) for j, c in enumerate(DISPLAY_COORDS)])
    return publish_table(table, base, "segmented_donors")
