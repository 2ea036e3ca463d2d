"""Entry points for modelling: preparation, training, evaluation and request scoring.

Training is the expensive step, so a fitted model is kept per (application, data
folder, model type) for as long as the forms don't change and shared by the evaluation
and scoring jobs; each fit is also saved below the shared work folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope import schema
from donorscope.jobs.inputs import eligibility_requests, featured_forms, raw_forms
from donorscope.ml import classification, evaluation, preparation, screening
from donorscope.session import job_dir
from donorscope.sources.published import new_run_id, publish_table
from donorscope.sources.tables import table_state

_TRAINED: dict[tuple, tuple[classification.TrainedModel, str]] = {}


def trained_model(spark: SparkSession, data_dir: str, model_type: str = "rf") -> tuple[classification.TrainedModel, str]:
    """The fitted model for this data folder and its saved path (fitted once per process and state of the forms)."""
    kind = classification.resolve_model_type(model_type)
    key = (spark.sparkContext.applicationId, data_dir, kind, table_state(spark, data_dir, "screening_forms"))
    if key not in _TRAINED:
        modeling = preparation.modeling_table(featured_forms(spark, data_dir), min_rows=0)
        trained = classification.train_eligibility_model(modeling, kind, min_rows=10)
        path = job_dir(spark, "models", kind, new_run_id())
        trained.model.write().save(path)
        trained.test_predictions = publish_table(trained.test_predictions, job_dir(spark, "tables"), f"{kind}_test_predictions")
        trained.release()
        _TRAINED[key] = (trained, path)
    return _TRAINED[key]


def modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled modelling table."""
    return preparation.modeling_table(featured_forms(spark, data_dir))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features with missing values filled."""
    return preparation.impute_features(featured_forms(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of age and risk score."""
    return preparation.standardize_features(preparation.impute_features(featured_forms(spark, data_dir)))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form one-hot codes of gender, donation history and age group."""
    return preparation.one_hot_features(preparation.impute_features(featured_forms(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80/20 stratified split of the modelling rows (seed 42)."""
    modeling = preparation.modeling_table(featured_forms(spark, data_dir))
    return preparation.stratified_split(modeling).select("form_id", "target", "split")


def train_eligibility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest: held-out metrics."""
    return classification.evaluate(trained_model(spark, data_dir, "rf")[0])


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees: held-out metrics."""
    return classification.evaluate(trained_model(spark, data_dir, "gb")[0])


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression: held-out metrics."""
    return classification.evaluate(trained_model(spark, data_dir, "lr")[0])


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate RBF support-vector machine: held-out metrics."""
    return classification.evaluate(trained_model(spark, data_dir, "svm")[0])


MODEL_KINDS = ["random_forest", "gradient_boosting", "logistic_regression", "svm"]


def compare_eligibility_models(spark: SparkSession, data_dir: str, features: list[str] | None = None, test_size: float = 0.3) -> DataFrame:
    """Held-out metrics of every model type on chosen features and one common split.

    By default the features are age, gender, age group, risk score and the ten flags. Each model is
    saved with its preprocessing, and beside it the list of its features.
    """
    chosen = features or ["age", "gender", "age_group", "health_risk_score", *schema.FLAGS]
    run, tables = new_run_id(), job_dir(spark, "tables")
    modeling = preparation.modeling_table(featured_forms(spark, data_dir))
    split = publish_table(preparation.stratified_split(modeling, test_size=test_size), tables, "compared_split", run)
    split = split.select("form_id", "target", "split", *chosen).persist()

    def compare(kind: str) -> DataFrame:
        trained = classification.train_on_split(split, kind, chosen)
        folder = job_dir(spark, "models", "compared", run, kind)
        trained.model.write().save(f"{folder}/model")
        spark.createDataFrame([(c,) for c in chosen], "feature string").coalesce(1).write.parquet(f"{folder}/features")
        trained.test_predictions = publish_table(trained.test_predictions, tables, f"compared_{kind}_predictions", run)
        trained.release()
        return classification.evaluate(trained).select(F.lit(kind).alias("model"), "*")

    # The fits are separate jobs of many small steps, so they run side by side.
    with ThreadPoolExecutor(max_workers=len(MODEL_KINDS)) as pool:
        reports = list(pool.map(compare, MODEL_KINDS))
    split.unpersist()
    return reduce(DataFrame.unionByName, reports)


def train_three_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest that tells eligible, temporarily and definitely ineligible donors apart: held-out quality per category.

    The model is saved with its preprocessing.
    """
    run, tables = new_run_id(), job_dir(spark, "tables")
    # The split reads its rows more than once; cleaning the forms must happen once.
    labelled = preparation.category_table(raw_forms(spark, data_dir)).persist()
    split = publish_table(preparation.stratified_split(labelled), tables, "category_split", run)
    labelled.unpersist()
    model = classification.train_categories(split, len(preparation.CATEGORIES))
    rows = split.select("target", "split", F.lit(None).cast("int").alias("prediction"))
    if model:
        model.write().save(job_dir(spark, "models", "eligibility_categories", run))
        predicted = model.transform(split.where(F.col("split") == "test")).select("target", "split", F.col("prediction").cast("int"))
        rows = rows.where(F.col("split") == "train").unionByName(publish_table(predicted, tables, "category_predictions", run))
    return evaluation.category_metrics(rows, preparation.CATEGORIES)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts of the random forest on its test rows."""
    return evaluation.confusion_matrix(trained_model(spark, data_dir, "rf")[0].test_predictions)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the random forest on its test rows."""
    return evaluation.roc_curve(trained_model(spark, data_dir, "rf")[0].test_predictions)


def feature_importance(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most important encoded features of the random forest."""
    ranked = classification.feature_importance(trained_model(spark, data_dir, "rf")[0], k)
    rows = [(name, float(value), i + 1) for i, (name, value) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def deferral_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deferral decision of every featured form."""
    return screening.deferral_rules(featured_forms(spark, data_dir))


def _scored_requests(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    inputs = screening.request_features(eligibility_requests(spark, data_dir))
    return classification.score(model, inputs)


def score_eligibility_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct request with the saved random forest, rules first; publish it."""
    _, path = trained_model(spark, data_dir, "rf")
    model = PipelineModel.load(path)
    decisions = screening.combine_rules_and_model(_scored_requests(spark, data_dir, model))
    return publish_table(decisions, job_dir(spark, "tables"), "scored_eligibility_requests")


def explain_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict, confidence and factors of every scored request."""
    trained, path = trained_model(spark, data_dir, "rf")
    model = PipelineModel.load(path)
    inputs = screening.request_features(eligibility_requests(spark, data_dir))
    shown = ["age", "health_risk_score", *schema.FLAGS, "gender", "previous_donation", "age_group"]
    decisions = screening.combine_rules_and_model(classification.score(model, inputs), keep=shown)
    top = [name for name, _ in classification.feature_importance(trained, 5)]
    return screening.explain(decisions, top)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the fitted model and with a copy loaded in a new session.

    Both models score the same rows in one pass: the loaded copy scores the output of
    the fitted one, whose input columns come back unchanged.
    """
    trained, _ = trained_model(spark, data_dir, "rf")
    path = job_dir(spark, "models", "round_trip", new_run_id())
    trained.model.write().save(path)
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(path)
    inputs = screening.request_features(eligibility_requests(fresh, data_dir))
    first = classification.score(trained.model, inputs).withColumnsRenamed(
        {"probability_eligible": "probability_saved", "prediction": "_ps"})
    both = classification.score(loaded, first)
    return both.select("request_id", "probability_saved", F.col("probability_eligible").alias("probability_loaded"),
                       (F.col("_ps") == F.col("prediction")).alias("same_prediction"))
