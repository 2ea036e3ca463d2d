"""Quality classifier by hierarchical empirical Bayes.

A logistic model judges each document by its words and style. The judgements of all documents
of a site, and of a section within it, then give that place a quality of its own, drawn towards
the site's and the whole corpus's the fewer documents it has. How strongly is estimated from how
much places differ. A document's final probability combines its text with its place.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscope.llm.common import WORD, filled_text, stored

WORD_BUCKETS = 1 << 16
STYLE = ("words_log", "word_length", "symbol_share", "capital_share", "new_word_share", "new_line_share")


def with_features(docs: DataFrame) -> DataFrame:
    """Add the distinct lower-case words and the style ratios of (doc_id, text, ...)."""
    text, words, lines = filled_text(), F.col("words"), F.split(filled_text(), "\n", -1)
    n, length = F.greatest(F.size(words), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    return (docs.withColumn("words", F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
            .withColumn("distinct_words", F.array_distinct("words"))
            .withColumns({
                "words_log": F.log1p(F.size(words)).cast("double"),
                "word_length": F.least(length / n, F.lit(30.0)),
                "symbol_share": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'-]")) / length,
                "capital_share": F.regexp_count(text, F.lit(r"\p{Lu}")) / length,
                "new_word_share": F.size("distinct_words") / F.sqrt(n),
                "new_line_share": F.size(F.array_distinct(lines)) / F.size(lines),
            }).drop("words"))


def fit_document_model(labelled: DataFrame, sample_rows: int = 20_000) -> tuple[PipelineModel | None, float]:
    """The logistic model and the share of good documents it was trained on.

    ``labelled`` has doc_id, text and a boolean ``good``. At most about ``sample_rows`` rows,
    picked by a hash of doc_id, are used. Without any there is no model, and the share is a half.
    """
    labelled = labelled.where("good is not null").select("doc_id", "text", F.col("good").cast("double").alias("label"))
    share = min(1.0, sample_rows / max(labelled.count(), 1))
    sample = stored(with_features(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)).drop("text"), "labelled")
    if sample.isEmpty():
        return None, 0.5
    stages = [HashingTF(inputCol="distinct_words", outputCol="word_features", numFeatures=WORD_BUCKETS, binary=True),
              VectorAssembler(inputCols=["word_features", *STYLE], outputCol="features"),
              LogisticRegression(maxIter=50, regParam=0.01, tol=1e-4)]
    return Pipeline(stages=stages).fit(sample), float(sample.agg(F.avg("label")).first()[0])


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def prior_strength(places: DataFrame) -> float:
    """How many documents the parent's rate counts for, from places (n, good, parent).

    The variance between places beyond what their sizes explain gives the beta prior that
    they seem drawn from: the less they differ, the stronger the prior.
    """
    rate = F.col("good") / F.col("n")
    noise = F.col("parent") * (1 - F.col("parent"))
    row = places.where("n > 1").agg(F.sum(F.col("n") * (rate - F.col("parent")) ** 2).alias("spread"), F.sum(noise).alias("noise"),
                                    F.sum(F.col("n") * noise).alias("scale"), F.count(F.lit(1)).alias("places")).first()
    if not row["places"] or not row["scale"]:
        return 10.0
    between = (row["spread"] - row["noise"]) / row["scale"]
    return min(max(1 / between - 1, 1.0), 10_000.0) if between > 0 else 10_000.0


def classify(docs: DataFrame, model: PipelineModel | None, base_rate: float, threshold: float = 0.5) -> DataFrame:
    """(doc_id, quality, text_quality, place_quality, kept) of documents (doc_id, text, site, section).

    Any column may be NULL: no text counts as empty, and documents without site or section
    share a place of their own. Repeated rows are judged one by one; an empty table gives none.
    Without a model every text has the base rate.
    """
    from pyspark.ml.functions import vector_to_array

    judged = docs.select("doc_id", "text", "site", "section")
    good = F.lit(base_rate) if model is None else vector_to_array("probability")[1]
    judged = judged if model is None else model.transform(with_features(judged))
    judged = stored(judged.select("doc_id", "site", "section", good.alias("p")), "judged")
    sections = stored(judged.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("good")), "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    row = sites.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = row["good"] / row["n"] if row["n"] else base_rate
    sites = sites.withColumn("parent", F.lit(overall))
    strength = prior_strength(sites)
    sites = sites.select(F.col("site").alias("_site"), ((F.col("good") + strength * overall) / (F.col("n") + strength)).alias("parent"))
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("_site")))
    strength = prior_strength(sections)
    sections = sections.select("_site", F.col("section").alias("_section"), "n", "good", "parent")
    joined = judged.join(sections, F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section")))
    # The other documents of the section only, so that a text doesn't count twice.
    place = (F.col("good") - F.col("p") + strength * F.col("parent")) / (F.col("n") - 1 + strength)
    quality = 1 / (1 + F.exp(-(_logit(F.col("p")) - _logit(F.lit(base_rate)) + _logit(place))))
    return joined.select("doc_id", quality.alias("quality"), F.col("p").alias("text_quality"), place.alias("place_quality"),
                         (quality >= threshold).alias("kept"))
