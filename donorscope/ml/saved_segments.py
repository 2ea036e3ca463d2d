"""A segmentation that can be saved and used again: its scaling values and the centre of each segment.

New forms are scaled as the segmented ones were and get the segment whose centre is nearest.
Nothing is fitted anew, so a form's label depends on the form and the saved values only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.ml.preparation import fit_standardizer
from donorscope.ml.segmentation import POINT_COLUMNS, point_numbers, typical_age
from donorscope.plans.forms import featured_cte

_SCHEMA = "missing_age double, means array<double>, deviations array<double>, centres array<struct<cluster:int,place:array<double>>>"


@dataclass(frozen=True)
class SavedSegmentation:
    """What labels need: the age that stands for a missing one, means and deviations of the features, and the centres."""

    missing_age: float | None
    means: list[float]
    deviations: list[float]
    centres: list[tuple[int, list[float]]]

    def points(self) -> Column:
        """The scaled features of a row as an array; a feature that was constant, or unknown, is 0."""
        scaled = [(number - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)
                  for number, mean, deviation in zip(point_numbers(self.missing_age), self.means, self.deviations)]
        return F.array(*scaled)

    def label(self, rows: DataFrame, key: str) -> DataFrame:
        """(key, cluster, distance): the segment with the nearest centre, the smallest label on a tie.

        Without any centre both are NULL.
        """
        if not self.centres:
            return rows.select(key, F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
        centres = F.array(*[F.struct(F.lit(cluster).alias("cluster"), F.lit(place).alias("place")) for cluster, place in self.centres])
        square = lambda a, b: (a - b) * (a - b)
        away = lambda c: F.sqrt(F.aggregate(F.zip_with("_point", c["place"], square), F.lit(0.0), lambda total, x: total + x))
        nearest = F.array_min(F.transform(centres, lambda c: F.struct(away(c).alias("distance"), c["cluster"].alias("cluster"))))
        return (rows.select(key, self.points().alias("_point")).select(key, nearest.alias("_nearest"))
                .select(key, "_nearest.cluster", "_nearest.distance"))

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the values to a new folder ``path``."""
        row = (self.missing_age, self.means, self.deviations, self.centres)
        spark.createDataFrame([row], _SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)
        return path


def load_segmentation(spark: SparkSession, path: str) -> SavedSegmentation:
    """The segmentation that ``save`` wrote to ``path``."""
    row = spark.read.schema(_SCHEMA).parquet(path).first()
    return SavedSegmentation(row["missing_age"], row["means"], row["deviations"], [(c["cluster"], c["place"]) for c in row["centres"]])


def summarize_segmentation(labelled: DataFrame, label: str = "cluster") -> SavedSegmentation:
    """The values behind a labelled table: two aggregates, one row per segment reaching the driver."""
    missing_age = typical_age(labelled)
    numbers = labelled.select(label, *point_numbers(missing_age))
    stats = fit_standardizer(numbers, POINT_COLUMNS)
    found = SavedSegmentation(missing_age, [stats[c][0] or 0.0 for c in POINT_COLUMNS], [stats[c][1] or 0.0 for c in POINT_COLUMNS], [])
    places = labelled.select(label, found.points().alias("_point")).groupBy(label).agg(
        F.array(*[F.avg(F.col("_point")[i]) for i in range(len(POINT_COLUMNS))]).alias("place"))
    centres = sorted((row[label], row["place"]) for row in places.collect())
    return SavedSegmentation(missing_age, found.means, found.deviations, centres)


def segment_new_forms(featured: DataFrame, saved: SavedSegmentation, labelled: DataFrame, key: str = "record_id") -> DataFrame:
    """Nearest saved segment of every form that the labelled table doesn't hold yet."""
    new = featured.join(labelled.select(F.col(key).alias("form_id")), "form_id", "left_anti")
    return saved.label(new, "form_id")


# DuckDB statement stating the same labels over the raw tables.

def _segment_new_forms_sql() -> str:
    number = {c: f"CAST({c} AS DOUBLE)" if c in ("age", "health_risk_score") else f"CAST(CAST({c} AS INTEGER) AS DOUBLE)" for c in POINT_COLUMNS}
    number["age"] = "coalesce(CAST(age AS DOUBLE), (SELECT quantile_cont(CAST(age AS DOUBLE), 0.5) FROM segmented_donors), 0)"
    scaled = ", ".join(f"CASE WHEN s.sd_{c} > 0 THEN ({number[c]} - s.mean_{c}) / s.sd_{c} ELSE 0 END AS {c}" for c in POINT_COLUMNS)
    stats = ", ".join(f"avg({number[c]}) AS mean_{c}, stddev_pop({number[c]}) AS sd_{c}" for c in POINT_COLUMNS)
    away = " + ".join(f"(f.{c} - c.{c}) * (f.{c} - c.{c})" for c in POINT_COLUMNS)
    return featured_cte(f""", s AS (SELECT {stats} FROM segmented_donors)
, c AS (SELECT cluster, {", ".join(f"avg({c}) AS {c}" for c in POINT_COLUMNS)} FROM (SELECT cluster, {scaled} FROM segmented_donors, s) GROUP BY cluster)
, f AS (SELECT form_id, {scaled} FROM featured, s WHERE form_id NOT IN (SELECT record_id FROM segmented_donors))
, d AS (SELECT form_id, cluster, sqrt({away}) AS distance FROM f LEFT JOIN c ON true)
SELECT form_id, arg_min(cluster, (distance, cluster)) AS cluster, min(distance) AS distance FROM d GROUP BY form_id""")


SEGMENT_NEW_FORMS_SQL = _segment_new_forms_sql()

LABEL_CURRENT_FORMS_SQL = featured_cte("""
SELECT form_id, cluster, f.gender, f.age, f.health_risk_score, f.previous_donation, f.eligibility, f.district
FROM featured f LEFT JOIN segmented_donors s ON record_id = form_id""")
