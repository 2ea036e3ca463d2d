"""Geography: residence geocoding, map points and per-district reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope import functions as fx
from donorscope import schema
from donorscope.operators.stats import (
    box_summary, grouped_rate, rank_rows, share, small_side, top_rows, unpivot_columns,
)
from donorscope.plans.forms import featured_cte, latest_deliveries, sql_timestamp


def attach_coordinates(df: DataFrame, area_col: str, places: DataFrame,
                       default_place: str = schema.DEFAULT_PLACE) -> DataFrame:
    """Add latitude and longitude of the place equal to ``area_col`` (exact text).

    A miss, or a NULL area, takes the coordinates of ``default_place``. The place lookup
    is broadcast only after a row-count check; the default point is a scalar subquery.
    """
    lookup = places.select(F.col("place").alias("_place"), F.col("latitude").alias("_lat"),
                           F.col("longitude").alias("_lon"))
    default = places.where(F.col("place") == default_place)
    default_lat = default.agg(F.first("latitude")).scalar()
    default_lon = default.agg(F.first("longitude")).scalar()
    joined = df.join(small_side(lookup), F.col(area_col) == F.col("_place"), "left")
    return (joined.withColumn("latitude", F.coalesce(F.col("_lat"), default_lat))
            .withColumn("longitude", F.coalesce(F.col("_lon"), default_lon))
            .drop("_place", "_lat", "_lon"))


def geocode_residence_areas(entries: DataFrame, places: DataFrame,
                            as_of_year: int = schema.AS_OF_YEAR) -> DataFrame:
    """Birth date, clipped age (-1 when unknown) and coordinates per residence entry."""
    parsed = entries.select(
        "entry_id", "date_de_naissance", "residence_area",
        fx.parse_date(F.col("date_de_naissance")).alias("birth_date"))
    aged = parsed.withColumn("age", fx.clamp_age(fx.age_from_birth(F.col("birth_date"), as_of_year)))
    return attach_coordinates(aged, "residence_area", places).select(
        "entry_id", "date_de_naissance", "residence_area", "birth_date", "age", "latitude", "longitude")


def donor_map_points(raw_forms: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct donors per map point, each form placed by its raw residence district.

    A NULL donor id counts as one donor. Distinct (point, donor) pairs are found with a
    hash aggregate on all three columns, so a point holding most forms is spread over
    many tasks; the per-point count is a partial/final aggregate.
    """
    forms = latest_deliveries(raw_forms).select("donor_id", "arrondissement")
    located = attach_coordinates(forms, "arrondissement", places)
    return (located.select("latitude", "longitude", "donor_id").distinct()
            .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("donors")))


def top_locations(featured: DataFrame, k: int = 10, levels: tuple[str, ...] = ("district", "neighborhood")) -> DataFrame:
    """The k districts and the k neighborhoods with the most forms.

    Both levels are counted in one pass (the two columns unpivoted into (level, value));
    the ranking per level runs over the aggregated counts, cut early by a
    ``WindowGroupLimit``.
    """
    long = unpivot_columns(featured, [], list(levels), "level", "value", "string").where(F.col("value").isNotNull())
    counts = long.groupBy("level", "value").agg(F.count(F.lit(1)).alias("n"))
    return rank_rows(counts, [F.col("n").desc(), F.col("value").asc()], ["level"]) \
        .where(F.col("rank") <= k).select("level", "value", "n", F.col("rank").cast("int"))


def top_district_eligibility(featured: DataFrame, k: int = 10) -> DataFrame:
    """The k districts with the highest eligible rate, no minimum size."""
    rates = grouped_rate(featured, ["district"], F.col("eligibility") == "Eligible", "eligible_rate")
    return top_rows(rates, [F.col("eligible_rate").desc(), F.col("district").asc()], k) \
        .select("district", "n", "eligible_rate", "rank")


def age_box_by_location(featured: DataFrame, level: str = "district") -> DataFrame:
    """Box summary of age per district (or another location column)."""
    return box_summary(featured, level, "age")


def gender_by_location(featured: DataFrame, level: str = "district") -> DataFrame:
    """Gender percentages within each location, zero-filled."""
    rows = featured.where(F.col("gender").isNotNull() & F.col(level).isNotNull())
    return share(rows, [level], "gender").select(level, "gender", "n", "pct")


# DuckDB statements stating the same results over the raw tables.

_DEFAULT = schema.DEFAULT_PLACE.replace("'", "''")

GEOCODE_RESIDENCE_AREAS_SQL = f"""
WITH parsed AS (
  SELECT entry_id, date_de_naissance, residence_area,
    CAST(({sql_timestamp('date_de_naissance')}) AS DATE) AS birth_date
  FROM geocode_input)
SELECT p.entry_id, p.date_de_naissance, p.residence_area, p.birth_date,
  CAST(CASE WHEN p.birth_date IS NULL THEN -1
       ELSE greatest(15, least(100, {schema.AS_OF_YEAR} - year(p.birth_date))) END AS INTEGER) AS age,
  coalesce(c.latitude, (SELECT latitude FROM place_coordinates WHERE place = '{_DEFAULT}')) AS latitude,
  coalesce(c.longitude, (SELECT longitude FROM place_coordinates WHERE place = '{_DEFAULT}')) AS longitude
FROM parsed p LEFT JOIN place_coordinates c ON p.residence_area = c.place
"""

DONOR_MAP_POINTS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY form_id ORDER BY received_at DESC) AS _rn FROM screening_forms),
located AS (
  SELECT r.donor_id,
    coalesce(c.latitude, (SELECT latitude FROM place_coordinates WHERE place = '{_DEFAULT}')) AS latitude,
    coalesce(c.longitude, (SELECT longitude FROM place_coordinates WHERE place = '{_DEFAULT}')) AS longitude
  FROM ranked r LEFT JOIN place_coordinates c ON r.arrondissement = c.place WHERE r._rn = 1)
SELECT latitude, longitude, count(*) AS donors
FROM (SELECT DISTINCT latitude, longitude, donor_id FROM located)
GROUP BY latitude, longitude
"""

TOP_LOCATIONS_SQL = featured_cte("""
SELECT level, value, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT 'district' AS level, district AS value, count(*) AS n,
    row_number() OVER (ORDER BY count(*) DESC, district) AS rank
  FROM featured GROUP BY district
  UNION ALL
  SELECT 'neighborhood', neighborhood, count(*),
    row_number() OVER (ORDER BY count(*) DESC, neighborhood)
  FROM featured GROUP BY neighborhood)
WHERE rank <= 10""")

TOP_DISTRICT_ELIGIBILITY_SQL = featured_cte("""
SELECT district, n, eligible_rate, CAST(rank AS INTEGER) AS rank FROM (
  SELECT district, n, eligible_rate, row_number() OVER (ORDER BY eligible_rate DESC, district) AS rank
  FROM (SELECT district, count(*) AS n,
          100.0 * count(*) FILTER (eligibility = 'Eligible') / count(*) AS eligible_rate
        FROM featured GROUP BY district))
WHERE rank <= 10""")


def box_sql(key: str, extra_filter: str = "TRUE") -> str:
    """DuckDB box summary of age per ``key``."""
    return featured_cte(f"""
, rows AS (SELECT {key} AS k, CAST(age AS DOUBLE) AS v FROM featured
           WHERE age IS NOT NULL AND {key} IS NOT NULL AND {extra_filter})
, q AS (SELECT k, count(*) AS m, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM rows GROUP BY k)
SELECT q.k AS {key}, q.m, q.q1, q.median, q.q3,
  min(v) FILTER (v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN rows r ON r.k = q.k
GROUP BY q.k, q.m, q.q1, q.median, q.q3""")


AGE_BOX_BY_LOCATION_SQL = box_sql("district")


def share_sql(keys: list[str], value: str, where: str) -> str:
    """DuckDB zero-filled share of ``value`` within ``keys`` groups."""
    k = ", ".join(keys)
    on = " AND ".join(f"c.{x} IS NOT DISTINCT FROM g.{x}" for x in keys)
    gk = ", ".join(f"g.{x}" for x in keys)
    return featured_cte(f"""
, rows AS (SELECT * FROM featured WHERE {where})
, counts AS (SELECT {k}, {value}, count(*) AS n FROM rows GROUP BY {k}, {value})
, groups AS (SELECT DISTINCT {k} FROM rows)
, vals AS (SELECT DISTINCT {value} FROM rows)
, grid AS (SELECT {gk}, v.{value}, CAST(coalesce(c.n, 0) AS BIGINT) AS n
           FROM groups g CROSS JOIN vals v
           LEFT JOIN counts c ON {on} AND c.{value} = v.{value})
SELECT {k}, {value}, n, coalesce(100.0 * n / nullif(sum(n) OVER (PARTITION BY {k}), 0), 0) AS pct FROM grid""")


GENDER_BY_LOCATION_SQL = share_sql(["district"], "gender", "gender IS NOT NULL AND district IS NOT NULL")
