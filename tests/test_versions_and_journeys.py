"""Form versions, donor journeys, drift of requests and the three-category model (all rows are made up for these tests)."""

import datetime as dt

from donorscope import schema
from donorscope.jobs import models
from donorscope.ml import evaluation, preparation
from donorscope.plans import donors, drift, history
from donorscope.plans.forms import clean_screening_forms, featured_screening_forms
from donorscope.sources.published import publish_table
from edge_rows import frame, raw_row
from oracle import sf_dir


def _at(day, hour=9):
    return dt.datetime(2021, 3, day, hour)


def _history(raw, folder):
    return history.form_history(publish_table(history.form_changes(raw), str(folder), "changes"))


def test_versions_follow_changes_within_and_across_days(spark, tmp_path):
    answers = [(_at(1), "Non", "A"), (_at(1, 12), "Oui", "A"), (_at(1, 12), "Oui", "A"), (_at(4), "oui", "A"), (_at(9), "Non", "B"),
               (_at(9, 10), "Non", None), (_at(9, 11), "Non", None)]
    rows = [raw_row(1, prev=prev, education=education, received=at) for at, prev, education in answers] + [raw_row(2, received=_at(2))]
    raw = frame(spark, rows[::-1])
    versions = _history(raw, tmp_path)
    got = [(r.form_id, r.version, r.valid_from, r.valid_to, r.changed) for r in versions.orderBy("form_id", "version").collect()]
    assert got == [(1, 1, _at(1), _at(1, 12), []), (1, 2, _at(1, 12), _at(9), ["previous_donation"]),
                   (1, 3, _at(9), _at(9, 10), ["education", "previous_donation"]), (1, 4, _at(9, 10), None, ["education"]),
                   (2, 1, _at(2), None, [])]
    current = versions.where("valid_to is null").select(*schema.CLEAN_COLUMNS)
    assert sorted(current.collect(), key=str) == sorted(clean_screening_forms(raw).collect(), key=str)
    assert _history(raw.limit(0), tmp_path).count() == 0


def test_a_form_with_many_deliveries_is_never_in_one_task(spark):
    plan = history.form_changes(frame(spark, [raw_row(1)]))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.split("\n") if "Window [" in line]
    # Only the last delivery of each day is compared by form alone.
    assert len([line for line in windows if "received_on" not in line.split("], [")[-2]]) == 1


def test_deliveries_are_cleaned_and_shuffled_once_for_their_history(spark):
    large = spark.newSession()
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins as over large tables
    changes = history.form_changes(large.read.parquet(f"{sf_dir('sf0.001')}/screening_forms.parquet"))
    changes.collect()
    ran = changes._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # Days are compared over the shuffle that brought the deliveries of each day together.
    assert "ReusedExchange" in ran


def test_history_of_rows_without_form_or_arrival(spark, tmp_path):
    rows = [raw_row(1, received=_at(1)), raw_row(1, prev="Oui", received=_at(3)), raw_row(None, received=_at(1)), raw_row(None, received=_at(2)),
            raw_row(1, prev="Non") | {"received_at": None}, raw_row(2, prev="Non") | {"received_at": None}]
    got = [(r.form_id, r.version, r.valid_from, r.changed) for r in _history(frame(spark, rows), tmp_path).orderBy("version").collect()]
    # The delivery without a time comes first and is left out, but what follows is compared with it.
    assert got == [(1, 2, _at(1), ["previous_donation"]), (1, 3, _at(3), ["previous_donation"])]


def test_second_donations_count_from_the_first_form(spark):
    visit = lambda form_id, donor, date, prev="Non", elig="Eligible", centre="Centre A": raw_row(
        form_id, donor=donor, form_date=f"{date} 08:00:00", prev=prev, elig=elig, centre=centre)
    rows = [visit(1, "A", "2019-01-01"), visit(2, "A ", "2019-01-01"), visit(3, "A", "2019-02-01", elig="Non"), visit(4, "A", "2020-01-01", centre="Centre B"),
            visit(5, "B", "2019-01-01"), visit(6, "B", "2020-01-02"),                       # a day too late
            visit(7, "C", "2019-01-01", elig="Non"), visit(8, "C", "2019-03-01"),            # first form not cleared
            visit(9, "D", "2019-01-01", centre="Centre B"), visit(10, "D", "2019-01-11", centre="Centre B"),
            visit(11, "E", "2020-06-01", centre="Centre B"), visit(12, "E", "2020-06-30"),   # too new to be followed
            visit(13, " ", "2021-01-01"), visit(14, None, "2021-01-01")]
    got = {tuple(r) for r in donors.first_to_second_donation(featured_screening_forms(frame(spark, rows))).collect()}
    assert got == {("Centre A", 2, 2, 1, 0, 50.0, 365.0), ("Centre B", 2, 1, 1, 1, 100.0, 10.0)}


def _requests(spark, genders):
    flags = ", ".join(f"'Non' as {raw}" for raw in schema.HEALTH_FLAGS.values())
    people = spark.createDataFrame(list(enumerate(genders)), "request_id long, sexe string")
    return people.selectExpr("request_id", "timestamp_ntz'2021-05-31 23:30:00' as requested_at", "20 as age", "sexe", "'Non' as deja_donne", *flags.split(", "))


def test_drift_is_the_share_of_requests_that_differ(spark):
    forms = featured_screening_forms(frame(spark, [raw_row(i, sexe=s, prev="Non", birth="2005-01-01") for i, s in enumerate(["Homme", "Homme", None, None])]))
    asked = _requests(spark, ["Homme", "Femme", "Femme", None])
    got = {r.feature: (r.month, r.n_requests, r.drift) for r in drift.request_drift(asked.unionAll(asked), forms).collect()}
    assert got.pop("gender") == ("2021-05", 4, 0.5)
    assert len(got) == 12 and set(got.values()) == {("2021-05", 4, 0.0)}
    assert {r.drift for r in drift.request_drift(asked, forms.limit(0)).collect()} == {None}
    assert drift.request_drift(asked.limit(0), forms).count() == 0


def test_three_category_model_beats_guessing(spark):
    rows = {r.category: r for r in models.train_three_category_model(spark, sf_dir("sf0.01")).collect()}
    assert sorted(rows) == [0, 1, 2]
    sizes = {r.target: r["count"] for r in preparation.category_table(
        spark.read.parquet(sf_dir("sf0.01") + "/screening_forms.parquet")).groupBy("target").count().collect()}
    assert {k: r.n_train + r.n_test for k, r in rows.items()} == sizes
    assert all(abs(r.n_test - sizes[k] / 5) < 1 for k, r in rows.items())
    assert sum(r.n_predicted for r in rows.values()) == sum(r.n_test for r in rows.values())
    assert sum(r.recall for r in rows.values()) / 3 > 0.34


def test_category_metrics_by_hand(spark):
    rows = spark.createDataFrame([(0, "train", None), (0, "test", 1), (1, "test", 1), (1, "test", 1), (1, "test", 0)], "target int, split string, prediction int")
    got = [tuple(r) for r in evaluation.category_metrics(rows, [0, 1, 2]).collect()]
    assert got == [(0, 1, 1, 1, 0.0, 0.0, 0.0), (1, 0, 3, 3, 2 / 3, 2 / 3, 2 / 3), (2, 0, 0, 0, 0.0, 0.0, 0.0)]
