"""Donor-level records over small forms made up for these tests."""

import datetime as dt

from donorscope.ml import saved_segments
from donorscope.plans import registry
from donorscope.plans.forms import featured_screening_forms
from donorscope.plans.standard_reports import select_forms
from edge_rows import frame, raw_row


def _forms(spark, rows):
    return featured_screening_forms(frame(spark, rows))


def _row(form_id, donor, date, prev="Non", elig="Eligible", **more):
    return raw_row(form_id, donor=donor, form_date=date, prev=prev, elig=elig, **more)


def test_registry_takes_the_newest_known_values_and_names_contradictions(spark):
    rows = [_row(1, "A ", "2020-01-01 08:00:00", "Oui", sexe="Homme", birth="1990-01-01", blood="O+"),
            _row(2, " A", "2021-01-01 08:00:00", "Non", "Non", sexe="Femme", birth="1990-01-01"),
            _row(3, "A", "unreadable", "Oui", sexe="Homme", blood="A+"),
            _row(4, "a", None, None), _row(5, "  ", "2020-01-01 08:00:00"), _row(6, None, "2020-01-01 08:00:00")]
    got = {r.donor_id: r for r in registry.donor_registry(_forms(spark, rows)).collect()}
    assert set(got) == {"A", "a"}
    a = got["A"]
    assert (a.n_forms, a.first_form, a.last_form) == (3, dt.date(2020, 1, 1), dt.date(2021, 1, 1))
    assert (a.gender, a.blood_type, a.eligibility, a.has_donated) == ("Female", "O+", "Ineligible", True)
    assert a.contradictions == ["blood_type", "gender", "previous_donation"]
    assert (got["a"].first_form, got["a"].has_donated, got["a"].contradictions) == (None, False, [])


def test_registry_ranks_forms_without_a_window(spark):
    plan = registry.donor_registry(_forms(spark, [_row(1, "A", None)]))._jdf.queryExecution().executedPlan().toString()
    # The one window keeps the latest delivery of each form.
    assert "donor_id" not in "".join(line for line in plan.split("\n") if "Window" in line and "row_number" not in line)
    assert plan.count("Window [") == 1


def test_recall_leaves_out_permanent_deferrals_even_on_undated_forms(spark):
    rows = [_row(1, "A", "2021-08-31 08:00:00", flags={"surgery": "Oui"}),
            _row(2, "B", "2021-08-31 08:00:00", flags={"surgery": "Oui"}), _row(3, "B", "no date", flags={"carrier": "Oui"}),
            _row(4, "C", "2021-01-01 08:00:00", flags={"tattoo": "Oui"}), _row(5, "C", "2021-02-01 08:00:00"),
            _row(6, "D", "2021-12-01 08:00:00", flags={"tattoo": "Oui", "transfusion": "Oui"}), _row(7, "E", "no date", flags={"tattoo": "Oui"})]
    got = {r.donor_id: tuple(r)[1:] for r in registry.deferred_donor_recall(_forms(spark, rows), "2022-03-31").collect()}
    assert got == {"A": (1, "surgery", dt.date(2021, 8, 31), dt.date(2022, 2, 28), True),
                   "D": (6, "tattoo", dt.date(2021, 12, 1), dt.date(2022, 12, 1), False)}


def test_clearances_against_what_other_forms_of_the_donor_say(spark):
    rows = [_row(1, "A", "2020-01-10 08:00:00"), _row(2, "A", "2021-01-10 08:00:00", elig="Non", flags={"carrier": "Oui"}),
            _row(3, "B", "2020-01-10 08:00:00", elig="Non", flags={"tattoo": "Oui"}), _row(4, "B", "2020-05-09 08:00:00"),
            _row(5, "B", "2020-05-10 08:00:00"), _row(6, None, "2020-05-10 08:00:00", flags={"tattoo": "Oui"}),
            _row(7, " ", "2020-05-10 08:00:00"), _row(8, "B", "no date")]
    got = {r.form_id: (r.donor_id, r.reasons, r.on_form) for r in registry.unsafe_clearances(_forms(spark, rows)).collect()}
    assert got == {1: ("A", ["carrier"], False), 4: ("B", ["tattoo"], False), 6: (None, ["tattoo"], True)}


def test_an_unset_filter_keeps_undated_forms(spark):
    forms = _forms(spark, [_row(1, "A", "no date"), _row(2, "A", "2021-02-01 08:00:00")])
    assert select_forms(forms, {"gender": None}).count() == 2
    assert [r.form_id for r in select_forms(forms, {}, end="2021-02-01").collect()] == [2]


def test_saved_segments_label_each_form_by_itself(spark, tmp_path):
    flags = ", ".join(f"false as {c}" for c in saved_segments.POINT_COLUMNS[2:])
    labelled = spark.sql(f"select id as record_id, int(if(id < 5, 20, 60) + id % 2) as age, 0 as health_risk_score, {flags}, int(id div 5) as cluster from range(10)")
    new = spark.sql(f"select 100 + id as form_id, if(id = 2, null, int(20 + 40 * id)) as age, 0 as health_risk_score, {flags} from range(3)")
    path = saved_segments.summarize_segmentation(labelled).save(spark, str(tmp_path / "saved"))
    saved = saved_segments.load_segmentation(spark, path)
    alone = [saved_segments.segment_new_forms(new.where(f"form_id = {i}"), saved, labelled).first() for i in (100, 101, 102)]
    together = saved_segments.segment_new_forms(new, saved, labelled).orderBy("form_id").collect()
    assert together == alone
    assert [r.cluster for r in together[:2]] == [0, 1]
    nothing = saved_segments.summarize_segmentation(labelled.limit(0))
    assert [tuple(r) for r in nothing.label(new.limit(1), "form_id").collect()] == [(100, None, None)]
