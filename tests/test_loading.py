import csv
import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from donorscope.plans import upsert
from donorscope.plans.forms import clean_deliveries, clean_screening_forms
from donorscope.plans.selection import feature_ranges
from donorscope.sources import keyed_store
from donorscope.sources.csv_files import read_exported_csv, write_csv
from donorscope.sources.form_exports import BLOOD_TYPE_MARKERS, EXPORT_COLUMNS, HEADER_ALIASES, parse_export_lines
from donorscope.streaming import forms_stream, requests_stream
from edge_rows import EDGE_ROWS, frame, raw_row
from oracle import sf_dir


def test_export_lines_match_a_csv_reader(spark):
    lines = spark.read.parquet(f"{sf_dir('odd')}/form_export_lines.parquet")
    parsed, quarantined = parse_export_lines(lines)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in parsed.collect()}
    rows = sorted(lines.collect(), key=lambda r: (r.file_name, r.line_no))
    heads = {}
    for r in rows:
        if r.line_no == 1:
            names = []
            for cell in next(csv.reader([r.line.removesuffix("\r")])):
                cell = cell.strip()
                names.append(HEADER_ALIASES.get(cell) or HEADER_ALIASES.get(cell.replace("_", " "))
                             or ("groupe_sanguin" if any(m in cell for m in BLOOD_TYPE_MARKERS) else None))
            heads[r.file_name] = names
    want, bad = {}, 0
    for r in rows:
        if r.line_no == 1:
            continue
        text, names = r.line.removesuffix("\r"), heads.get(r.file_name)
        fields = next(csv.reader([text])) if text else []
        if names is None or text == "" or len(fields) != len(names):
            bad += 1
            continue
        want[(r.file_name, r.line_no)] = tuple((fields[names.index(c)] or None) if c in names else None
                                               for c in EXPORT_COLUMNS)
    assert got == want
    assert quarantined.count() == bad


def test_csv_export_round_trip_keeps_spaces_and_empty_strings(spark):
    df = spark.createDataFrame([(1, "", " a ", dt.datetime(2020, 1, 2, 3, 4, 5, 600)), (2, None, 'b,"c', None)],
                               "id int, s string, t string, ts timestamp_ntz")
    path = write_csv(df, tempfile.mkdtemp(prefix="export-test-") + "/out")
    assert sorted(read_exported_csv(spark, path, df.schema).collect()) == sorted(df.collect())
    with open(next(p for p in glob.glob(path + "/part-*.csv") if os.path.getsize(p))) as fh:
        assert fh.readline().startswith("id,s,t,ts")


def _deliveries(spark):
    early, late = dt.datetime(2020, 1, 5), dt.datetime(2021, 8, 5)
    rows = [dict(r, received_at=early) for r in EDGE_ROWS]
    rows += [raw_row(3, "Femme", elig="Oui", received=late), raw_row(9, "Homme", received=late),
             raw_row(4, "F", elig="Oui", received=dt.datetime(2019, 12, 1))]
    rows += [raw_row(3, "Femme", elig="Oui", received=late)]
    return frame(spark, rows)


def test_upsert_resumes_and_is_idempotent(spark):
    raw = _deliveries(spark)
    base = tempfile.mkdtemp(prefix="upsert-test-")
    upsert.upsert_in_batches(spark, raw, base, batch_months=6, stop_after=1)
    got = upsert.upsert_in_batches(spark, raw, base, batch_months=6)
    store = upsert.forms_store(spark, base, raw)
    parts = store.current_parts()
    upsert.upsert_in_batches(spark, raw, base, batch_months=6)
    assert store.current_parts() == parts
    want = clean_screening_forms(raw)
    cols = want.columns
    assert sorted(got.select(*cols).collect()) == sorted(want.collect())
    store.merge(clean_deliveries(raw))
    assert sorted(store.read().select(*cols).collect()) == sorted(want.collect())


def test_one_new_delivery_rewrites_one_part(spark, tmp_path):
    raw = _deliveries(spark)
    upsert.upsert_in_batches(spark, raw, str(tmp_path))
    store = upsert.forms_store(spark, str(tmp_path), raw)
    before = store.current_parts()
    more = raw.unionByName(frame(spark, [raw_row(4, "Femme", received=dt.datetime(2022, 1, 1))]))
    upsert.upsert_in_batches(spark, more, str(tmp_path))
    after = store.current_parts()
    assert len(before) > 1 and sum(after[part] != folder for part, folder in before.items()) == 1
    assert sorted(store.read().drop("received_at").collect()) == sorted(clean_screening_forms(more).collect())


def test_a_merge_repeated_after_a_failure_changes_nothing(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "k long, at int, v string")
    store = keyed_store.KeyedStore(spark, str(tmp_path), rows((1, 1, "a")).schema, "k", "at", parts=4)
    store.merge(rows((1, 1, "a"), (2, 5, "b"), (2, 4, "old")), "batch=1")
    # The list of the second merge is lost, as if the job had ended before writing it.
    list_folder = tmp_path / "lists" / "batch=2"
    store.merge(rows((1, 2, "c"), (3, 1, "d"), (2, 1, "late")), "batch=2")
    (list_folder / "_SUCCESS").unlink()
    assert sorted(map(tuple, store.read().collect())) == [(1, 1, "a"), (2, 5, "b")]
    for part in list_folder.glob("*.parquet"):
        part.unlink()
    store.merge(rows((1, 2, "c"), (3, 1, "d"), (2, 1, "late")), "batch=2")
    assert sorted(map(tuple, store.read().collect())) == [(1, 2, "c"), (2, 5, "b"), (3, 1, "d")]


def test_stream_restart_counts_each_form_once(spark):
    raw = _deliveries(spark)
    source = tempfile.mkdtemp(prefix="stream-source-")
    location = tempfile.mkdtemp(prefix="stream-state-")
    first, second = raw.where(F.col("received_at") < F.lit(dt.datetime(2021, 1, 1))), \
        raw.where(F.col("received_at") >= F.lit(dt.datetime(2021, 1, 1)))
    first.coalesce(1).write.parquet(f"{source}/part1")
    forms_stream.daily_form_counts(spark, f"{source}/part1", f"{location}/daily")
    second.coalesce(1).write.mode("append").parquet(f"{source}/part1")
    counts = forms_stream.daily_form_counts(spark, f"{source}/part1", f"{location}/daily")
    assert counts.agg(F.sum("n")).first()[0] == raw.select("form_id").distinct().count()
    kpis = forms_stream.campaign_kpis(spark, f"{source}/part1", f"{location}/kpis").first()
    latest = clean_screening_forms(raw)
    assert kpis.n == latest.count()
    assert kpis.eligible_rate == 100.0 * latest.where("eligibility = 'Eligible'").count() / latest.count()


@pytest.mark.parametrize("job, table, output", [
    (forms_stream.campaign_kpis, "screening_forms", "totals"),
    (forms_stream.daily_form_counts, "screening_forms", "totals"),
    (forms_stream.ingest_forms, "screening_forms", "forms/lists"),
    (requests_stream.hourly_requests, "eligibility_requests", "keys"),
])
def test_stream_takes_all_waiting_files_at_once(spark, tmp_path, job, table, output):
    rows = spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet")
    rows.repartition(5).write.parquet(str(tmp_path / "source"))
    assert job(spark, str(tmp_path / "source"), str(tmp_path / "state")).count()
    assert len(list((tmp_path / "state" / output).glob("batch=*"))) == 1


def test_stream_batch_replayed_after_a_crash_counts_once(spark, tmp_path):
    source, location = str(tmp_path / "forms"), tmp_path / "daily"
    _deliveries(spark).coalesce(1).write.parquet(source)
    counts = sorted(forms_stream.daily_form_counts(spark, source, str(location)).collect())
    # As if the job had ended after its last file of totals and before the marker that commits them.
    for marker in [*location.glob("totals/*/_SUCCESS"), *location.glob("forms/lists/*/_SUCCESS"), *location.glob("checkpoint/commits/*")]:
        marker.unlink()
    assert sorted(forms_stream.daily_form_counts(spark, source, str(location)).collect()) == counts


def test_csv_headers_resolve_to_stored_names(spark):
    # Header spellings and values are made up for the test.
    text = ('N° fiche,ID, Date de remplissage de la fiche ,Genre,"Porteur(HIV,hbs,hcv)",'
            'Groupe Sanguin ABO / Rhesus ,ÉLIGIBILITÉ_AU_DON.,Other\n'
            'F1,DN-1,2020-01-02,Femme,Non,O+,Eligible,x\n')
    folder = tempfile.mkdtemp(prefix="csv-headers-")
    with open(os.path.join(folder, "forms.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    from donorscope.sources.csv_files import read_csv
    from donorscope.sources.form_exports import resolve_form_headers
    df = resolve_form_headers(read_csv(spark, folder))
    assert df.columns == ["export_no", "donor_id", "date_remplissage", "sexe", "porteur_hiv_hbs_hcv",
                          "groupe_sanguin", "eligibilite", "Other"]
    assert df.first().sexe == "Femme"


def test_upsert_takes_late_deliveries_of_applied_and_older_periods(spark, tmp_path):
    raw = spark.read.parquet(f"{sf_dir('sf0.001')}/screening_forms.parquet").where("received_at >= '2020-01-01'").cache()
    late = raw.limit(2).withColumn("form_id", F.col("form_id") + 10**9)
    same_period = late.limit(1)
    older = late.withColumns({"form_id": F.col("form_id") + 10**9, "received_at": F.expr("received_at - interval 5 years")})
    everything = raw
    for more in (None, same_period, older):
        everything = everything if more is None else everything.unionByName(more)
        stored = {r[0] for r in upsert.upsert_in_batches(spark, everything, str(tmp_path)).select("form_id").collect()}
        assert stored == {r[0] for r in everything.select("form_id").distinct().collect()}


def test_hourly_requests_count_files_in_any_order(spark, tmp_path):
    requests = spark.read.parquet(f"{sf_dir('sf0.01')}/eligibility_requests.parquet")
    requests.repartition(3, F.xxhash64("request_id")).write.parquet(str(tmp_path / "requests"))
    hours = requests_stream.hourly_requests(spark, str(tmp_path / "requests"), str(tmp_path / "out"))
    assert hours.agg(F.sum("n")).first()[0] == requests.select("request_id").distinct().count()


def test_wide_export_file_is_parsed(spark):
    names = ["Sexe", *(f"extra {i}" for i in range(71))]
    lines = [("wide.csv", 1, ",".join(names)), ("wide.csv", 2, ",".join(["Homme", *map(str, range(71))]))]
    parsed, quarantined = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    assert parsed.select("sexe").collect() == [("Homme",)] and quarantined.isEmpty()


def test_csv_export_keeps_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([(1, "two\nlines"), (2, "one")], "id long, note string")
    path = write_csv(rows, str(tmp_path / "csv"))
    assert sorted(read_exported_csv(spark, path, rows.schema).collect()) == sorted(rows.collect())


def test_feature_without_values_keeps_its_row(spark):
    rows = spark.createDataFrame([(None, 1), (None, 3)], "age int, health_risk_score int")
    assert sorted(feature_ranges(rows).collect()) == [("age", None, None, None), ("health_risk_score", 1.0, 3.0, 2.0)]
