"""Streams over tables stored as one file or as part files, against the batch reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetbook.plans import jobs
from fleetbook.sources.tables import read_table
from fleetbook.streaming import jobs as streams

from .conftest import data_dir
from .helpers import spark_rows

REQUEST = "request_id long, requested_at timestamp, kind string, target string, client string"


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """The small tables with both logs stored as folders of part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("inv_group", "inv_host", "inv_hostgroups", "inv_childgroups", "inv_host_intake", "inv_lookups"):
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_files_and_folders_alike(spark, parts):
    for folder in (data_dir("sf0.001"), parts):
        assert spark_rows(jobs.stream_intake_quarantine(spark, folder), ["change_id", "host", "reason"]) == \
            spark_rows(jobs.intake_quarantine(spark, folder), ["change_id", "host", "reason"])
        columns = ["host", "hostname", "variables", "enabled"]
        assert spark_rows(jobs.stream_host_intake_upsert(spark, folder), columns) == \
            spark_rows(jobs.upsert_host_intake(spark, folder), columns)
        answers = jobs.stream_host_lookups(spark, folder)
        assert answers.count() == (read_table(spark, folder, "inv_lookups").where("kind = 'host'")
                                   .select("request_id").distinct().count())


def put(spark, folder, number, rows):
    """Add one file of made-up requests, (id, day of March, target, client), to the log."""
    made = [(i, dt.datetime(2026, 3, day, 12), "host", target, client) for i, day, target, client in rows]
    spark.createDataFrame(made, REQUEST).coalesce(1).write.parquet(
        os.path.join(folder, "inv_lookups.parquet", f"part={number}"))


def test_late_and_repeated_requests_after_a_restart(spark, workdir):
    known = spark.createDataFrame([("a", True, "{}")], "target string, found boolean, vars_json string")
    alerts = streams.MissedLookupAlerts(spark, f"{workdir}/alerts", known)

    def run():
        streams.run_host_lookups(spark, workdir, known, f"{workdir}/out", f"{workdir}/c1").awaitTermination()
        streams.run_missed_alerts(spark, workdir, alerts, f"{workdir}/c2").awaitTermination()

    put(spark, workdir, 1, [(1, 20, "a", "x"), (2, 20, "b", "x"), (2, 20, "b", "x"), (3, 29, "b", "y")])
    run()
    assert spark_rows(alerts.alerts(), ["target", "n_requests"]) == {("b", 1): 1}
    put(spark, workdir, 2, [(2, 20, "b", "x"), (4, 1, "b", "z"), (5, 20, "b", "z"), (6, 29, "b", "x")])
    run()
    run()
    assert spark_rows(streams.read_output(spark, f"{workdir}/out"), ["request_id", "found"]) == \
        {(1, True): 1, (2, False): 1, (3, False): 1, (4, False): 1, (5, False): 1, (6, False): 1}
    alerts.close()
    alerts.close()
    found = alerts.alerts().select(F.dayofmonth("day").alias("d"), "n_requests", "n_clients").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (20, 1, 1), (29, 2, 2)]
    assert spark_rows(spark.read.parquet(f"{workdir}/alerts/late"), ["request_id"]) == {(5,): 1}


def test_every_host_has_a_row_in_the_learned_and_inherited_views(spark):
    folder = data_dir("sf0.001")
    active = jobs.active_hosts(spark, folder).count()
    assert jobs.effective_host_variables(spark, folder).count() == active
    assert jobs.cluster_hosts_by_variables(spark, folder).count() == active
    suggested = jobs.predict_groups_for_ungrouped_hosts(spark, folder)
    assert suggested.select("host_id").distinct().count() == jobs.ungrouped_hosts(spark, folder).count()


def test_other_settings_rebuild_a_snapshot(spark, workdir):
    folder = data_dir("sf0.001")
    built = [jobs.refresh_inventory_snapshot(spark, folder, workdir, float("inf"), fact_key=key).first()["rebuilt"]
             for key in ("inventory_hostname", "inventory_hostname", "alias")]
    assert built == [True, False, True]


def test_strict_report_quarantine_and_text_parts(spark, workdir):
    folder = data_dir("sf0.01")
    with pytest.raises(Exception, match="invalid variables"):
        jobs.invalid_variables(spark, folder, strict=True)
    jobs.upsert_host_intake(spark, folder, f"{workdir}/merge")
    assert spark_rows(spark.read.parquet(f"{workdir}/merge/quarantine")) == spark_rows(jobs.intake_quarantine(spark, folder))
    rows = jobs.list_inventory_document(spark, folder, f"{workdir}/doc").orderBy("seq").collect()
    names = sorted(n for n in os.listdir(f"{workdir}/doc/text") if n.startswith("part-"))
    text = "".join(open(f"{workdir}/doc/text/{n}", encoding="utf-8").read() for n in names)
    assert text.replace("\n", "") == "".join(r.fragment for r in rows).replace("\n", "")


HOST = "id long, host string, hostname string, variables string, enabled int"
CHANGE = "change_id long, host string, op string, hostname string, variables string, enabled int, changed_at timestamp"


def test_a_batch_rewrites_only_the_parts_it_touches(spark, workdir):
    """Made-up hosts and changes: late, re-sent, deleting and reviving ones."""
    start = spark.createDataFrame([(i, f"h{i}", f"n{i}", "{}", 1) for i in range(1, 41)], HOST)
    table = streams.HostTableUpserter(spark, f"{workdir}/hosts", start, parts=16)

    def apply(batch_id, *changes):
        rows = [(i, host, op, name, "{}", 1, dt.datetime(2026, 3, day)) for i, host, op, name, day in changes]
        table.apply(spark.createDataFrame(rows, CHANGE), batch_id)
        return {r.host: (r.id, r.hostname) for r in table.hosts().collect()}

    hosts = apply(0, (1, "h1", "upsert", "new", 5), (2, "gone", "delete", None, 5))
    assert len(hosts) == 40 and hosts["h1"] == (1, "new") and hosts["h2"] == (2, "n2")
    assert 1 <= sum(n.startswith("part=") for n in os.listdir(f"{workdir}/hosts/table/batch=0")) <= 2
    late = apply(1, (3, "h1", "upsert", "old", 4), (4, "gone", "upsert", "old", 4), (5, "h2", "delete", None, 5))
    assert late == {host: row for host, row in hosts.items() if host != "h2"}
    revived = apply(2, (6, "h2", "upsert", "back", 6), (7, "added", "upsert", "x", 6), (1, "h1", "upsert", "new", 5))
    assert revived["h2"] == (2, "back") and revived["h1"] == (1, "new") and revived["added"][0] > 41
    assert apply(3) == revived


def test_earlier_answers_are_read_for_the_days_of_a_batch_only(spark, workdir, capsys):
    rows = spark.createDataFrame([(i, dt.date(2026, 3, i)) for i in range(1, 6)], "request_id long, day date")
    streams.write_new(rows, 0, "request_id", f"{workdir}/out")
    plans = []
    streams.write_new(rows.where("request_id = 2").unionByName(spark.createDataFrame([(9, dt.date(2026, 3, 2))], rows.schema)),
                      1, "request_id", f"{workdir}/out", lambda fresh: plans.append(fresh) or fresh)
    assert spark_rows(streams.read_output(spark, f"{workdir}/out"), ["request_id"]) == {(i,): 1 for i in (1, 2, 3, 4, 5, 9)}
    plans[0].explain()
    filters = capsys.readouterr().out.split("PartitionFilters: [")[1].split("]")[0]
    assert "day" in filters and "2026-03-02" in filters


def test_a_batch_writes_each_day_once(spark, workdir):
    rows = spark.range(20).select("id", F.lit("2026-03-01").cast("date").alias("day"))
    out = os.path.join(workdir, "out")
    streams.write_new(rows, 0, "id", out, lambda new: new.where("id < 10").union(new.where("id >= 10")))
    folder = os.path.join(out, "batch=0", "day=2026-03-01")
    assert len([name for name in os.listdir(folder) if name.endswith(".parquet")]) == 1
    assert spark.read.parquet(out).count() == 20
