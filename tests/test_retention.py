"""Expiry of snapshot versions: what goes, what stays, and whose versions are touched."""

import datetime as dt
import os

import pytest

from fleetbook.plans import jobs
from fleetbook.sources import store
from tests.fixtures import golden, write_tables

NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, golden(), str(tmp_path_factory.mktemp("inventory") / "tables"))


def versions(root):
    return sorted(name for name in os.listdir(root) if name.startswith("v-"))


def test_only_own_paths_are_removed(spark, workdir):
    assert not store.remove_own(spark, workdir)
    assert os.path.isdir(workdir)


def test_expiry_job_reports_each_version(spark, folder):
    got = [(r.state, r.removed) for r in jobs.expire_inventory_snapshots(spark, folder, now=NOW).orderBy("created_at").collect()]
    assert got == [("in_use", False), ("expired", True), ("latest", False)]
