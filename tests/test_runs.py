"""End-to-end loads: totals, conservation, restarts, appends and the monthly replay."""

import tempfile

import pytest
from pyspark.sql import functions as F
from memberstar.jobs.staging import landed_lines
from memberstar.plans.append_load import AppendStore
from memberstar.plans.refresh import refresh_warehouse
from memberstar.session import run_timestamp


def test_refresh_reads_no_earlier_person_or_fact(spark, sf001, tmp_path):
    asked = []

    class Watched(AppendStore):
        def read(self, table, before=None):
            asked.append(table)
            return super().read(table, before)

    store, lines = Watched(spark, str(tmp_path)), landed_lines(spark, sf001)
    for load, part in (("0001", 0), ("0002", 1)):
        assert refresh_warehouse(lines.filter(F.crc32("file_name") % 20 == part), store, load, run_timestamp())
    assert not {"dim_person", "fact_insurance_charge"} & set(asked)
    for table, key in (("dim_person", "person_key"), ("fact_insurance_charge", "fact_id")):
        n = store.read(table).count()
        assert store.read(table).agg(F.min(key), F.max(key), F.count_distinct(key)).first() == (1, n, n)


def test_refresh_without_new_files_publishes_nothing(spark, sf001, tmp_path):
    store, lines = AppendStore(spark, str(tmp_path)), landed_lines(spark, sf001)
    few = lines.filter(F.crc32("file_name") % 20 == 0)
    assert refresh_warehouse(few, store, "0001", run_timestamp())
    assert not refresh_warehouse(few, store, "0002", run_timestamp())
    assert store.loads() == ["0001"]
