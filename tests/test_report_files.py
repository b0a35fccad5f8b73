"""Reports as exact files: the inventory CSV, the statistics files of key-value sets, and the report of a loaded log table."""

import datetime as dt
import os

import pytest

from opslake.operators import access_logs as logs
from opslake.operators import inventory
from opslake.plans import jobs, loads
from tests.test_traffic import START, log_line

AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)

INVENTORY_CSV = '''Repartition of file sizes by bucket name
bucket name,Total number of files,Total size (GB),<1KB,1KB-10KB,10KB-100KB,100KB-1MB,1MB-10MB,10MB-100MB,100MB-1GB,1GB-10GB,10GB-100GB,100GB+
"a,b",1,0.0000,1,0,0,0,0,0,0,0,0,0
logs,3,1.5000,1,0,0,0,0,0,1,1,0,0
unused,0,0.0000,0,0,0,0,0,0,0,0,0,0

Repartition of file ages by buckets
Bucket name,Total number of files,<1 month,1-2 month,2-3 month,3-6 month,6-9 month,9-12 month,1-2 year,2-3 year,3-4 year,4-5 year,>5 year
"a,b",1,1,0,0,0,0,0,0,0,0,0,0
logs,3,2,0,0,0,0,0,0,0,0,0,1
unused,0,0,0,0,0,0,0,0,0,0,0,0

"Repartition of file sizes by root folder for bucket a,b"
"root folder for bucket a,b",Total number of files,Total size (GB),<1KB,1KB-10KB,10KB-100KB,100KB-1MB,1MB-10MB,10MB-100MB,100MB-1GB,1GB-10GB,10GB-100GB,100GB+
" x ""y""",1,0.0000,1,0,0,0,0,0,0,0,0,0

"Repartition of files for bucket a,b by storage class"
Storage class,Number of files
,1

"Repartition of files for bucket a,b by extension"
Extension,Number of files
,1

"Repartition of files for bucket a,b by month"
Month,Number of files
2026-11-01,1

Repartition of file sizes by root folder for bucket logs
root folder for bucket logs,Total number of files,Total size (GB),<1KB,1KB-10KB,10KB-100KB,100KB-1MB,1MB-10MB,10MB-100MB,100MB-1GB,1GB-10GB,10GB-100GB,100GB+
Z,1,0.5000,0,0,0,0,0,0,1,0,0,0
a,2,1.0000,1,0,0,0,0,0,0,1,0,0

Repartition of files for bucket logs by storage class
Storage class,Number of files
,1
COLD,2

Repartition of files for bucket logs by extension
Extension,Number of files
,1
.gz,2

Repartition of files for bucket logs by month
Month,Number of files
2019-05-01,1
2026-11-01,2

'''


@pytest.fixture(scope="module")
def groups(spark):
    new, old = dt.datetime(2026, 11, 20), dt.datetime(2019, 5, 3)
    objects = spark.createDataFrame([
        ("logs", "a/1.gz", 1 << 30, new, "COLD"), ("logs", "a/2", 5, new, None), ("logs", "Z/3.gz", 1 << 29, old, "COLD"),
        ("a,b", ' x "y"/4', 1, new, None)], "bucket string, key string, size bigint, last_modified timestamp, storage_class string")
    buckets = spark.createDataFrame([("unused",), ("logs",), ("a,b",)], "bucket string")
    return inventory.report_groups(inventory.object_attributes(inventory.stored_objects(objects), AS_OF), buckets)


def text(records):
    rows = sorted(map(tuple, records.collect()))
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    return "".join(record + "\n" for _, record in rows)


def test_inventory_csv_text(groups):
    assert text(inventory.inventory_records(groups)) == INVENTORY_CSV
    summary = text(inventory.inventory_records(groups, "summary"))
    assert summary + text(inventory.inventory_records(groups, "details")) == INVENTORY_CSV
    with pytest.raises(ValueError):
        inventory.inventory_records(groups, "detail")


def test_inventory_csv_is_one_file_of_the_chosen_buckets(spark, sf0001, tmp_path):
    records = jobs.inventory_report_csv(spark, sf0001, str(tmp_path / "r"), include=("data-lake-raw", "legal-hold"), exclude=("legal-hold",))
    with open(tmp_path / "r/report.csv", newline="") as file:
        assert file.read() == text(records)
    sizes = [r.record for r in records.orderBy("position").collect()]
    assert sizes[2].startswith("data-lake-raw,") and sizes[3] == ""
    with pytest.raises(ValueError):
        jobs.inventory_report_csv(spark, sf0001, str(tmp_path / "x"), kind="all")


def test_table_report_ignores_case_and_covers_all_loads(spark, tmp_path):
    def load(hosts):
        rows = [("f", i, log_line(START, url=f"http://{host}/A", agent=agent)) for i, (host, agent) in enumerate(hosts)]
        loads.load_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), logs.classify_lb_lines, logs.LB_COLUMNS, f"{tmp_path}/load")

    load([("Shop.example.com", "Curl/8"), ("shop.example.com", "curl/8")])
    load([("SHOP.example.com", "É"), ("other", "é")])
    table = loads.read_log_table(spark, f"{tmp_path}/load/{loads.TABLE_DIR}", loads.LB_TABLE_SCHEMA)
    rows = lambda report, section: [tuple(r)[2:] for r in sorted(report.where(f"section = {section}").collect(), key=lambda r: r.position)]
    folded = jobs.report_log_table(table, f"{tmp_path}/folded")
    assert rows(folded, 1) == [("2026-11-3", None, None, 4)]
    assert rows(folded, 5) == [("curl/8", None, None, 2), ("é", None, None, 2)]
    assert rows(folded, 13) == [("shop.example.com", "/a", None, 3), ("other", "/a", None, 1)]
    exact = jobs.report_log_table(table, f"{tmp_path}/exact", ignore_case=False)
    assert len(rows(exact, 13)) == 4
