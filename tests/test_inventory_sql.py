"""Inventory jobs agree with their expected-result SQL on whole tables, including the odd copies."""

import pytest

from opslake.plans import inventory as jobs
from opslake.plans import inventory_sql as ref
from tests.oracle import assert_same_rows, duck

CASES = [
    ("object_attributes", ref.OBJECT_ATTRIBUTES_SQL),
    ("size_histogram", ref.SIZE_HISTOGRAM_SQL),
    ("age_histogram", ref.AGE_HISTOGRAM_SQL),
    ("root_size_histogram", ref.ROOT_SIZE_HISTOGRAM_SQL),
    ("files_by_storage_class", ref.FILES_BY_STORAGE_CLASS_SQL),
    ("files_by_extension", ref.FILES_BY_EXTENSION_SQL),
    ("files_by_month", ref.FILES_BY_MONTH_SQL),
    ("select_buckets", ref.SELECT_BUCKETS_SQL),
    ("inventory_long_form", ref.INVENTORY_REPORT_SQL),
    ("folder_usage", ref.FOLDER_USAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)
