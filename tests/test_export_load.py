"""Loading exported API documents into typed tables."""

import os

import pytest
from pyspark.sql import functions as F

from opslake.plans import audits, jobs
from opslake.sources.api_exports import KIND_FIELDS, documents_of_kind, read_invalid, read_kind
from tests.test_edge_cases import _exports

USER = '{"UserName":"ann","UserId":"U1"}'
DOCS = [("user", USER), ("user", USER), ("user", '{"UserName":"ann",'), ("user", '{"UserName":"ann",'), ("access_key", USER),
        ("zone", '{"properties":{"name":"made.up."}}'), ("team", '{"id":"no number","name":"t"}'), ("unknown/kind", '{"a":1}')]


def test_each_document_lands_once_in_its_place(spark, tmp_path):
    _exports(spark, DOCS).write.parquet(str(tmp_path / "api_exports.parquet"))
    status = jobs.api_export_load(spark, str(tmp_path), str(tmp_path / "out"))
    assert [tuple(r) for r in status.orderBy("doc_id").collect()] == [
        (i + 1, kind, s) for i, ((kind, _), s) in enumerate(zip(DOCS, [
            "loaded", "duplicate", "invalid", "invalid", "loaded", "loaded", "loaded", "loaded"]))]
    documents = str(tmp_path / "out/documents")
    assert [(r.doc_id, r.user_name, r.user_id) for r in read_kind(spark, documents, "user").collect()] == [(1, "ann", "U1")]
    assert [(r.user_name, r.key_id) for r in read_kind(spark, documents, "access_key").collect()] == [("ann", None)]
    assert [(r.team, r.team_id) for r in read_kind(spark, documents, "team").collect()] == [("t", None)]
    assert {(r.doc_id, r.kind, r.doc) for r in read_invalid(spark, documents).collect()} == {(3, *DOCS[2]), (4, *DOCS[3])}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_typed_tables_hold_what_the_documents_say(spark, tmp_path, size):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    status = jobs.api_export_load(spark, data_dir, str(tmp_path / "out"))
    loaded = audits.exports(spark, data_dir).join(status.where("status = 'loaded'").select("doc_id"), "doc_id", "left_semi")
    for kind in KIND_FIELDS:
        expected = documents_of_kind(loaded, kind)
        found = read_kind(spark, str(tmp_path / "out/documents"), kind)
        assert found.columns == expected.columns
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_a_typed_table_reads_only_its_own_files(spark, tmp_path):
    _exports(spark, DOCS).write.parquet(str(tmp_path / "api_exports.parquet"))
    jobs.api_export_load(spark, str(tmp_path), str(tmp_path / "out"))
    users = read_kind(spark, str(tmp_path / "out/documents"), "user")
    files = users.select(F.input_file_name().alias("f")).distinct().collect()
    assert files and all("outcome=loaded/kind=user/" in r.f for r in files)
    assert "PartitionFilters: [isnotnull(outcome" in users._jdf.queryExecution().executedPlan().toString()
