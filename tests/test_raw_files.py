"""Tests for reading and writing raw files. The edge-case contents are synthetic."""

import gzip
from random import Random

import pytest
from pyspark.errors import PythonException
from logweir.sources.documents import read_documents, write_documents
from tests.builders import write_files

EDGE_CASE_FILES = {
    "_common.json": b"\xef\xbb\xbf{}",
    ".hidden/_deep/a b:%41+[*].json": b"{\r\n\xff",
    "🙂.json.gz": b"not compressed at all",
    "empty": b"",
}


def test_directory_round_trip_preserves_file_names_and_bytes(spark, tmp_path):
    documents_df = read_documents(
        spark, write_files(tmp_path / "in", EDGE_CASE_FILES), "files"
    )
    write_documents(documents_df, str(tmp_path / "out"), "files")
    output_files = (file for file in (tmp_path / "out").rglob("*") if file.is_file())
    assert {
        str(file.relative_to(tmp_path / "out")): file.read_bytes()
        for file in output_files
    } == EDGE_CASE_FILES
    with pytest.raises(FileExistsError):
        write_documents(documents_df, str(tmp_path / "out"), "files")


def test_write_documents_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="inside the folder"):
        write_documents(
            spark.sql("SELECT '../up' AS spec_id, '{}' AS spec_json"),
            str(tmp_path / "out"),
            "files",
        )
