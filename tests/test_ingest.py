import os
import tempfile

import pytest

from cinder.sources.files import read_csv_written, scan_csv_inferred, scan_csv_typed, write_csv

SCHEMA = "id bigint, name string, score double"


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_typed_csv_keeps_spaces_and_reads_empty_as_null(spark):
    path = _write('id,name,score\n1," padded ",1.5\n2,,\n')
    rows = sorted(scan_csv_typed(spark, path, SCHEMA).collect())
    assert rows[0].name == " padded " and rows[0].score == 1.5
    assert rows[1].name is None and rows[1].score is None


def test_typed_csv_refuses_a_moved_header(spark):
    path = _write("name,id,score\nx,1,1.5\n")
    with pytest.raises(ValueError):
        scan_csv_typed(spark, path, SCHEMA)
    short = _write("id,name\n1,x\n")
    with pytest.raises(ValueError):
        scan_csv_typed(spark, short, SCHEMA)


def test_inferred_csv_names_columns_by_position(spark):
    path = _write("5.1,3.5,Iris-a\n4.9,,Iris-b\n")
    df = scan_csv_inferred(spark, path, header=False)
    assert df.columns == ["C1", "C2", "C3"]
    assert dict(df.dtypes) == {"C1": "double", "C2": "double", "C3": "string"}


def test_written_csv_round_trip_keeps_null_and_empty_apart(spark):
    df = spark.createDataFrame([(1, " a ", 1.0), (2, "", None), (3, None, 2.5)], SCHEMA)
    path = write_csv(df, tempfile.mkdtemp(prefix="csvout-", dir="/tmp") + "/out")
    assert sorted(read_csv_written(spark, path, SCHEMA).collect()) == sorted(df.collect())
