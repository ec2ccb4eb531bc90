"""Tests for file readers, file writers and keyed tables."""

import csv
import io
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallymill.runtime import files
from tallymill.runtime.sizes import create_small_df
from tallymill.sources.csv import read_csv, write_csv
from tallymill.sources.exports import read_exports
from tallymill.sources.json import read_json_records, write_json_records
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.tables import Results
from tests.support import INF, NAN, assert_same_rows

# Synthetic edge-case values.
TEXTS = [
    "",
    " a ",
    'say "x", \\"',
    "\\",
    "a\nb",
    "a\r\nb\r",
    "#c",
    '""',
    "\t",
    "😀",
    "None",
    None,
]
ID_VALUE_SCHEMA = "id int, value string"


def test_csv_and_json_round_trip(spark, results):
    rows = [(text, number) for text in TEXTS for number in (0.1, NAN, -INF, None)]
    df = create_small_df(spark, rows, "text string, number double")
    assert_same_rows(read_csv(spark, write_csv(df, results, "csv"), df.schema), rows)
    assert_same_rows(
        read_json_records(spark, write_json_records(df, results, "json"), df.schema),
        rows,
    )


def test_run_overwrites_only_its_own_outputs(spark, results):
    first_df, second_df = (
        create_small_df(spark, [(1, value)], ID_VALUE_SCHEMA)
        for value in ("first", "second")
    )
    write_csv(first_df, results, "kept")
    folder = write_csv(second_df, results, "kept")
    other_store = Results(spark, results.folder)
    for write in (
        write_csv,
        write_json_records,
        lambda df, store, name: store.write(name, df),
    ):
        with pytest.raises(FileExistsError):
            write(first_df, other_store, "kept")
    with pytest.raises(FileExistsError):
        files.write_text(spark, f"{folder}/_SUCCESS", "replaced")
    assert_same_rows(read_csv(spark, folder, ID_VALUE_SCHEMA), [(1, "second")])


def test_write_once_keeps_first_successful_write(spark, results):
    with pytest.raises((Py4JJavaError, PySparkException)):
        results.write_once(
            "table/batch=0",
            spark.range(8).where("id < 7 OR raise_error('stop') IS NULL"),
        )
    for n_rows in (3, 5):
        assert (
            results.write_once("table/batch=0", spark.range(n_rows)).count()
            == results.read("table").count()
            == 3
        )


def test_csv_types_are_inferred_after_null_tokens_are_removed(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"n,x,text\r\n1,2.5,None\r\nNA,3,4\r\n")
    df = read_csv(spark, str(tmp_path), null_tokens=["NA"], line_ending=None)
    assert df.dtypes == [("n", "bigint"), ("x", "double"), ("text", "string")]
    assert_same_rows(df, [(1, 2.5, "None"), (None, 3.0, "4")])


def test_read_exports_uses_per_file_headers_and_numbers_records_in_file_order(
    spark, tmp_path, folder_path
):
    contents = {
        "1.csv": 'Extra,Fav. genre,Age\nx,"R, and\nB",NA\n\nx,Rock,18.0\n',
        "2: late.csv": '\ufeff\r\n"Age",Fav. genre,Age\r\n30,Jazz,1\r\nmany,Pop,1\r\n""\r\n1,"NA",1',
        "_3.csv": "Age,Fav. genre\n4, padded \\",
        "header only.csv": "Age,Fav. genre",
        "lacking.csv": "age,Fav. genre\n1,x\n",
        "empty.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    export = read_exports(
        spark,
        folder_path,
        "age int, genre string",
        {"age": "Age", "genre": "Fav. genre"},
        ["NA"],
    )
    expected = [
        ("ok", None, "R, and\nB"),
        ("ok", 18, "Rock"),
        ("ok", 30, "Jazz"),
        ("bad_number", None, None),
    ]
    expected += [("malformed", None, None), ("ok", 1, None), ("ok", 4, " padded \\")]
    assert_same_rows(
        export.records.drop("file_path"),
        [(position, *row) for position, row in enumerate(expected, 1)],
    )
    rejected_records = [
        (4, "2: late.csv", ["many", "Pop"], "bad_number"),
        (5, "2: late.csv", [""], "malformed"),
    ]
    assert_same_rows(export.rejected_records, rejected_records)
    rejected_files = [
        ("lacking.csv", "no column Age"),
        ("empty.csv", "no column Age, Fav. genre"),
    ]
    assert_same_rows(export.rejected_files, rejected_files)


@pytest.mark.parametrize("split_bytes", [1, 23])
def test_read_exports_handles_input_splits_at_any_byte(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    rows = [(first, second) for first in TEXTS[:-1] for second in TEXTS[2:6]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a\nb", "c"), *rows])
    (tmp_path / "all.csv").write_bytes(buffer.getvalue().encode())
    export = read_exports(
        spark, str(tmp_path), "a string, c string", {"a": "a\nb", "c": "c"}, []
    )
    assert_same_rows(
        export.records.select("position", "a", "c"),
        [(position, *row) for position, row in enumerate(rows, 1)],
    )


def test_malformed_quoting_rejects_only_the_affected_record(
    spark, tmp_path, as_if_large
):
    # The lines with malformed quoting are synthetic.
    valid_records = {
        '"\n\n,\n",a': ("\n\n,\n", "a"),
        'b,"c\n""d\n"': ("b", 'c\n"d\n'),
        '"e\nf","g\nh"': ("e\nf", "g\nh"),
    }
    records = [
        line
        for malformed in ('The 12" Band,x', '12",x', 'x,"open', '"a"b,x')
        for line in (malformed, *reversed(valid_records))
    ]
    (tmp_path / "a.csv").write_text("\n".join(["one,two", *records]))
    export = read_exports(
        spark, str(tmp_path), "one string, two string", {"one": "one", "two": "two"}
    )
    expected = (
        (
            ("ok", *valid_records[record])
            if record in valid_records
            else ("malformed", None, None)
        )
        for record in records
    )
    assert_same_rows(
        export.records.drop("file_path"),
        [(position, *row) for position, row in enumerate(expected, 1)],
    )


@pytest.mark.parametrize("max_pending", [0, 2])
def test_upsert_results_match_before_and_after_compaction(spark, tmp_path, max_pending):
    table = KeyedTable(
        spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"], max_pending=max_pending
    )
    expected = {}
    for batch in ({1: "a", 2: "a"}, {2: "b", 3: "b"}, {3: None}, {}, {1: "c"}):
        table.upsert(create_small_df(spark, batch.items(), ID_VALUE_SCHEMA))
        expected |= batch
        assert_same_rows(table.read(), expected.items())
    compacted_path = table.compact()
    assert_same_rows(spark.read.parquet(compacted_path), expected.items())
    assert {compacted_path, *table.superseded_folders()} == set(
        map(str, tmp_path.glob("0*"))
    )


def test_small_batches_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"], max_pending=2)
    expected = {n: str(n) for n in range(5000)}
    table.upsert(create_small_df(spark, expected.items(), ID_VALUE_SCHEMA))
    snapshot_path = table.full_copy()
    for batch_id, key in enumerate([1, 1, -1, -1, -2, -2, 2, -2]):
        if batch_id % 3:
            table.insert_missing(
                create_small_df(
                    spark, [(key, f"added {batch_id}")] * 2, ID_VALUE_SCHEMA
                )
            )
            expected.setdefault(key, f"added {batch_id}")
        else:
            table.upsert(
                create_small_df(spark, [(key, f"changed {batch_id}")], ID_VALUE_SCHEMA)
            )
            expected[key] = f"changed {batch_id}"
    folders = set(map(str, tmp_path.glob("0*")))
    assert (
        table.full_copy() == snapshot_path
        and spark.read.parquet(*folders - {snapshot_path}).count() < 30
    )
    assert len(folders - set(table.superseded_folders())) == 3
    assert_same_rows(table.read(), expected.items())
    assert_same_rows(
        spark.sql(table.as_sql(f"parquet.`{snapshot_path}`")), expected.items()
    )

    table.insert_missing(
        spark.range(10_000, 15_000).selectExpr("int(id)", "string(id) AS value")
    )
    assert spark.read.parquet(table.full_copy()).count() == len(expected) + 5000


def test_failed_write_preserves_committed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    table.upsert(create_small_df(spark, [(1, "stored")], ID_VALUE_SCHEMA))
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.upsert(
            spark.range(8).selectExpr(
                "id", "if(id < 7, 'new', raise_error('stop')) AS value"
            )
        )
    create_small_df(
        spark, [(2, "half written")], ID_VALUE_SCHEMA
    ).toPandas().to_parquet(_make_uncommitted_version(tmp_path))
    assert_same_rows(table.read(), [(1, "stored")])
    table.insert_missing(
        create_small_df(spark, [(1, "again"), (3, "new")], ID_VALUE_SCHEMA)
    )
    assert_same_rows(table.read(), [(1, "stored"), (3, "new")])


def _make_uncommitted_version(table_path: Path) -> Path:
    folder = table_path / "000000003"
    folder.mkdir()
    return folder / "part.parquet"
