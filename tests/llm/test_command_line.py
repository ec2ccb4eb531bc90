import pytest

from tallymill.llm.__main__ import main
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import assert_same_rows, write_table


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    # Dummy password, used only for this test.
    write_table(
        tmp_path, "documents", [(1, "password = madeup1"), (2, None)], DOCUMENT_SCHEMA
    )
    args = ["secrets", str(tmp_path), str(tmp_path / "found")]
    main(args)
    with pytest.raises(FileExistsError):
        main(args)
    assert_same_rows(
        spark.read.parquet(args[2]).select("doc_id", "spans"),
        [(1, "assign:0:18"), (2, "")],
    )


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "85%" in capsys.readouterr().out
