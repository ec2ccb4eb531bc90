"""Test the code Spark generates to cast export fields. The survey responses are synthetic."""

import re

from tallymill.plans.music.exports import RESPONSE_HEADERS, read_response_export

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


def test_generated_cast_methods_stay_under_jit_size_limit(
    spark, tmp_path, configure, capsys
):
    lines = [
        ",".join(RESPONSE_HEADERS.values()),
        "20,J,Improve,1,NA,3,4",
        "old,J,Improve,1,2,3,4",
    ]
    (tmp_path / "all.csv").write_text("\n".join(lines))
    export = read_response_export(spark, str(tmp_path))
    configure("spark.sql.adaptive.enabled", False)
    for df in (export.records, export.rejected_records):
        df.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
    parsed_rows = (
        export.records.orderBy("position").select("status", "age", "anxiety").collect()
    )
    assert parsed_rows == [("ok", 20.0, None), ("bad_number", None, None)]
