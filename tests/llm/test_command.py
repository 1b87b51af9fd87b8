from __future__ import annotations

from tests.llm.corpora import collect_sorted, documents
from wedgework.llm.__main__ import main


def test_report_requires_input_tables_and_is_not_overwritten(spark, tmp_path, capsys):
    output = tmp_path / "report"
    argv = ["decontamination", str(tmp_path), str(output)]
    documents(spark, ["a leaked item", "clean"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert main(argv) == 1
    assert "benchmark.parquet" in capsys.readouterr().err and not output.exists()

    benchmark = spark.createDataFrame([(7, "Leaked item")], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [main(argv), main(argv)] == [0, 1]
    assert (output / "_SUCCESS").exists()
    assert [
        row["n_hit"] for row in collect_sorted(spark.read.parquet(str(output)))
    ] == [2, 0]
