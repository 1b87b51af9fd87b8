"""Test the text formats and file-to-file jobs. Invalid lines are synthetic test data."""

from __future__ import annotations

import gzip
import json
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

import wedgework as ww
from tests.comparison import data_dir
from tests.conftest import create_isolated_session
from tests.samples import (
    HIGHEST,
    DISCONNECTED_ARCS,
    LOWEST,
    frame,
    make_dirty_arcs,
    rows,
)
from wedgework import cli
from wedgework.jobs import text_files
from wedgework.sources.edge_text import EDGE_FIELDS, classify_lines, parse_lines

LINE_CASES = {
    "1\t2": ("edge", 1, 2),
    " \f1  2 \v": ("edge", 1, 2),
    "+1 -02": ("edge", 1, -2),
    f"{LOWEST} {'0' * 40}{HIGHEST}": ("edge", LOWEST, HIGHEST),
    "10 7 " + "junk " * 5000: ("edge", 10, 7),
    **dict.fromkeys(
        [None, "", " \t", "7", "7 ", "#", "1,2", "1 2"], ("skipped", None, None)
    ),
    **dict.fromkeys(
        [
            "# nodes",
            "1.5 2",
            "1 2.0",
            "1 2e3",
            "1 2L",
            "+ 1",
            "--1 2",
            "1 ٢",
            "\x011 2",
            "1 2\x85",
        ],
        ("malformed", None, None),
    ),
    f"{HIGHEST + 1} x": ("malformed", None, None),
    f"{HIGHEST + 1} 1": ("overflow", None, None),
    f"1 {LOWEST - 1}": ("overflow", None, None),
}


def make_lines_df(spark, lines):
    return frame(spark, [(line,) for line in lines], "value string")


def read_output_lines(output_dir: Path) -> list[str]:
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


@pytest.fixture
def crawl(tmp_path) -> Path:
    """Write DISCONNECTED_ARCS, half as plain text with CRLF line endings and half gzipped."""
    lines = [f"{src} {dst}" for src, dst in DISCONNECTED_ARCS]
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    (crawl_dir / "a.txt").write_bytes(("\r\n".join(lines[:15]) + "\r\n\r\n").encode())
    (crawl_dir / "b.txt.gz").write_bytes(gzip.compress("\n".join(lines[15:]).encode()))
    return crawl_dir


@pytest.mark.parametrize("ansi", [True, False])
def test_lines_are_classified(spark, ansi):
    session = create_isolated_session(spark, {"spark.sql.ansi.enabled": ansi})
    classified = classify_lines(make_lines_df(session, LINE_CASES)).collect()
    assert {row.value: tuple(row)[1:] for row in classified} == LINE_CASES


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("line", ["# nodes", "1.5 2", f"1 {HIGHEST + 1}"])
def test_invalid_integer_raises_even_when_only_counting_rows(spark, ansi, line):
    session = create_isolated_session(spark, {"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="not a signed 64-bit integer"):
        parse_lines(make_lines_df(session, ["1 2", line]), EDGE_FIELDS).count()


def test_lines_with_extra_fields_are_skipped_only_in_exact_mode(spark):
    lines = ["1 2", "3 4 ", "5 6 x", "7", None]
    assert rows(parse_lines(make_lines_df(spark, lines), EDGE_FIELDS)) == [
        (1, 2),
        (3, 4),
        (5, 6),
    ]
    exact_df = parse_lines(
        make_lines_df(spark, [*lines, "# a b"]), EDGE_FIELDS, exact=True
    )
    assert rows(exact_df) == [(1, 2), (3, 4)]


def test_reads_files_directories_and_globs(spark, crawl):
    assert rows(ww.read_edges(spark, str(crawl))) == sorted(DISCONNECTED_ARCS)
    assert rows(ww.read_edges(spark, str(crawl / "a.txt"))) == sorted(
        DISCONNECTED_ARCS[:15]
    )
    assert rows(ww.read_edges(spark, str(crawl / "*.gz"))) == sorted(
        DISCONNECTED_ARCS[15:]
    )
    assert rows(ww.read_degree_edges(spark, str(crawl))) == []


def test_annotated_edges_round_trip(spark, tmp_path):
    annotated_df = ww.degree_edges(frame(spark, make_dirty_arcs()))
    ww.write_degree_edges(annotated_df, str(tmp_path / "out"))
    assert rows(ww.read_degree_edges(spark, str(tmp_path / "out"))) == rows(
        annotated_df
    )
    assert "9100\t9101 1 2" in read_output_lines(tmp_path / "out")


def test_cli_commands_produce_consistent_results(spark, crawl, tmp_path):
    def run_command(command, *dir_names):
        assert cli.main([command, *(str(tmp_path / name) for name in dir_names)]) == 0
        return read_output_lines(tmp_path / dir_names[-1])

    assert len(run_command("annotate", "crawl", "annotated")) == 38
    assert run_command("count-annotated", "annotated", "first") == ["Result\t7"]
    assert run_command("count-in-stages", "crawl", "handover", "second") == [
        "Result\t7"
    ]
    assert read_output_lines(tmp_path / "handover") == read_output_lines(
        tmp_path / "annotated"
    )
    assert run_command("count", "crawl", "third") == ["7"]


def test_empty_input_writes_zero_count(spark, tmp_path):
    (tmp_path / "blank.txt").write_text("\n")
    paths = (str(tmp_path / name) for name in ("blank.txt", "handover", "total"))
    text_files.count_in_two_stages(spark, *paths)
    assert read_output_lines(tmp_path / "total") == ["Result\t0"]


@pytest.mark.parametrize("command", ["annotate", "count-annotated", "count"])
def test_existing_output_is_rejected_and_not_overwritten(spark, crawl, command):
    original_files = sorted(crawl.iterdir())
    assert cli.main([command, str(crawl), str(crawl)]) == 1
    assert sorted(crawl.iterdir()) == original_files


@pytest.mark.parametrize("command", ["annotate", "count-annotated", "count"])
def test_failed_run_leaves_no_output_and_can_be_retried(
    spark, tmp_path, command, capsys
):
    source = tmp_path / "edges.txt"
    output = tmp_path / "out"
    source.write_text("1 2\n1 x\n1 2 3 x\n")
    assert cli.main([command, str(source), str(output)]) == 1
    assert "not a signed 64-bit integer" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == [source]
    source.write_text("1 2\n")
    assert cli.main([command, str(source), str(output)]) == 0


def test_second_stage_resumes_from_complete_intermediate_output(spark, crawl, tmp_path):
    intermediate_dir = str(tmp_path / "handover")
    output_dir = str(tmp_path / "total")
    text_files.annotate_degrees(spark, str(crawl), intermediate_dir)
    with pytest.raises(FileExistsError, match="was made from"):
        text_files.count_in_two_stages(
            spark, str(crawl / "a.txt"), intermediate_dir, output_dir
        )
    original_files = sorted(Path(intermediate_dir).iterdir())
    text_files.count_in_two_stages(spark, str(crawl), intermediate_dir, output_dir)
    assert sorted(Path(intermediate_dir).iterdir()) == original_files
    assert rows(ww.read_count(spark, output_dir)) == [(7, "Result\t7")]


def test_incomplete_intermediate_output_is_rejected(spark, crawl, tmp_path):
    (tmp_path / "handover").mkdir()
    (tmp_path / "handover" / "part-0").write_text("1\t2 2 2\n")
    paths = (str(tmp_path / name) for name in ("crawl", "handover", "total"))
    with pytest.raises(FileExistsError, match="not a finished"):
        text_files.count_in_two_stages(spark, *paths)


def test_intermediate_output_is_rejected_after_input_changes(spark, crawl, tmp_path):
    paths = [str(tmp_path / name) for name in ("crawl", "handover", "total")]
    text_files.annotate_degrees(spark, *paths[:2])
    (crawl / "more.txt").write_text("21 22\n22 23\n21 23\n")
    with pytest.raises(FileExistsError, match="was made from"):
        text_files.count_in_two_stages(spark, *paths)


def test_partially_committed_intermediate_output_is_recovered_before_counting(
    spark, crawl, tmp_path
):
    """Simulate a run killed during an object store's non-atomic rename of the staging directory."""
    intermediate_dir = tmp_path / "handover"
    output_dir = str(tmp_path / "total")
    text_files.annotate_degrees(spark, str(crawl), str(intermediate_dir))
    staging_dir = (
        tmp_path / json.loads((intermediate_dir / "_ORIGIN").read_text())["draft"]
    )
    staging_dir.mkdir()
    largest_part = max(
        intermediate_dir.glob("part-*"), key=lambda file: file.stat().st_size
    )
    largest_part.rename(staging_dir / largest_part.name)
    with pytest.raises(FileExistsError, match="not a finished"):
        text_files.count_in_two_stages(
            spark, str(crawl), str(intermediate_dir), output_dir
        )

    (intermediate_dir / "_SUCCESS").unlink()
    with pytest.raises(FileExistsError, match="not a finished"):
        text_files.count_annotated(spark, str(intermediate_dir), output_dir)
    text_files.count_in_two_stages(spark, str(crawl), str(intermediate_dir), output_dir)
    assert rows(ww.read_count(spark, output_dir)) == [(7, "Result\t7")]
    assert (intermediate_dir / "_SUCCESS").exists()


def test_query_runs_from_cli(spark, tmp_path):
    output_dir = str(tmp_path / "result")
    artifacts_dir = tmp_path / "kept"
    command = [
        "query",
        "dense_vertex_ids",
        data_dir("sf0.001"),
        output_dir,
        "--keep",
        str(artifacts_dir),
    ]
    assert cli.main(command) == 0
    mapping = dict(rows(spark.read.parquet(str(artifacts_dir / "mapping"))))
    assert sorted(mapping.values()) == list(range(len(mapping)))
    for src, dst, dense_src, dense_dst in rows(spark.read.parquet(output_dir)):
        assert (mapping[src], mapping[dst]) == (dense_src, dense_dst)


def test_malformed_number_causes_nonzero_exit_code(tmp_path):
    (tmp_path / "edges.txt").write_text("source target\n1 2\n")
    command = [
        sys.executable,
        "-m",
        "wedgework",
        "count",
        tmp_path / "edges.txt",
        tmp_path / "out",
    ]
    result = subprocess.run(
        command,
        cwd=Path(ww.__file__).parent.parent,
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "source target" in result.stderr
