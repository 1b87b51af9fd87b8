from __future__ import annotations

import pytest

from wedgework.llm import task_files


def test_failed_and_retried_attempts_leave_one_complete_file(tmp_path):
    output_dir = f"file:{tmp_path}"
    with pytest.raises(RuntimeError), task_files.created(output_dir, "shard") as stream:
        stream.write(b"wh")
        raise RuntimeError("executor lost")
    assert list(tmp_path.glob("[!_]*")) == []

    for _ in range(2):
        with task_files.created(output_dir, "shard") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!_]*")] == [b"whole"]
