from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from wedgework.sources.scratch import save, scratch_scope


def test_scratch_table_detects_corruption_without_sidecar_files(spark):
    saved = save(spark.range(0, 10_000, 1, 1).selectExpr("xxhash64(id) AS value"))
    (data_file,) = Path(urlparse(str(saved.folder)).path).iterdir()
    assert len(saved.frame.collect()) == saved.rows == 10_000

    # Flip one bit to simulate data corruption.
    content = bytearray(data_file.read_bytes())
    content[len(content) // 2] ^= 1
    data_file.write_bytes(content)
    with pytest.raises(Py4JJavaError, match="checksum"):
        saved.frame.collect()


def test_scratch_scope_deletes_tables_unless_retained(spark):
    with scratch_scope(spark) as retain:
        temp_table = save(spark.range(5))
        retained_table = retain(temp_table.frame.filter("id > 2"))
    assert not temp_table.folder.exists()
    assert (
        sorted(row.id for row in retained_table.frame.collect()) == [3, 4]
        and retained_table.rows == 2
    )
