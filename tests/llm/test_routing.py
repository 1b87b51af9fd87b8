from __future__ import annotations

import numpy as np
import pyarrow as pa

from tests.comparison import collect_plan_metrics
from wedgework.llm.routing import BLOCKS, Router, unpack

NUM_ENTRIES = 2000


def count_blocks_per_hop(spark, num_targets: int) -> list[int]:
    """Run an N-by-N all-to-all exchange, verify delivery and return the blocks shuffled per hop."""
    router = Router(num_targets, columns=1, entries_at_once=2 * NUM_ENTRIES)
    values = np.arange(num_targets * NUM_ENTRIES).reshape(num_targets, NUM_ENTRIES)
    batches = (
        router.send(sender, entries % num_targets, [entries])
        for sender, entries in enumerate(values)
    )
    routed_df = router.dealt(
        router.relayed(spark.createDataFrame(pa.Table.from_batches(batches), BLOCKS))
    )
    blocks_per_hop = collect_plan_metrics(routed_df, "shuffleRecordsWritten")
    received = [
        (target, unpack(bytes(block), 1)[0]) for target, block in routed_df.collect()
    ]
    assert all((entries % num_targets == target).all() for target, entries in received)
    assert sorted(np.concatenate([entries for _, entries in received])) == list(
        values.ravel()
    )
    return blocks_per_hop


def test_blocks_per_hop_scale_linearly_with_senders_and_targets(spark):
    for num_targets, expected_hops in [(1, 1), (4, 1), (13, 2), (16, 2), (64, 3)]:
        blocks_per_hop = count_blocks_per_hop(spark, num_targets)
        assert (
            len(blocks_per_hop) == expected_hops
            and max(blocks_per_hop) <= 4 * num_targets
        )
