from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cataloom.llm import packed


# The last case is roughly the number of n-grams in 100 TB of text.
@pytest.mark.parametrize(
    ("n_keys", "n_hops"), [(0, 1), (10**10, 1), (10**11, 2), (5 * 10**13, 2)]
)
def test_shuffle_plan_bounds_rows_partitions_and_stages(spark, n_keys, n_hops):
    hops = packed.plan_shuffle_hops(spark, n_keys)
    assert (
        len(hops) == n_hops
        and hops[0].n_ranges <= packed.FAN_OUT
        and hops[-1].n_lanes == 1
    )
    for hop in hops:
        assert (
            n_keys / packed.KEYS_PER_PARTITION <= hop.n_ranges * hop.n_lanes < 1 << 31
        )
        assert hop.n_tasks < 2 * packed.FAN_OUT and hop.n_tasks % hop.n_lanes == 0


def test_hops_balance_partitions_and_final_hop_colocates_equal_keys():
    rng = np.random.default_rng(0)
    shared_keys = np.array([0, 1 << 63, (1 << 64) - 1], np.uint64)
    partition_keys = {
        sender: np.r_[shared_keys, rng.integers(1 << 64, size=900, dtype=np.uint64)]
        for sender in range(27)
    }
    input_keys = np.sort(np.concatenate(list(partition_keys.values())))
    for hop in (
        packed.ShuffleHop(3, 9, 27),
        packed.ShuffleHop(9, 3, 27),
        packed.ShuffleHop(27, 1, 27),
    ):
        shuffled_rows = defaultdict(list)
        for sender, keys in partition_keys.items():
            rows = packed.to_rows(
                np.sort(keys), np.zeros_like(keys), hop, sender
            ).to_pylist()
            assert len(rows) == 3
            for row in rows:
                shuffled_rows[row["partition"]].append(row)
        partition_keys = {
            partition: packed.from_rows(pa.Table.from_pylist(rows))[0]
            for partition, rows in shuffled_rows.items()
        }
        assert all(
            750 < len(partition_keys[partition]) < 1050 for partition in range(27)
        )
    assert np.array_equal(
        np.concatenate([np.sort(partition_keys[partition]) for partition in range(27)]),
        input_keys,
    )
    assert sum(len(np.unique(keys)) for keys in partition_keys.values()) == len(
        np.unique(input_keys)
    )


def test_shuffle_plan_rejects_fan_out_of_one(spark):
    with pytest.raises(ValueError, match="fan_out"):
        packed.plan_shuffle_hops(spark, 10, fan_out=1)
