import os
import resource

import numpy as np
import pytest

from wardcast.llm.arrays import mix64
from wardcast.llm.hash_arrays import ShardedHashTable, MappedHashTable


@pytest.fixture
def few_open_files():
    limits = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(
        resource.RLIMIT_NOFILE, (len(os.listdir("/dev/fd")) + 32, limits[1])
    )
    yield
    resource.setrlimit(resource.RLIMIT_NOFILE, limits)


def test_shard_count_can_exceed_open_file_limit(tmp_path, few_open_files):
    table = ShardedHashTable(tmp_path.as_uri(), shard_bits=7, columns=1)
    keys = np.sort(mix64(np.arange(5_000)))
    values = np.arange(1, 5_001)
    for shard in range(1 << table.shard_bits):
        in_shard = table.shard_of(keys) == shard
        table.write_shard(
            shard, keys[in_shard], np.arange(in_shard.sum()), [values[in_shard]]
        )

    mapped = MappedHashTable(table)
    assert np.array_equal(mapped.find(keys)[0], values)
    assert not mapped.find(mix64(np.arange(5_000, 6_000)))[0].any()
