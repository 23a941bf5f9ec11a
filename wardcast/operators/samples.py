"""LRU cache of sampled skew statistics, shared by all plans that read the same table."""

import threading
from collections import OrderedDict
from collections.abc import Callable, Hashable
from typing import Any, TypeVar

from pyspark.sql import DataFrame

Finding = TypeVar("Finding")

_MAX_CACHE_ENTRIES = 64

_sample_cache: OrderedDict[Hashable, Any] = OrderedDict()
_lock = threading.Lock()


def get_cached_sample_result(
    df: DataFrame, params: Hashable, sample_fn: Callable[[], Finding]
) -> Finding:
    """Return the result of ``sample_fn``, cached by query plan, estimated size and ``params``.

    The cache key does not detect every data change, so use this only for statistics that cannot
    affect query results.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    cache_key = (
        df.sparkSession.sparkContext.applicationId,
        df.semanticHash(),
        str(size_bytes),
        params,
    )
    with _lock:
        if cache_key in _sample_cache:
            _sample_cache.move_to_end(cache_key)
            return _sample_cache[cache_key]
    result = sample_fn()
    with _lock:
        _sample_cache[cache_key] = result
        if len(_sample_cache) > _MAX_CACHE_ENTRIES:
            _sample_cache.popitem(last=False)
    return result
