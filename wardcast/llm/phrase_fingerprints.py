"""Text fingerprints for estimating compression-based similarity.

Implements the Lempel-Ziv Jaccard similarity of Raff and Nicholas (2017). Each text is parsed into
its LZ78 dictionary, in which each phrase is the shortest one not yet seen. The smallest phrase
hashes form a bottom-k sketch, and comparing two sketches estimates the Jaccard similarity of the
dictionaries. No word tokenization is needed, so it also suits code, logs and unspaced scripts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.arrays import (
    get_bytes_and_offsets,
    hash_ranges,
    to_list_array,
    is_run_start,
)
from wardcast.llm.workers import (
    apply_text_kernel,
    ship_package,
    slice_by_size,
    whole_text,
)

# The standard error of the similarity estimate is at most 0.5 / sqrt(hashes).
NUM_HASHES = 256
_HASH_DTYPE = np.dtype("<u4")


def fingerprint(text: Column | str, hashes: int = NUM_HASHES) -> Column:
    """Return the full text's smallest 32-bit phrase hashes, sorted ascending, as one binary value.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint.
    """
    return apply_text_kernel(text, partial(_fingerprint_batch, hashes=hashes), "binary")


def fingerprint_columns(*texts: Column | str, hashes: int = NUM_HASHES) -> Column:
    """Return an array containing the :func:`fingerprint` of each column.

    Duplicate texts in nearby rows, common in tables of pairs or revisions, are parsed only once.
    """
    ship_package(SparkSession.active())
    n_columns = len(texts)

    @F.arrow_udf("array<binary>")
    def fingerprint_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = (
                pc.binary_length(batch.flatten())
                .to_numpy()
                .reshape(-1, n_columns)
                .sum(axis=1)
            )
            for row_slice in slice_by_size(sizes):
                encoded = batch[row_slice].flatten().dictionary_encode()
                fingerprints = _fingerprint_batch(encoded.dictionary, hashes).take(
                    encoded.indices
                )
                yield to_list_array(
                    fingerprints, np.arange(0, len(fingerprints) + 1, n_columns)
                )

    return fingerprint_all(F.array(*map(whole_text, texts)))


def estimate_jaccard(
    left: Column | str, right: Column | str, hashes: int = NUM_HASHES
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    The result is exact if the union has at most ``hashes`` phrases. Two empty fingerprints have
    similarity 1, and null is treated as empty.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("double")
    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(
            left_batch.fill_null(b"").tolist(), right_batch.fill_null(b"").tolist()
        )
        return pa.array(
            [_sketch_jaccard(a + b, hashes) for a, b in pairs], pa.float64()
        )

    return compare(left, right)


def extract_phrases(text: str) -> set[str]:
    seen, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    return seen


def _fingerprint_batch(texts: pa.Array, hashes: int) -> pa.Array:
    return pa.array(
        [_bottom_k_sketch(text.as_py(), hashes) for text in texts], pa.binary()
    )


def _bottom_k_sketch(text: str, hashes: int) -> bytes:
    data, offsets = get_bytes_and_offsets(
        pa.array(list(extract_phrases(text)), pa.large_binary())
    )
    sorted_hashes = np.sort(
        (hash_ranges(data, offsets[:-1], offsets[1:]) >> 32).astype(_HASH_DTYPE)
    )
    return sorted_hashes[is_run_start(sorted_hashes)][:hashes].tobytes()


def _sketch_jaccard(sketches: bytes, hashes: int) -> float:
    """Given two concatenated sketches, return the fraction of bottom-k distinct hashes in both."""
    _, counts = np.unique(np.frombuffer(sketches, _HASH_DTYPE), return_counts=True)
    return float(np.mean(counts[:hashes] > 1)) if len(counts) else 1.0
