"""Write and read a corpus as a single stream of token ids in compressed plane files."""

from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from wardcast.llm.plane_files import BitPlaneLayout, BitPlaneReader, BitPlaneWriter
from wardcast.llm.token_ids import ID_TYPE, TextEncoder
from wardcast.llm.workers import (
    new_file,
    open_file,
    ship_package,
    slice_by_size,
    iter_text_slices,
    whole_text,
)
from wardcast.session import create_small_dataframe
from wardcast.sources.folders import Location

MANIFEST = "manifest.json"
_IDS_PER_BATCH = 1 << 21


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: Path | str,
    end_id: int,
    plane_bits: int = 8,
    ids_per_block: int = 1 << 17,
) -> None:
    """Write the token ids of each ``text``, followed by ``end_id``, in ``doc_id`` order.

    Documents are range-partitioned and sorted, and each task streams its partition to one file of
    bit planes or byte planes. The manifest is written last and lists the files in order with their
    start offsets in the stream. Raises ``FileExistsError`` if ``folder`` already has a manifest.

    Null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort first. Documents
    that share a ``doc_id`` are all kept, ordered by text hash. Empty input writes no data files.
    """
    spark = docs_df.sparkSession
    store_dir = Location(spark, folder)
    if (store_dir / MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds a token store")
    ship_package(spark)
    uri = store_dir.uri()
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_file, end_id))
    layout = BitPlaneLayout(
        encoder.value.largest_id.bit_length(), plane_bits, ids_per_block
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"tokens-{TaskContext.get().partitionId():08d}.planes"
        doc_ids = []
        lengths = []
        with new_file(f"{uri}/{file_name}") as stream:
            writer = BitPlaneWriter(stream, layout)
            for batch in chain([first_batch], batches):
                # Copy the column, since it shares a buffer with all the texts in the batch.
                doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
                for texts in iter_text_slices(batch["text"]):
                    packed_ids, byte_offsets = get_bytes_and_offsets(
                        encoder.value.encode(texts)
                    )
                    writer.add(packed_ids.view(ID_TYPE))
                    lengths.append(np.diff(byte_offsets) // ID_TYPE.itemsize)
            doc_index = {
                "doc_id": pa.concat_arrays(doc_ids),
                "n_tokens": np.concatenate(lengths),
            }
            writer.finish(pa.table(doc_index))
        yield pa.record_batch({"file": [file_name], "n_tokens": [writer.n_tokens]})

    sorted_df = docs_df.select(
        F.col("doc_id").cast("long"), whole_text("text").alias("text")
    ).orderBy("doc_id", F.xxhash64("text"))
    written_files = sorted(
        sorted_df.mapInArrow(write_partition, "file string, n_tokens long").collect()
    )
    start_offsets = accumulate((row.n_tokens for row in written_files), initial=0)
    files = [
        row.asDict() | {"start": start}
        for row, start in zip(written_files, start_offsets)
    ]
    (store_dir / MANIFEST).create_json({"end_id": end_id, "files": files})


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and packed ``ids``."""
    ship_package(spark)
    store_dir = Location(spark, folder)
    uri = store_dir.uri()
    manifest = (store_dir / MANIFEST).read_json()
    files = [(f"{uri}/{entry['file']}", entry["start"]) for entry in manifest["files"]]
    return (
        create_small_dataframe(spark, files, "uri string, start long")
        .repartition(max(len(files), 1))
        .mapInArrow(_read_files, "doc_id long, start long, n_tokens long, ids binary")
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(entry["uri"]) as file:
            reader = BitPlaneReader(file)
            doc_ids, lengths = (
                column.combine_chunks() for column in reader.documents().columns
            )
            doc_offsets = lengths_to_offsets(lengths.to_numpy())
            for doc_slice in slice_by_size(lengths.to_numpy(), _IDS_PER_BATCH):
                offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
                ids = to_binary_array(
                    reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                ).cast(pa.binary())
                yield pa.record_batch(
                    [
                        doc_ids[doc_slice],
                        entry["start"] + offsets[:-1],
                        lengths[doc_slice],
                        ids,
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )
