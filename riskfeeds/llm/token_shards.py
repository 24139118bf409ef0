"""Write a corpus as binary token shards, pre-shuffled into training order.

Each document's token ids, followed by an end-of-document token, are concatenated in ``doc_id`` order and split
into fixed-length sequences. A keyed permutation assigns each sequence a global *slot*, its index in training order.
Each shard stores a range of slots at a fixed stride with no header, so a trainer can read sequentially and resume at
any step with one seek. The bytes depend only on the documents and the key, not on the cluster or the partitioning.

The output folder contains ``shard-<n>.bin``, the Parquet table ``documents`` (``doc_id``, ``start``, ``n_tokens``:
each document's span in the token stream) and ``manifest.json``, which is written last as the completion marker.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskfeeds.llm import arrays, files
from riskfeeds.llm.permutation import Permutation
from riskfeeds.llm.tables import (
    Batches,
    map_batches,
    materialize_to_parquet,
    select_texts,
)
from riskfeeds.llm.tokens import encoder_for, broadcast_tokenizer
from riskfeeds.sources import filesystem

_MANIFEST = "manifest.json"
_SEQUENCES_PER_BATCH = 1024


@dataclass(frozen=True)
class Manifest:
    """Shard layout metadata for locating a slot's tokens. The last sequence is padded with ``end_id``."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @classmethod
    def read(cls, folder: str) -> "Manifest":
        """Load the manifest from a completed output folder."""
        with files.open_seekable(f"{folder}/{_MANIFEST}") as stream:
            return cls(**json.load(stream))

    @property
    def n_sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files; only the last may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> Permutation:
        """The invertible permutation that maps sequence ids to slots."""
        return Permutation(self.n_sequences, self.key)


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    waves: int = 4,
) -> Manifest:
    """Tokenize the documents and write the shards to a new or empty folder.

    An empty text is encoded as just ``end_id``, and an empty input produces no shards. Token ids are stored as
    uint16 if the vocabulary fits, otherwise as uint32. Texts are tokenized once, then the shards are written in
    ``waves`` passes, so only one pass's share of the tokens occupies shuffle storage at a time.
    """
    spark = docs.sparkSession
    folder = files.create_output_folder(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer.value).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    tokens, n_tokens = _tokenize_with_offsets(
        select_texts(docs),
        partial(_encode, tokenizer=tokenizer, end_id=end_id, dtype=dtype),
    )
    manifest = Manifest(
        n_tokens, sequence_length, sequences_per_shard, dtype, end_id, key
    )

    shards_per_wave = max(-(-manifest.n_shards // waves), 1)
    for first_shard in range(0, manifest.n_shards, shards_per_wave):
        shards = range(
            first_shard, min(first_shard + shards_per_wave, manifest.n_shards)
        )
        split_documents = partial(
            _split_into_fragments, shards=shards, manifest=manifest
        )
        fragments = map_batches(
            tokens.select("start", "ids"),
            split_documents,
            "shard long, position long, ids binary",
        )
        partitioned = fragments.repartitionById(
            len(shards), (F.col("shard") - first_shard).cast("int")
        )
        materialize_to_parquet(
            map_batches(
                partitioned.sortWithinPartitions("position"),
                partial(_write_shard_files, folder=folder),
                "shard long",
            )
        )
    tokens.select("doc_id", "start", "n_tokens").write.parquet(f"{folder}/documents")
    filesystem.write_text(spark, f"{folder}/{_MANIFEST}", json.dumps(asdict(manifest)))
    return manifest


def read_sequences(
    folder: str, first_slot: int = 0, end_slot: int | None = None
) -> Iterator[np.ndarray]:
    """Yield 2D batches of training sequences in slot order, starting at ``first_slot``. Needs no Spark session."""
    manifest = Manifest.read(folder)
    slot = first_slot
    end = (
        manifest.n_sequences
        if end_slot is None
        else min(end_slot, manifest.n_sequences)
    )
    while slot < end:
        shard, slot_in_shard = divmod(slot, manifest.sequences_per_shard)
        shard_end = min(end, (shard + 1) * manifest.sequences_per_shard)
        with files.open_seekable(_shard_path(folder, shard)) as stream:
            stream.seek(slot_in_shard * manifest.stride)
            while batch_size := min(shard_end - slot, _SEQUENCES_PER_BATCH):
                content = stream.read(batch_size * manifest.stride)
                yield np.frombuffer(content, manifest.dtype).reshape(
                    batch_size, manifest.sequence_length
                )
                slot += batch_size


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(slot, sequence_id, shard, byte_offset, n_tokens, ids)`` per slot. ``n_tokens`` excludes padding."""
    folder = filesystem.qualify_path(spark, folder)
    manifest = Manifest.read(folder)
    shards = spark.range(0, manifest.n_shards, numPartitions=max(manifest.n_shards, 1))
    schema = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, ids binary"
    return map_batches(shards, partial(_read, folder=folder, manifest=manifest), schema)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def _tokenize_with_offsets(texts: DataFrame, encode) -> tuple[DataFrame, int]:
    """Return each document's token ids with their global ``start`` offset, and the total token count."""
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = map_batches(
        sorted_texts, encode, "doc_id long, start long, n_tokens long, ids binary"
    )
    tokens = materialize_to_parquet(encoded.withColumn("range", F.spark_partition_id()))
    partition_totals = (
        tokens.groupBy("range")
        .agg(F.sum("n_tokens").alias("total"))
        .toArrow()
        .sort_by("range")
    )
    offsets = arrays.lengths_to_offsets(partition_totals["total"].to_numpy())
    partition_offsets = texts.sparkSession.createDataFrame(
        pa.table({"range": partition_totals["range"], "origin": offsets[:-1]})
    )
    return tokens.join(F.broadcast(partition_offsets), "range").withColumn(
        "start", F.expr("origin + start")
    ), int(offsets[-1])


def _encode(batches: Batches, tokenizer: Broadcast, end_id: int, dtype: str) -> Batches:
    batch_offset = 0
    for batch in arrays.slice_batches(batches):
        ids, offsets = encoder_for(tokenizer.value).encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": batch_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_binary_array(ids.astype(dtype), offsets),
            }
        )
        batch_offset += len(ids)


def _split_into_fragments(
    batches: Batches, shards: range, manifest: Manifest
) -> Batches:
    """Split documents at sequence boundaries and yield the fragments in ``shards`` with their training positions."""
    seq_len = manifest.sequence_length
    itemsize = np.dtype(manifest.dtype).itemsize
    padding = np.full(
        -manifest.n_tokens % seq_len, manifest.end_id, manifest.dtype
    ).tobytes()
    for batch in arrays.slice_batches(batches, 4 << 20, "ids"):
        data, offsets = arrays.get_byte_buffers(batch["ids"])
        doc_starts = batch["start"].to_numpy()
        doc_ends = doc_starts + np.diff(offsets) // itemsize
        fragment_counts = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
        row_idx = np.repeat(np.arange(len(fragment_counts)), fragment_counts)
        sequence_id = arrays.concat_ranges(doc_starts // seq_len, fragment_counts)
        slot = manifest.order.slots(sequence_id)
        shard = slot // manifest.sequences_per_shard
        in_shard_range = (shards.start <= shard) & (shard < shards.stop)
        row_idx = row_idx[in_shard_range]
        sequence_id = sequence_id[in_shard_range]
        slot = slot[in_shard_range]
        start = np.maximum(doc_starts[row_idx], sequence_id * seq_len)
        end = np.minimum(doc_ends[row_idx], (sequence_id + 1) * seq_len)
        base_offset = offsets[row_idx] - doc_starts[row_idx] * itemsize
        byte_ranges = zip(
            base_offset + start * itemsize,
            base_offset + end * itemsize,
            end == manifest.n_tokens,
        )
        ids = [
            data[low:high].tobytes() + (padding if is_last else b"")
            for low, high, is_last in byte_ranges
        ]
        position = slot * seq_len + start % seq_len
        yield pa.record_batch(
            {
                "shard": shard[in_shard_range],
                "position": position,
                "ids": pa.array(ids, pa.binary()),
            }
        )


def _write_shard_files(batches: Batches, folder: str) -> Batches:
    fragments = (
        pair
        for batch in batches
        for pair in zip(batch["shard"].to_pylist(), batch["ids"].to_pylist())
    )
    for shard, shard_fragments in groupby(fragments, itemgetter(0)):
        with files.published(_shard_path(folder, shard)) as stream:
            stream.writelines(ids for _, ids in shard_fragments)
        yield pa.record_batch({"shard": [shard]})


def _read(batches: Batches, folder: str, manifest: Manifest) -> Batches:
    for shard in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        first_slot = next_slot = shard * manifest.sequences_per_shard
        for sequences in read_sequences(
            folder, first_slot, first_slot + manifest.sequences_per_shard
        ):
            slots = next_slot + np.arange(len(sequences))
            sequence_ids = manifest.order.items(slots)
            remaining_tokens = (
                manifest.n_tokens - sequence_ids * manifest.sequence_length
            )
            yield pa.record_batch(
                {
                    "slot": slots,
                    "sequence_id": sequence_ids,
                    "shard": np.full(len(slots), shard),
                    "byte_offset": (slots - first_slot) * manifest.stride,
                    "n_tokens": np.minimum(remaining_tokens, manifest.sequence_length),
                    "ids": arrays.matrix_to_binary(sequences),
                }
            )
            next_slot += len(sequences)
