"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The steps are ``tokenize_and_chunk``, ``pack_pieces`` and, to build the token
arrays that a trainer reads, ``assemble_sequences``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.tokenizing import ID_TYPE, encoder_for, broadcast_vocabulary
from wardlake.llm.workers import apply_text_udf, prepare_workers
from wardlake.session import store

PIECES_PER_SHARD = 100_000

# Larger text batches have a lower proportion of distinct words.
_TEXT_BYTES_PER_CALL = 1024 * 1024


class BestFitPacker:
    """Best-fit bin packer with a segment tree over the free space of its open bins.

    Leaf ``r`` holds ``r`` if some bin has exactly that much free space, and 0 otherwise. An inner
    node holds the maximum of its children. One descent finds the best fit in log(capacity) steps.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins_with: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin id and the item's offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must have 1 to {self.capacity} tokens, not {length}"
            )
        if self._tree[1] >= length:
            free_space = self._tightest(length)
            bin_id = self._bins_with[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, bin_id = self.capacity, self.opened
            self.opened += 1
        if free_space > length:
            self._bins_with.setdefault(free_space - length, []).append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        value = free_space if self._bins_with[free_space] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: str, capacity: int, eos_id: int, by_word: bool = False
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into chunks of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). A null or empty text yields only
    ``eos_id``. Every row is a document, even if its id is null or duplicated; other columns are
    ignored. If the vocabulary discards whitespace, set ``by_word`` for much faster tokenization.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)
    eos_bytes = eos_id.to_bytes(ID_TYPE.itemsize, "little")
    stride = capacity * ID_TYPE.itemsize

    def chunk_batch(texts: pa.Array) -> pa.Array:
        encoder = encoder_for(vocab_broadcast.value, by_word)
        encoded = [ids + eos_bytes for ids in encoder.encode(texts)]
        chunks = [
            [ids[i : i + stride] for i in range(0, len(ids), stride)] for ids in encoded
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    chunks = apply_text_udf(
        docs.sparkSession, chunk_batch, "array<binary>", _TEXT_BYTES_PER_CALL
    )
    return docs.select("doc_id", F.posexplode(chunks).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr(f"length(ids) div {ID_TYPE.itemsize}").alias("length"),
        "ids",
    )


def pack_pieces(
    chunks: DataFrame, capacity: int, shard_size: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``chunks`` must have ``doc_id``, ``piece`` and ``length``. Other columns are passed through,
    except that existing ``sequence_id`` and ``offset`` columns are replaced. Chunks are
    hash-partitioned into shards of about ``shard_size`` rows. Each shard therefore has the corpus's
    length distribution, regardless of duplicates or sources, and packs nearly as tightly as the
    full corpus would. Spark sorts each shard by descending length, breaking ties by id, and streams
    it through a ``BestFitPacker``. Empty input returns no rows.
    """
    spark = chunks.sparkSession
    prepare_workers(spark)
    chunks = store(chunks.drop("sequence_id", "offset"))
    num_shards = max(1, math.ceil(chunks.count() / shard_size))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = packer = None
        for batch in batches:
            rows, sequence_ids, offsets = batch["row"], [], []
            for shard, length in zip(
                batch["shard"].to_pylist(), rows.field("length").to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity)
                bin_id, offset = packer.place(length)
                sequence_ids.append(bin_id * num_shards + shard)
                offsets.append(offset)
            yield pa.record_batch(
                {"row": rows, "sequence_id": sequence_ids, "offset": offsets}
            )

    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_shards)).alias("shard")
    sharded = chunks.select(shard, F.struct("*").alias("row"))
    output_schema = sharded.selectExpr(
        "row", "shard AS sequence_id", "shard AS offset"
    ).schema
    return (
        sharded.repartition(num_shards, "shard")
        .sortWithinPartitions("shard", F.desc("row.length"), "row.doc_id", "row.piece")
        .mapInArrow(pack_partition, output_schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, ``doc_ids`` and ``offsets``.

    A trainer builds the attention mask from the per-chunk ``doc_ids`` and ``offsets``. Each
    aggregation group holds only one sequence's tokens.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    grouped = packed.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("length")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
