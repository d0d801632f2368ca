"""Store token ids in raw binary shards, with constant-time lookup by document id.

    manifest.json   token dtype and ordered lists of shard and index files; written last
    ids/*.ids       raw little-endian token ids, concatenated in ascending doc_id order
    index/*.mph     minimal perfect hash pilots, followed by one record per slot
    contents/       Parquet table of each document's extent and whether it is indexed

Each task attempt writes to a unique file name, and only files listed in the manifest are committed.
Failed or retried tasks therefore cannot corrupt the store, and no rename is needed.
"""

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, struct, xxhash64

from shoptrail.llm.arrays import (
    sizes_to_offsets,
    find_run_boundaries,
    slice_text_batches,
)
from shoptrail.llm.documents import DOC_KEY, select_keyed_texts
from shoptrail.llm.encoding import Encoder, load_tokenizer_state
from shoptrail.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    assign_buckets,
    find_pilots,
    compute_fingerprints,
    assign_slots,
)
from shoptrail.operators.skew import task_count
from shoptrail.sources.locations import Location
from shoptrail.sources.scratch import scratch_scope, scratch_table

INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
EXTENT_COLUMNS = ("shard", "offset", "n_tokens")
EXTENT_FIELDS = "doc_id long, shard long, offset long, n_tokens long"
MANIFEST_FILE = "manifest.json"

KEYS_PER_INDEX = 1_000_000
ENCODE_BYTES = 4 << 20
READ_TOKENS = 1 << 20
SPARK_HASH_SEED = 42


def write_token_store(
    docs: DataFrame, output_dir: str, tokenizer_path: str, eos_token_id: int
) -> "TokenStore":
    """Tokenize each text, append `eos_token_id`, and write to a new `output_dir` in doc_id order.

    A null or empty text is stored as just the EOS token. Every row is written: rows sharing a
    doc_id are adjacent and ordered by text hash, and null ids sort last. The index points to the
    first row for each doc_id. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    location = Location(spark, output_dir)
    if location.entry_count():
        raise FileExistsError(output_dir)
    for subdir in ("ids", "index"):
        (location / subdir).make_folder()
    state = load_tokenizer_state(tokenizer_path)
    id_type = (
        "<u2" if max(len(state["token_bytes"]) - 1, eos_token_id) < 1 << 16 else "<u4"
    )
    with scratch_scope():
        extents = scratch_table(
            _write_shards(docs, location.uri, state, id_type, eos_token_id)
        )
        shards = extents.groupBy("shard", "file").agg(F.sum("n_tokens")).collect()
        contents = _write_extents(extents.drop("file"), f"{location}/contents")
    indexed = contents.filter("indexed")
    num_partitions = max(
        math.ceil(indexed.count() / KEYS_PER_INDEX),
        spark.sparkContext.defaultParallelism,
    )
    indexes = _write_indexes(indexed, location.uri, num_partitions).collect()
    shard_count = max((shard + 1 for shard, _, _ in shards), default=0)
    store = TokenStore(
        location.uri,
        id_type,
        _build_file_list(shards, shard_count),
        _build_file_list(indexes, num_partitions),
    )
    manifest = {name: value for name, value in asdict(store).items() if name != "uri"}
    location.add_file(MANIFEST_FILE, json.dumps(manifest))
    return store


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store.

    `shards` lists (file, token count) and `indexes` lists (file, key count), in partition order.
    """

    uri: str
    id_type: str
    shards: list[list]
    indexes: list[list]

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open a store by absolute path or URI. Neither this nor `get` needs a Spark session."""
        with _open_reader(uri, MANIFEST_FILE) as file:
            return cls(uri, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None, using three reads: pilot, record and payload."""
        digest = xxhash.xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), SPARK_HASH_SEED
        )
        file_name, num_slots = self.indexes[
            int.from_bytes(digest, signed=True) % len(self.indexes)
        ]
        if not num_slots:
            return None
        fingerprint = compute_fingerprints([doc_id])
        with _open_reader(self.uri, file_name) as file:
            pilot = _read_array(
                file, PILOT_DTYPE, assign_buckets(fingerprint, num_slots)[0], 1
            )
            slot = assign_slots(fingerprint, pilot, num_slots)[0]
            record = _read_array(
                file,
                INDEX_RECORD_DTYPE,
                slot,
                1,
                skip=bucket_count(num_slots) * PILOT_DTYPE.itemsize,
            )[0]
        if record["fingerprint"] != fingerprint[0]:
            return None
        with _open_reader(self.uri, self.shards[record["shard"]][0]) as file:
            return _read_array(
                file, np.dtype(self.id_type), record["offset"], record["n_tokens"]
            )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return one row for each distinct `doc_id` in `keys` that exists in the store.

        Columns are doc_id, start (global token offset), n_tokens and ids. Token ids are packed as
        little-endian 32-bit integers regardless of their stored width.
        """
        return self._payloads(
            self._locate(keys.select(col("doc_id").cast("long")).distinct())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, with the same schema as `lookup`.

        Indexed rows are resolved through the index; the rest use their extents in `contents`.
        """
        contents = spark.read.parquet(f"{unquote(self.uri)}/contents")
        unindexed = contents.filter(~col("indexed")).select("doc_id", *EXTENT_COLUMNS)
        return self._payloads(self._locate(contents.filter("indexed")).union(unindexed))

    def _locate(self, keys: DataFrame) -> DataFrame:
        def lookup_extents(partition_keys: pa.Table) -> pa.Table:
            file_name, num_slots = self.indexes[partition_keys["part"][0].as_py()]
            doc_ids = partition_keys["doc_id"].to_numpy()[: None if num_slots else 0]
            fingerprints, records = compute_fingerprints(doc_ids), np.empty(
                0, INDEX_RECORD_DTYPE
            )
            if num_slots:
                with _open_reader(self.uri, file_name) as file:
                    pilots = _read_array(file, PILOT_DTYPE, 0, bucket_count(num_slots))
                    records = _read_array(
                        file, INDEX_RECORD_DTYPE, 0, num_slots, skip=pilots.nbytes
                    )
                key_pilots = pilots[assign_buckets(fingerprints, num_slots)]
                records = records[assign_slots(fingerprints, key_pilots, num_slots)]
            found = records["fingerprint"] == fingerprints
            extents = {
                field: records[field][found].astype(np.int64)
                for field in EXTENT_COLUMNS
            }
            return pa.table({"doc_id": doc_ids[found], **extents})

        lookup_keys = keys.select(
            "doc_id", _index_partition(len(self.indexes))
        ).dropna()
        return lookup_keys.groupBy("part").applyInArrow(lookup_extents, EXTENT_FIELDS)

    def _payloads(self, extents: DataFrame) -> DataFrame:
        def read_payloads(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            id_type = np.dtype(self.id_type)
            shard_starts = sizes_to_offsets([n for _, n in self.shards])
            for batch in batches:
                shards, offsets, sizes = (
                    batch[field].to_numpy() for field in EXTENT_COLUMNS
                )
                for start, end in pairwise(
                    find_run_boundaries(
                        shards, sizes_to_offsets(sizes)[:-1] // READ_TOKENS
                    )
                ):
                    with _open_reader(self.uri, self.shards[shards[start]][0]) as file:
                        token_ids = [
                            _read_array(file, id_type, *extent)
                            for extent in zip(offsets[start:end], sizes[start:end])
                        ]
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][start:end],
                            "start": shard_starts[shards[start]] + offsets[start:end],
                            "n_tokens": sizes[start:end],
                            "ids": [
                                doc_tokens.astype("<u4").tobytes()
                                for doc_tokens in token_ids
                            ],
                        }
                    )

        # Extent rows are small but their payloads are large, so don't coalesce partitions by size.
        by_shard = extents.repartitionById(
            max(len(self.shards), 1), col("shard").cast("int")
        )
        return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
            read_payloads, "doc_id long, start long, n_tokens long, ids binary"
        )


def _write_shards(
    docs: DataFrame, uri: str, state: dict, id_type: str, eos_token_id: int
) -> DataFrame:
    """Stream each range partition to one shard file and return each document's extent."""
    broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
    eos_bytes = np.array(eos_token_id, id_type).tobytes()

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches, ENCODE_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        encoder = Encoder(id_type, **broadcast_state.value)
        shard = TaskContext.get().partitionId()
        file_name = f"ids/{shard:06}-{uuid.uuid4().hex}.ids"
        tokens_written = 0
        with _open_writer(uri, file_name) as file:
            for batch in chain([first_batch], slices):
                payloads = [ids + eos_bytes for ids in encoder.encode(batch["text"])]
                file.write(b"".join(payloads))
                offsets = tokens_written + sizes_to_offsets(
                    list(map(len, payloads))
                ) // len(eos_bytes)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "file": pa.repeat(file_name, len(batch)),
                    }
                )

    # Break ties by input partition id so that long runs of duplicate rows are also split.
    texts = select_keyed_texts(docs).withColumn("origin", spark_partition_id())
    return (
        texts.repartitionByRange(task_count(docs.sparkSession), *DOC_KEY, "origin")
        .sortWithinPartitions(*DOC_KEY)
        .select("doc_id", "text")
        .mapInArrow(write_shard, f"{EXTENT_FIELDS}, file string")
    )


def _write_extents(extents: DataFrame, path: str) -> DataFrame:
    first_extents = (
        extents.dropna()
        .groupBy("doc_id")
        .agg(F.min(struct("shard", "offset")).alias("at"))
    )
    indexed_flags = first_extents.select("at.*", lit(True).alias("indexed"))
    extents.join(indexed_flags, ["shard", "offset"], "left").fillna(
        False
    ).write.parquet(path)
    return extents.sparkSession.read.parquet(path)


def _write_indexes(extents: DataFrame, uri: str, num_partitions: int) -> DataFrame:
    def write_index(keys: pa.Table) -> pa.Table:
        fingerprints = compute_fingerprints(keys["doc_id"].to_numpy())
        num_slots = len(keys)
        pilots = find_pilots(fingerprints)
        key_slots = assign_slots(
            fingerprints, pilots[assign_buckets(fingerprints, num_slots)], num_slots
        )
        records = np.empty(num_slots, INDEX_RECORD_DTYPE)
        records["fingerprint"][key_slots] = fingerprints
        for field in EXTENT_COLUMNS:
            records[field][key_slots] = keys[field].to_numpy()
        partition_id = keys["part"][0].as_py()
        file_name = f"index/{partition_id:06}-{uuid.uuid4().hex}.mph"
        with _open_writer(uri, file_name) as file:
            file.write(pilots.tobytes() + records.tobytes())
        return pa.table(
            {"part": [partition_id], "file": [file_name], "keys": [num_slots]}
        )

    by_partition = extents.select(
        "doc_id", *EXTENT_COLUMNS, _index_partition(num_partitions)
    ).groupBy("part")
    return by_partition.applyInArrow(write_index, "part long, file string, keys long")


def _index_partition(num_partitions: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(num_partitions)).alias("part")


def _build_file_list(
    files: Iterable[tuple[int, str, int]], num_partitions: int
) -> list[list]:
    """Return [file, size] for each partition in order, with [None, 0] for empty partitions."""
    by_partition = {
        partition_id: [file_name, size] for partition_id, file_name, size in files
    }
    return [
        by_partition.get(partition_id, [None, 0])
        for partition_id in range(num_partitions)
    ]


def _open_reader(uri: str, file_name: str) -> pa.NativeFile:
    fs, base_path = FileSystem.from_uri(uri)
    return fs.open_input_file(f"{base_path}/{file_name}")


def _open_writer(uri: str, file_name: str) -> pa.NativeFile:
    fs, base_path = FileSystem.from_uri(uri)
    return fs.open_output_stream(f"{base_path}/{file_name}")


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    data = file.read_at(int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize)
    return np.frombuffer(data, dtype, int(count))
