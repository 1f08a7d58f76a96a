"""Token ids in raw binary files with constant-time access by document key.

A store is a set of shards in document order. Each shard has two files: the ids
of its documents one after the other, and an index. The index finds a key's
record with a minimal perfect hash function, which needs a few bits a key, and a
stored fingerprint tells keys that are not in the shard. The function follows
the published multi-level scheme: keys that hash alone into a level's bits are
placed there, the others go on to the next level.

A training job can map the ``.ids`` files into memory as they are.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberstar.llm.tokens import ROWS_AT_ONCE, TextEncoder, default_tokenizer_file, read_tokenizer
from memberstar.sources.scratch import scratch_path
from memberstar.sources.tables import table_path

END_ID = 2
SPREAD = 2.0  # bits a key in each level
MOST_LEVELS = 64
FINGERPRINT_LEVEL = 1000


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of integer keys, another one for each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """A minimal perfect hash function over distinct integer keys, with the record and fingerprint of each."""

    def __init__(self, levels: list[np.ndarray], records: np.ndarray, fingerprints: np.ndarray) -> None:
        self.levels, self.records, self.fingerprints = levels, records, fingerprints
        self.ranks = [np.cumsum(bits, dtype=np.int64) - 1 for bits in levels]
        self.firsts = np.cumsum([0, *(int(bits.sum()) for bits in levels)])

    @classmethod
    def build(cls, keys: np.ndarray, records: np.ndarray) -> KeyIndex:
        """``keys`` are distinct; ``records`` has the record of each."""
        levels, left = [], keys
        while len(left):
            if len(levels) == MOST_LEVELS:
                raise ValueError("keys repeat, so no perfect hash function exists")
            at = (_mix(left, len(levels)) % np.uint64(max(64, int(SPREAD * len(left))))).astype(np.int64)
            alone = np.bincount(at, minlength=max(64, int(SPREAD * len(left)))) == 1
            levels.append(alone)
            left = left[~alone[at]]
        index = cls(levels, np.zeros(len(keys), np.int64), np.zeros(len(keys), np.uint32))
        slots = index._slots(keys)
        index.records[slots] = records
        index.fingerprints[slots] = _mix(keys, FINGERPRINT_LEVEL).astype(np.uint32)
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = (_mix(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            here = bits[at]
            slots[left[here]] = self.firsts[level] + ranks[at[here]]
            left = left[~here]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The record of each key, -1 for keys that are not in the index (but for one in 2**32 of them)."""
        slots = self._slots(keys)
        if not len(self.records):
            return slots
        known = (slots >= 0) & (self.fingerprints[slots] == _mix(keys, FINGERPRINT_LEVEL).astype(np.uint32))
        return np.where(known, self.records[slots], -1)


def _new_keys(keys: np.ndarray, has_key: np.ndarray) -> np.ndarray:
    """Where a record's key is not that of the record before it."""
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | ~has_key[:-1]
    return new


def _save(file, starts: np.ndarray, keys: np.ndarray, has_key: np.ndarray, width: int) -> None:
    firsts = np.flatnonzero(has_key & _new_keys(keys, has_key))
    index = KeyIndex.build(keys[firsts], firsts)
    levels = {f"level{i}": np.packbits(bits) for i, bits in enumerate(index.levels)}
    data = io.BytesIO()
    np.savez(data, starts=starts, keys=keys, has_key=has_key, width=np.array(width), records=index.records,
             fingerprints=index.fingerprints, sizes=np.array([len(b) for b in index.levels], np.int64), **levels)
    file.write(data.getbuffer())


@dataclass
class Shard:
    """An open shard: ``starts`` has where each record's ids begin, and at last where they end."""

    payload: pa.NativeFile
    starts: np.ndarray
    keys: np.ndarray
    has_key: np.ndarray
    width: int
    index: KeyIndex

    @classmethod
    def open(cls, path: str) -> Shard:
        files, where = fs.FileSystem.from_uri(path)
        with files.open_input_stream(where + ".idx") as f:
            data = np.load(io.BytesIO(f.read()))
        levels = [np.unpackbits(data[f"level{i}"], count=n).astype(bool) for i, n in enumerate(data["sizes"])]
        index = KeyIndex(levels, data["records"], data["fingerprints"])
        return cls(files.open_input_file(where + ".ids"), data["starts"], data["keys"], data["has_key"], int(data["width"]), index)

    def ids(self, record: int) -> np.ndarray:
        """The ids of a record as unsigned 32-bit integers."""
        start, end = int(self.starts[record]), int(self.starts[record + 1])
        raw = self.payload.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4")


def _uri(path: str) -> str:
    return path if "://" in path else "file://" + path.removeprefix("file:")


SHARD_SCHEMA = "shard int, path string, last_key bigint, n_documents bigint, n_tokens bigint"


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Encode all documents into a store under ``folder`` on shared storage and return its list of shards.

    The list (shard, path without ending, documents, tokens, and the tokens of
    all shards before) is a table in the folder. It names only files of finished
    tasks, so files left by a lost executor are never read. Shards follow
    doc_id, null first; ids are stored in 16 bits where the vocabulary allows,
    else in 32. Null texts count as empty. Rows that repeat a doc_id each have a
    record; looking up the key finds the first.
    """
    definition, root = read_tokenizer(tokenizer_file), _uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = TextEncoder(definition), TaskContext.get().partitionId()
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        path = f"{root}/shard-{part:06d}-{uuid.uuid4().hex}"
        files, where = fs.FileSystem.from_uri(path)
        files.create_dir(where.rpartition("/")[0], recursive=True)
        end = np.array([end_id], "<u4").tobytes()
        keys, counts = [], [np.zeros(1, np.int64)]
        with files.open_output_stream(where + ".ids") as payload:
            for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
                ids = [encoder.encode(t) + end for t in batch.column(1).to_pylist()]
                keys.append(batch.column(0))
                counts.append(np.array([len(x) // 4 for x in ids], np.int64))
                payload.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes())
        column = pa.chunked_array(keys, pa.int64())
        starts = np.cumsum(np.concatenate(counts))
        with files.open_output_stream(where + ".idx") as index:
            _save(index, starts, column.fill_null(0).to_numpy(), column.is_valid().to_numpy(), width)
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([path]), pa.array(column[-1:].to_pylist() or [None], pa.int64()),
             pa.array([len(column)], pa.int64()), pa.array([int(starts[-1])], pa.int64())],
            names=["shard", "path", "last_key", "n_documents", "n_tokens"],
        )

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, SHARD_SCHEMA).write.parquet(f"{folder}/shards")
    return read_shards(docs.sparkSession, folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The list of shards of a store, with ``tokens_before`` each. It has one row a shard."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")
    return shards.withColumn("tokens_before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _record_rows(row: dict, shard: Shard, keys: np.ndarray, has_key: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    crcs = [zlib.crc32(shard.ids(int(r)).tobytes()) for r in records]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64(), mask=~has_key), pa.array(shard.starts[records] + row["tokens_before"], pa.int64()),
         pa.array(np.diff(shard.starts)[records], pa.int64()), pa.array(crcs, pa.int64())],
        names=["doc_id", "start", "n_tokens", "ids_crc32"],
    )


RECORD_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def read_records(shards: DataFrame) -> DataFrame:
    """Every record of a store, found by its key and read back: doc_id, start, n_tokens and a checksum of its ids.

    Records without a key, and those that repeat the key before them, are read by position.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            shard = Shard.open(row["path"])
            first = shard.has_key & _new_keys(shard.keys, shard.has_key)
            for at in range(0, len(shard.keys), 10_000):
                part = slice(at, at + 10_000)
                keys, by_key = shard.keys[part], first[part]
                records = np.arange(at, at + len(keys))
                records[by_key] = shard.index.find(keys[by_key])
                if (records < 0).any():
                    raise ValueError(f"the index of {row['path']} lacks keys of its own shard")
                yield _record_rows(row, shard, keys, shard.has_key[part], records)

    # a list of shards is tiny, so its number of partitions must be given: one task a shard
    return shards.repartition(max(1, shards.count())).mapInArrow(read, RECORD_SCHEMA)


def look_up(shards: DataFrame, keys: DataFrame) -> DataFrame:
    """The first record of each doc_id of ``keys`` that the store has, as :func:`read_records` gives it.

    Null ids and ids that the store lacks give no row; repeated ids give one row each.
    """
    listed = sorted((r.asDict() for r in shards.filter("last_key IS NOT NULL").collect()), key=lambda r: r["shard"])
    last_keys = np.array([r["last_key"] for r in listed], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).drop_null()
            at = np.searchsorted(last_keys, ids.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([ids, pa.array(at, pa.int32())], names=["doc_id", "at"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, shard = -1, None
        for batch in batches:
            ids, at = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for i in np.unique(at[at < len(listed)]):
                if i != opened:
                    opened, shard = i, Shard.open(listed[i]["path"])
                wanted = ids[at == i]
                records = shard.index.find(wanted)
                found = records >= 0
                yield _record_rows(listed[i], shard, wanted[found], np.ones(found.sum(), bool), records[found])

    placed = keys.select(F.col("doc_id").cast("bigint")).mapInArrow(place, "doc_id bigint, at int")
    return placed.repartitionByRange("at", "doc_id").sortWithinPartitions("at").mapInArrow(read, RECORD_SCHEMA)


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into a store on shared storage and read all of it back."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return read_records(write_store(docs, scratch_path(spark, "id-store"), default_tokenizer_file()))
