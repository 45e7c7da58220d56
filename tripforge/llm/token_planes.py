"""Token ids in byte planes: a compact columnar file format for tokenized corpora.

Documents are encoded in ascending id order. Whole documents fill a segment of about
``SEGMENT_IDS`` ids; its ids are cut into blocks of ``BLOCK_IDS``. Each block is
transposed into planes, all lowest bytes first, then the next ones (or single bits),
which compress far better than whole ids, and each plane is compressed with zstandard.

The files are Parquet, so any store that Spark writes to can hold them. ``segments/``
has one row per segment: its shard (the range of document ids that one task wrote), its
documents with their lengths, and the planes of its blocks. ``index/`` has one row per
shard with the position of its first id in the whole corpus.
"""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_IDS = 65_536
SEGMENT_IDS = 1_000_000
PORTION = 2000              # texts that are encoded at once
KNOWN_WORDS = 600_000       # encoded words that a Python worker remembers, at about 200 bytes each

SEGMENT = ("shard int, segment int, start long, doc_ids array<long>, lengths array<long>, "
           "plane_bits int, planes array<binary>")


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """Compressed planes of one block of uint32 ids: 4 byte planes, or 32 bit planes."""
    pack = zstandard.ZstdCompressor(level=3).compress
    table = ids.astype("<u4").view("u1").reshape(-1, 4)
    if plane_bits == 1:
        table = np.unpackbits(table, axis=1, bitorder="little")
        return [pack(np.packbits(plane).tobytes()) for plane in table.T]
    return [pack(np.ascontiguousarray(plane).tobytes()) for plane in table.T]


def from_planes(planes: list[bytes], n: int, plane_bits: int = 8) -> np.ndarray:
    """The ``n`` ids of a block, from its planes."""
    unpack = zstandard.ZstdDecompressor().decompress
    table = np.stack([np.frombuffer(unpack(plane), "u1") for plane in planes])
    if plane_bits == 1:
        table = np.packbits(np.unpackbits(table, axis=1, count=n), axis=0, bitorder="little")
    return np.ascontiguousarray(table.T).view("<u4").reshape(-1)


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    For tokenizers whose tokens never hold white space and never depend on what stands
    beyond it, the result equals encoding the whole text, at a fraction of the work. Half of the
    memory holds the words met last. When it is full, it becomes the older half, from which
    words move back as they are met again; the rest is forgotten when the next half is full.
    """

    def __init__(self, path: str, end_id: int, known_words: int = KNOWN_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer, self.end, self.half = Tokenizer.from_file(path), end_id, max(1, known_words // 2)
        self.known, self.older = {}, {}

    def _learn(self, words: list[str]) -> None:
        """Make sure that all of ``words``, which are distinct, are in ``known``."""
        if len(self.known) > self.half:
            self.known, self.older = {}, self.known
        new = []
        for word in words:
            if word not in self.known:
                ids = self.older.get(word)
                if ids is None:
                    new.append(word)
                else:
                    self.known[word] = ids
        for k in range(0, len(new), 500):       # as one text of separate words, which saves the tokenizer much of its work
            part = new[k:k + 500]
            coded = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, "<u4").tobytes()
            cuts = 4 * np.searchsorted(np.array(coded.word_ids, "i8"), np.arange(len(part) + 1))
            self.known.update(zip(part, (ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)), strict=True))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian uint32 ids of each text, followed by the end id. Null counts as empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        distinct, which = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()    # to_pylist is slower
        self._learn(distinct)
        coded = [self.known[word] for word in distinct]
        table = np.frombuffer(b"".join(coded), "<u4")
        sizes = np.fromiter(map(len, coded), "i8", len(coded)) // 4
        begins = np.cumsum(sizes) - sizes
        lengths = sizes[which]
        stops = np.r_[0, np.cumsum(lengths)]
        ids = table[np.repeat(begins[which] - stops[:-1], lengths) + np.arange(stops[-1])]
        ends = stops[np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]       # where each text ends
        data = np.insert(ids, ends, self.end).astype("<u4").tobytes()
        cuts = 4 * np.r_[0, ends + 1 + np.arange(len(ends))]
        return [data[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


@lru_cache(maxsize=1)
def _encoder(path: str, end_id: int, known_words: int) -> WordEncoder:
    """One encoder per Python worker: the words that it knows serve all tasks that the worker runs."""
    return WordEncoder(path, end_id, known_words)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                 text_col: str = "text", plane_bits: int = 8, known_words: int = KNOWN_WORDS, portion: int = PORTION) -> str:
    """Encode ``docs`` with the tokenizer file ``tokenizer`` and write them below ``path``.

    Every document gets ``end_id`` after its last id, so null and empty texts have one id.
    Documents stand in ascending order of ``id_col``, null first; repeated ids stand together.
    Fewer ``known_words`` and a smaller ``portion`` of texts encoded at once save memory in the
    Python workers and cost time. All words of a portion are remembered, however many they are.
    """
    def pack(batches):
        encoder, shard = _encoder(tokenizer, end_id, known_words), TaskContext.get().partitionId()
        ids, coded, size, segment, start = [], [], 0, 0, 0

        def full():
            stream = np.frombuffer(b"".join(coded), "<u4")
            planes = [p for k in range(0, len(stream), BLOCK_IDS) for p in to_planes(stream[k:k + BLOCK_IDS], plane_bits)]
            row = {"shard": shard, "segment": segment, "start": start, "doc_ids": ids, "lengths": [len(c) // 4 for c in coded],
                   "plane_bits": plane_bits, "planes": planes}
            return pa.RecordBatch.from_pylist([row], schema=layout)

        for batch in batches:
            for k in range(0, batch.num_rows, portion):
                part = batch.slice(k, portion)
                for doc_id, data in zip(part.column(0).to_pylist(), encoder.encode(part.column(1)), strict=True):
                    ids.append(doc_id)
                    coded.append(data)
                    size += len(data) // 4
                    if size >= SEGMENT_IDS:
                        yield full()
                        ids, coded, size, segment, start = [], [], 0, segment + 1, start + size
        if ids:
            yield full()

    layout = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("plane_bits", pa.int32()), ("planes", pa.list_(pa.binary()))])
    spark = docs.sparkSession
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text")))
    ordered.mapInArrow(pack, SEGMENT).write.option("compression", "uncompressed").parquet(f"{path}/segments")
    sizes = spark.read.parquet(f"{path}/segments").groupBy("shard").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n_ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)     # one row per writing task
    sizes.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("shard_start"), "n_ids").write.parquet(f"{path}/index")
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents below ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian uint32.
    """
    def unpack(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ends = np.cumsum(row["lengths"])
                per_block, total = 32 // row["plane_bits"], int(ends[-1])
                data = np.concatenate([
                    from_planes(row["planes"][b * per_block:(b + 1) * per_block], min(BLOCK_IDS, total - b * BLOCK_IDS), row["plane_bits"])
                    for b in range(len(row["planes"]) // per_block)]).tobytes()
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["start"]), pa.array(row["lengths"], pa.int64()),
                    pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())],
                    names=["shard", "doc_id", "start", "n_tokens", "ids"])

    docs = spark.read.schema(SEGMENT).parquet(f"{path}/segments").mapInArrow(
        unpack, "shard int, doc_id long, start long, n_tokens long, ids binary")
    index = F.broadcast(spark.read.schema("shard int, shard_start long, n_ids long").parquet(f"{path}/index").drop("n_ids"))
    return docs.join(index, "shard").select("doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids")


def token_summary(spark: SparkSession, path: str) -> DataFrame:
    """Position, length and checksum of every document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
