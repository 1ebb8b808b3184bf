"""Token ids of a corpus as binary record files with an index of offsets.

Files use the TFRecord framing, so common training readers open them: the length of a record (8 bytes),
a masked CRC-32C of that length, the record, and a masked CRC-32C of the record. All numbers are little
endian. One record is one document: its ``doc_id`` (8 bytes, signed), 1 if it has one or 0 (1 byte), the
bytes of each token id (1 byte: 2 or 4), then the ids.

The index is a Parquet table beside the files with one row per record: where it lies and how many ids the
corpus holds before it. A reader gets records in whatever order it asks for them, which is what shuffled
training needs: ``read_records(index.orderBy(F.rand()), folder)``.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.frames import saved, short_batches, slices, texts_of
from cadenza.llm.packing import encoder
from cadenza.llm.warc import open_store
from cadenza.shipping import ship

ship(__name__)

FILE_BYTES = 256 << 20  # a file that has grown to this size is closed
READ_BYTES = 8 << 20  # neighbouring records are fetched together up to this size
HEAD, DOC = "<QI", "<qBB"  # length and its checksum; id, whether there is one, bytes of a token
TAIL = 4  # bytes of the checksum after a record
TASK_BYTES = 16 << 20  # records that one task reads in file order
BLOCK = 64  # bytes of a record that one lane of the checksum goes through

INDEX = "doc_id long, file string, offset long, bytes long, n_tokens long, part int, start long"


class Crc32c:
    """CRC-32C of many byte strings at once.

    Strings are cut into blocks that numpy goes through side by side. The checksum is linear, so the blocks
    of a string are put together by moving each one's result over the blocks that follow it.
    """

    def __init__(self):
        step = np.arange(1 << 16, dtype=np.uint32)
        for _ in range(16):
            step = (step >> 1) ^ np.where(step & 1, np.uint32(0x82F63B78), np.uint32(0))
        self.step = step  # what 16 bits do to the register
        self.bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
        self.moves = [self.table(self.through(np.zeros((32, BLOCK // 2), np.uint16), self.bits))]

    def through(self, words: np.ndarray, register: np.ndarray) -> np.ndarray:
        for column in np.ascontiguousarray(words.T):
            register = (register >> 16) ^ self.step[(register & 0xFFFF) ^ column]
        return register

    @staticmethod
    def table(bits: np.ndarray) -> np.ndarray:
        """For each byte of a register and its value, what is left of it, given that of each bit."""
        value = np.arange(256)
        table = np.zeros((4, 256), np.uint32)
        for byte in range(4):
            for bit in range(8):
                table[byte] ^= np.where(value >> bit & 1, bits[8 * byte + bit], np.uint32(0))
        return table

    @staticmethod
    def move(table: np.ndarray, register: np.ndarray) -> np.ndarray:
        return table[0][register & 255] ^ table[1][register >> 8 & 255] ^ table[2][register >> 16 & 255] ^ table[3][register >> 24]

    def __call__(self, strings: list[bytes]) -> np.ndarray:
        """The masked checksum of each string; strings have at least 4 bytes."""
        sizes = np.array([len(x) for x in strings])
        blocks = -(-sizes // BLOCK)
        ends = np.cumsum(blocks)
        # Leading zeros leave an empty register as it is; inverted first bytes stand for one full of ones.
        data = np.frombuffer(bytearray().join(x for s in strings for x in (bytes(-len(s) % BLOCK), s)), np.uint8)
        data[(ends * BLOCK - sizes)[:, None] + np.arange(4)] ^= 255
        parts = self.through(data.view("<u2").reshape(-1, BLOCK // 2), np.zeros(len(data) // BLOCK, np.uint32))
        after, power = np.repeat(ends, blocks) - np.arange(1, len(parts) + 1), 0
        while (after >> power).any():
            if power == len(self.moves):  # twice the last distance
                last = self.moves[-1]
                self.moves.append(self.table(self.move(last, self.move(last, self.bits))))
            moved = (after >> power & 1).astype(bool)
            parts[moved] = self.move(self.moves[power], parts[moved])
            power += 1
        crc = ~np.bitwise_xor.reduceat(parts, ends - blocks)
        return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)


def records(doc_ids: list[int | None], ids: list[np.ndarray], crc: Crc32c) -> list[bytes]:
    """The framed records of documents with these token ids."""
    bodies = []
    for doc_id, tokens in zip(doc_ids, ids):
        width = 2 if tokens.max(initial=0) < 1 << 16 else 4
        bodies.append(struct.pack(DOC, doc_id or 0, doc_id is not None, width) + tokens.astype(f"<u{width}").tobytes())
    lengths = [struct.pack("<Q", len(x)) for x in bodies]
    sums = zip(crc(lengths).tolist(), crc(bodies).tolist())
    return [n + struct.pack("<I", a) + body + struct.pack("<I", b) for n, body, (a, b) in zip(lengths, bodies, sums)]


def parse(frames: list[bytes], crc: Crc32c) -> Iterator[tuple[int | None, np.ndarray]]:
    """``doc_id`` and token ids of each framed record; a damaged one is an error."""
    if not frames:
        return
    if min(map(len, frames)) < struct.calcsize(HEAD) + struct.calcsize(DOC) + TAIL:
        raise ValueError("a record is cut short")
    heads = [struct.unpack_from(HEAD, x) for x in frames]
    bodies = [x[struct.calcsize(HEAD) : -TAIL] for x in frames]
    sums = [int.from_bytes(x[-TAIL:], "little") for x in frames]
    good = [n for n, _ in heads] == [len(x) for x in bodies]
    if not good or crc([x[:8] for x in frames]).tolist() != [x for _, x in heads] or crc(bodies).tolist() != sums:
        raise ValueError("a record does not match its checksum")
    for body in bodies:
        doc_id, known, width = struct.unpack_from(DOC, body)
        yield doc_id if known else None, np.frombuffer(body, f"<u{width}", offset=struct.calcsize(DOC))


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the token ids of every row of ``docs`` (``doc_id, text``) to files below ``folder``.

    ``tokenizer`` is the path of a byte-level BPE file that the driver can read; every document gets
    ``end_id`` after its own ids. Documents are in ascending order of ``doc_id`` over all files in order of
    their names, null first. Returns the index, which is also written to ``folder/index``.

    A null or empty text is its end id alone. Repeated rows and ids are written as often as they occur, other
    columns are ignored, and an empty table gives an empty index. Files that no index row names come from tasks
    that were run again; readers never open them.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches):
        encode, crc, task = encoder(model), Crc32c(), TaskContext.get().partitionId()
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        out, name, number, before = None, "", 0, 0
        for part in slices(batches, "text"):
            ids = [np.append(encode(x), np.uint32(end_id)) for x in texts_of(part.column("text"))]
            doc_ids = part.column("doc_id").to_pylist()
            frames = records(doc_ids, ids, crc)
            if out is None:
                name, number = f"tokens-{task:06d}-{number:04d}-{uuid.uuid4().hex[:8]}.tfrecord", number + 1
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            sizes, tokens = np.array([len(x) for x in frames]), np.array([len(x) for x in ids])
            starts, offsets = before + np.cumsum(tokens) - tokens, out.tell() + np.cumsum(sizes) - sizes
            out.write(b"".join(frames))
            before += int(tokens.sum())
            columns = [pa.array(doc_ids, pa.int64()), pa.array([name] * len(ids)), offsets, sizes, tokens]
            columns += [pa.array([task] * len(ids), pa.int32()), starts]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=[x.split()[0] for x in INDEX.split(", ")])
            if out.tell() >= FILE_BYTES:
                out.close()
                out = None
        if out is not None:
            out.close()

    written = saved(short_batches(rows).mapInArrow(run, INDEX), "record-index")
    # One row per task, so the single window below stays small.
    parts = written.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    index = written.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("start"))
    index.drop("part", "before").write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def reads(batch: pa.RecordBatch) -> Iterator[tuple[str, int, list[int], int]]:
    """Rows that follow each other in a file as one read: (file, offset, sizes, first row)."""
    file, begin, end, first, sizes = None, 0, 0, 0, []
    for i, (name, offset, size) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "bytes")))):
        if sizes and (name != file or offset != end or end + size - begin > READ_BYTES):
            yield file, begin, sizes, first
            sizes = []
        if not sizes:
            file, begin, first = name, offset, i
        sizes.append(size)
        end = offset + size
    if sizes:
        yield file, begin, sizes, first


def read_records(index: DataFrame, folder: str, keep_ids: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name, in their order.

    Columns are ``doc_id, start, n_tokens, ids_crc32`` (of the ids as unsigned 32-bit numbers) and, with
    ``keep_ids``, ``ids``. ``folder`` is where the files lie now. Every record is checked against its length and
    checksums; a damaged or missing one fails the read.
    """

    def run(batches):
        crc, (store, root), name, file = Crc32c(), open_store(folder), None, None
        for batch in batches:
            starts = batch.column("start")
            for wanted, offset, sizes, first in reads(batch):
                if wanted != name:
                    name, file = wanted, store.open_input_file(f"{root}/{wanted}")
                data = file.read_at(sum(sizes), offset)
                edges = np.cumsum([0, *sizes]).tolist()
                found = [(i, x.astype("<u4")) for i, x in parse([data[a:b] for a, b in zip(edges, edges[1:])], crc)]
                lengths = np.array([len(x) for _, x in found])
                columns = [
                    pa.array([i for i, _ in found], pa.int64()),
                    starts.slice(first, len(found)),
                    pa.array(lengths),
                    pa.array([zlib.crc32(x) for _, x in found]),
                ]
                if keep_ids:
                    ids = pa.array(np.concatenate([x for _, x in found]).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), ids))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")
    return short_batches(index.select("file", "offset", "bytes", "start")).mapInArrow(run, schema)


def file_order(index: DataFrame) -> DataFrame:
    """The rows of ``index`` as they lie in the files, in as many partitions as their records need."""
    held = index.agg(F.sum("bytes")).first()[0] or 0
    return index.repartitionByRange(1 + held // TASK_BYTES, "file", "offset").sortWithinPartitions("file", "offset")
