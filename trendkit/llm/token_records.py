"""Token-id output: length-delimited binary records with a separate offset index.

A record file is a sequence of frames, each

    uint64 length | uint32 masked CRC-32 of the length bytes | payload | uint32 masked CRC-32 of the payload

with all integers little-endian. A payload is ``int64 doc_id, uint32 n, n token ids``; ids take
two bytes each when the vocabulary fits, else four (the frame length tells). Checksums are
masked (rotated right by 15 bits plus a constant), so that a checksum stored inside checked data
does not weaken the outer one. The index is a Parquet table of (doc_id, file_no, file, offset,
n_bytes, n_tokens), which lets a reader fetch documents in any shuffled order by seeking.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendkit.llm.storage import open_folder

MASK_DELTA = 0xA282EAD8
# The split pattern of byte-level BPE vocabularies: contractions, letters, digits, signs, spaces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                       r"|\s+(?!\S)|\s+")
# The same in the faster standard library, for texts of plain Latin letters only.
LATIN_TEXT = re.compile(r"[\t-\r -~À-ÖØ-öø-ɏ]*")
LATIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Encoded pieces kept per task; beyond it the cache starts afresh, which bounds its memory.
MAX_CACHED_PIECES = 800_000
FILE_BYTES = 64 << 20  # text behind one record file, about

INDEX_SCHEMA = ("doc_id long, file_no int, file string, offset long, n_bytes long, "
                "n_tokens long")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def byte_alphabet() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the code points from
    256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class EncodedPieces(dict):
    """Little-endian ids of text pieces, encoded by the tokenizer's merges when first asked for."""

    def __init__(self, merges, width: int):
        self.tokenize, self.code, self.alphabet = merges.tokenize, "H" if width == 2 else "I", byte_alphabet()

    def __missing__(self, piece: str) -> bytes:
        shown = piece.encode().decode("latin-1").translate(self.alphabet)
        self[piece] = ids = array(self.code, [t.id for t in self.tokenize(shown)]).tobytes()
        return ids


class PieceEncoder:
    """Encodes texts with a byte-level BPE file, remembering the ids of pieces seen before.

    Merges never cross piece borders, so joining the pieces' ids equals encoding the whole text.
    A text that holds a special token's string goes through the tokenizer as a whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        wide = self.tokenizer.get_vocab_size(with_added_tokens=True) > 1 << 16
        self.dtype = np.dtype("<u4" if wide else "<u2")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = EncodedPieces(self.tokenizer.model, self.dtype.itemsize)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text (null: none)."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, self.dtype).tobytes()
        if len(self.known) > MAX_CACHED_PIECES:
            self.known.clear()
        pieces = LATIN_PIECES if LATIN_TEXT.fullmatch(text) else PIECES
        return b"".join(map(self.known.__getitem__, pieces.findall(text)))


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload,
                     struct.pack("<I", masked_crc(payload))))


def read_frames(stream) -> Iterator[bytes]:
    """Payloads of a record file in order; a wrong checksum or a cut frame raises ValueError."""
    while head := stream.read(12):
        if len(head) < 12 or masked_crc(head[:8]) != struct.unpack("<I", head[8:])[0]:
            raise ValueError("damaged record length")
        (n,) = struct.unpack("<Q", head[:8])
        body = stream.read(n + 4)
        if len(body) < n + 4 or masked_crc(body[:n]) != struct.unpack("<I", body[n:])[0]:
            raise ValueError("damaged record")
        yield body[:n]


def parse_payload(payload: bytes) -> tuple[int, np.ndarray]:
    doc_id, n = struct.unpack_from("<qI", payload)
    width = (len(payload) - 12) // n if n else 2
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=12)


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) into record files in ascending doc_id order.

    Every text is encoded whole, followed by ``end_id``; a null or empty text gives ``end_id``
    alone. Rows are dealt by ranges of doc_id, one file per range, so file_no and offset follow
    doc_id; repeated ids stay together, ordered by text. A task writes under a name of its own
    and moves the finished file into place, so a retried task leaves one whole file. Returns the
    index, read back from ``<folder>/index``. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    records = f"{folder.rstrip('/')}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, fs = PieceEncoder(tokenizer_file), None
        end = np.array([end_id], encoder.dtype).tobytes()
        part, position, out = TaskContext.get().partitionId(), 0, None
        name = f"part-{part:06d}.rec"
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                piece = batch.slice(start, 500)
                ids, rows = piece.column(0).to_pylist(), []
                if out is None:
                    fs, path = open_folder(records)
                    fs.create_dir(path, recursive=True)
                    draft = f"{path}/.{name}.{uuid.uuid4().hex}"
                    out = fs.open_output_stream(draft)
                for doc_id, text in zip(ids, piece.column(1)):
                    tokens = encoder.encode(text.as_py())
                    n = len(tokens) // encoder.dtype.itemsize + 1
                    framed = frame(struct.pack("<qI", doc_id, n) + tokens + end)
                    out.write(framed)
                    rows.append((doc_id, part, name, position, len(framed), n))
                    position += len(framed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "file_no", "file", "offset", "n_bytes", "n_tokens"])
        if out is not None:
            out.close()
            fs.move(draft, f"{path}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(spark.sparkContext.defaultParallelism, -(-size // FILE_BYTES))
    (docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder.rstrip('/')}/index"))
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder.rstrip('/')}/index")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the record files back: doc_id, start, n_tokens and ids_crc32 per document.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the unsigned CRC-32 of
    the ids as little-endian unsigned 32-bit integers. Each task reads whole files as streams;
    the index only tells the files' names and how many ids precede each.
    """
    records = f"{folder.rstrip('/')}/records"
    files = index.groupBy("file_no", "file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_no", "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = open_folder(records)
                with fs.open_input_stream(f"{path}/{row['file']}", buffer_size=1 << 20) as stream:
                    start, rows = row["base"], []
                    for payload in read_frames(stream):
                        doc_id, ids = parse_payload(payload)
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield as_batch(rows)
                            rows = []
                    if rows:
                        yield as_batch(rows)

    def as_batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                          names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (files.repartitionByRange("file_no")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
