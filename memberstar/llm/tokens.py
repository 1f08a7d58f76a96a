"""Token ids of whole texts by a public tokenizer file.

A byte-level BPE tokenizer splits a text into words before merging, and no word
reaches over a space that follows a non-space. So the ids of a text are the ids
of its space-separated pieces in order, and a piece seen before need not be
encoded again. The library's own model encodes every new piece.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from memberstar.llm.worker_memory import returns_memory

TOKENIZER_NAME = "byte_bpe_50k.json"

# The published word pattern of byte-level BPE vocabularies.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces kept in memory by one Python worker, about 200 bytes each. The half used last outlives a full memory.
CACHED_PIECES = 600_000
LONGEST_MARK, KEPT_MARKS = 4, 50_000
# Marks that often stand after letters. A run of them there is always a word of its own.
END_MARKS = ",.;:!?#$%&*|<>()[]"
# Texts encoded before their ids are handed back, which bounds a worker's memory.
ROWS_AT_ONCE = 200


def default_tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies spell a printable byte as itself and the others from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: b if b in printable else next(others) for b in range(256)}


class TextEncoder(dict):
    """Ids of texts as little-endian unsigned 32-bit integers, equal to the library's own.

    Maps a piece (the text between two single spaces) to the ids of the piece
    with its leading space. Strings of special tokens count as ordinary text.
    """

    def __init__(self, tokenizer_json: str, cached_pieces: int = CACHED_PIECES) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.cached_pieces = cached_pieces
        self.earlier: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            spec["model"]["type"] == "BPE" and not spec.get("normalizer") and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space")
        )
        self.words = regex.compile(WORD_PATTERN)
        self.space_run = regex.compile(r"\s ")
        self.letters = _byte_letters()
        self.space = chr(self.letters[ord(" ")])
        self.tokenize = self.tokenizer.model.tokenize if self.by_piece else None

    def _spelled(self, spelled: str) -> bytes:
        ids = [t.id for t in self.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        return self._spelled(word.encode().decode("latin-1").translate(self.letters))

    def _mark(self, word: str) -> bytes:
        """The ids of a word without a space before it, mostly a mark or a word's ending. Short ones are kept."""
        ids = self._word(word)
        if len(word) <= LONGEST_MARK and len(self.marks) < KEPT_MARKS:
            self.marks[word] = ids
        return ids

    def __missing__(self, piece: str) -> bytes:
        if 2 * len(self) >= self.cached_pieces:
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.get(piece)
        if ids is None:
            word = piece.rstrip(END_MARKS)
            if not word.isalpha():
                ids = b"".join(
                    self[w[1:]] if w[0] == " " and len(w) > 1 and w[1:] != piece else self.marks.get(w) or self._mark(w)
                    for w in self.words.findall(" " + piece)
                )
            elif len(word) == len(piece):
                # ASCII letters are spelled as themselves
                ids = self._spelled(self.space + piece) if piece.isascii() else self._word(" " + piece)
            else:
                known, mark = self.get(word), piece[len(word):]
                ids = (known or self[word]) + (self.marks.get(mark) or self._mark(mark))
                if known is None:
                    return ids  # a word that is new is mostly rare, and then it is kept once, without marks
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; null and empty texts have none."""
        if not text:
            return b""
        if not self.by_piece:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if self.space_run.search(text):
            return b"".join(map(self._word, self.words.findall(text)))
        first, *rest = text.split(" ")
        return b"".join(map(self._word, self.words.findall(first))) + b"".join(map(self.__getitem__, rest))


def read_tokenizer(tokenizer_file: str) -> str:
    """The tokenizer's definition, read where the job starts, so that executors need no copy of the file."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


TOKEN_SCHEMA = "doc_id bigint, ids binary, n_tokens bigint, part int, part_start bigint"


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Each document's ids with ``end_id`` after them, and where they start in their partition.

    ``ids`` holds unsigned 32-bit little-endian integers. ``part`` and
    ``part_start`` are the partition and the number of ids before the document
    in it: write the result before using them, since a partition that is
    computed anew after a shuffle may hold its rows in another order. Null texts
    count as empty; rows with a null or repeated doc_id are encoded like others.
    """
    definition = read_tokenizer(tokenizer_file)
    end = struct.pack("<I", end_id)

    @returns_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = TextEncoder(definition), TaskContext.get().partitionId(), 0
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            ids = [encoder.encode(t) + end for t in batch.column(1).to_pylist()]
            counts = [len(x) // 4 for x in ids]
            starts = []
            for n in counts:
                starts.append(start)
                start += n
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64())],
                names=["doc_id", "ids", "n_tokens", "part", "part_start"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, TOKEN_SCHEMA)
