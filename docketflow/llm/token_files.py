"""Token ids as flat binary files with document offsets, ready to be mapped into memory.

A shard has three files without headers, all little-endian: ``NAME.ids`` holds the token ids
of its documents one after the other (16 bits each if the vocabulary allows it, else 32),
``NAME.offsets`` the 64-bit position in it at which each document starts and, last, the total;
``NAME.docs`` the 64-bit document ids. A manifest table lists the shards in document order; the
position of a shard's first token in the whole corpus is the sum of the sizes before it.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.llm.token_counts import VISIBLE
from docketflow.session import fresh_dir, qualified
from docketflow.sources.storage import open_file, open_new, written

NO_ID = np.iinfo(np.int64).min
# Distinct words whose ids a worker remembers, some 200 MB; the memory starts afresh beyond that.
REMEMBERED = 800_000
# A blank before a visible character always starts a new piece in byte-level vocabularies.
_BREAK = re.compile(r" (?=\S)")
_OTHER_BLANK = re.compile(r" (?:\s|\Z)")
_NOT_LATIN = re.compile("[^\x21-\x7e\xa1-\u024f]")
# The pieces that byte-level tokenizers cut a text into before they look at the vocabulary.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

MANIFEST = "shard int, file string, n_documents long, n_tokens long, id_bytes int"


class ByteLevelEncoder:
    """Whole texts to ids with a byte-level tokenizer file, each distinct word only once.

    Byte-level tokenizers never join a blank and the word behind it to what stands before, so encoding
    the parts between such places gives the ids of the whole text. Parts in Latin letters are cut
    into pieces here and go straight to the tokenizer's model; the tokenizer cuts all others itself.
    Texts that hold an added token, such as a marker for the end of a text, go to the tokenizer whole: such tokens
    are found before anything is cut, and may take blanks beside them.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = Tokenizer(self.tokenizer.model)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 65536 else "I"
        self.dtype = np.dtype("<u2" if self.code == "H" else "<u4")
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _ids(self, tokenizer, texts: list[str]) -> list[bytes]:
        return [array(self.code, x.ids).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_pieces(self, pieces: list[str], known: dict[str, bytes], before: str = "") -> None:
        """Adds the ids of pieces in Latin letters, each with ``before`` in front, to what is known."""
        lines = "\n".join(pieces).encode().decode("latin-1").translate(VISIBLE)
        before = before.translate(VISIBLE)
        known.update(zip(pieces, self._ids(self.model, [before + x for x in lines.split(VISIBLE[10])])))

    def _learn(self, parts: set[str]) -> None:
        single, mixed, other = [], [], []
        for part in parts:
            (other if _NOT_LATIN.search(part) else single if part.isalpha() else mixed).append(part)
        # A blank belongs to the first piece; the pieces after it are remembered apart.
        cut = [_PIECE.findall(" " + x) for x in mixed]
        firsts = {found[0][1:] for found in cut if len(found) > 1}
        single += firsts.difference(self.known, single)
        single += [x for x, found in zip(mixed, cut) if len(found) == 1]
        if single:
            self._learn_pieces(single, self.known, " ")
        if later := {x for found in cut for x in found[1:]}.difference(self.pieces):
            self._learn_pieces(list(later), self.pieces)
        for part, found in zip(mixed, cut):
            if len(found) > 1:
                self.known[part] = self.known[found[0][1:]] + b"".join([self.pieces[x] for x in found[1:]])
        if other:
            self.known.update(zip(other, self._ids(self.tokenizer, [" " + x for x in other])))

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(x in text for x in self.added):
            return self._ids(self.tokenizer, [text])[0]
        first, *rest = _BREAK.split(text) if _OTHER_BLANK.search(text) else text.split(" ")
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.pieces.clear()
        ids = list(map(self.known.get, rest))
        if None in ids:
            self._learn({x for x, found in zip(rest, ids) if found is None})
            ids = [self.known[x] if found is None else found for x, found in zip(rest, ids)]
        return self._ids(self.tokenizer, [first])[0] + b"".join(ids)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ByteLevelEncoder:
    """One encoder for all tasks that a worker runs, so that later tasks know the words of earlier ones."""
    return ByteLevelEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encodes doc_id and text of ``docs`` into shards in ascending doc_id order; returns the manifest.

    ``tokenizer_json`` is the content of a tokenizer file. ``end_id`` follows each document, also
    one with a NULL or empty text. Documents without an id come first. Rows that share an id follow
    each other in the order of their text hashes. Other columns are ignored; an empty table gives no shard.
    """
    folder = qualified(docs.sparkSession, folder) if folder else fresh_dir(docs.sparkSession, "token-files")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a file of fixed size

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ids, sizes, name = None, [], [0], f"{folder}/{uuid.uuid4().hex}"
        for batch in batches:
            if not len(batch):
                continue
            if encode is None:
                encode = _encoder(shared.value)
                end, out = np.array(end_id, encode.dtype).tobytes(), open_new(f"{name}.ids")
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = encode(text.as_py()) + end
                out.write(data)
                ids.append(NO_ID if doc_id.as_py() is None else doc_id.as_py())
                sizes.append(len(data) // encode.dtype.itemsize)
        if encode is not None:
            out.close()
            offsets = np.cumsum(sizes).astype("<i8")
            for suffix, table in (("offsets", offsets), ("docs", np.array(ids, "<i8"))):
                with open_new(f"{name}.{suffix}") as out:
                    out.write(table.tobytes())
            row = (TaskContext.get().partitionId(), name, len(ids), int(offsets[-1]), encode.dtype.itemsize)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int32()))],
                ["shard", "file", "n_documents", "n_tokens", "id_bytes"],
            )

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return written(rows.mapInArrow(write, MANIFEST), "token-manifest")


def with_starts(manifest: DataFrame) -> DataFrame:
    """Adds the position of each shard's first token in the corpus: a prefix sum over one row a shard."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("long"))


def map_documents(manifest: DataFrame, function, schema: str) -> DataFrame:
    """Reads the shards back, each in a task of its own, and applies a function to every document.

    ``function(doc_id, start, ids)`` gets the document's id (or None), the position of its first token in the
    corpus and a view of its ids in the mapped file, and returns a tuple for ``schema``.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            files = [open_file(f"{shard['file']}.{suffix}") for suffix in ("ids", "offsets", "docs")]
            ids, offsets, docs = (
                np.frombuffer(f.read_buffer(), kind) for f, kind in zip(files, (f"<u{shard['id_bytes']}", "<i8", "<i8"))
            )
            for at in range(0, len(docs), 10_000):
                rows = [
                    function(None if docs[i] == NO_ID else int(docs[i]), shard["start"] + int(offsets[i]), ids[offsets[i] : offsets[i + 1]])
                    for i in range(at, min(at + 10_000, len(docs)))
                ]
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))), kinds)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    kinds = to_arrow_schema(_parse_datatype_string(schema))
    shards = written(with_starts(manifest), "token-shards")
    return shards.repartition(max(1, shards.count())).mapInArrow(read, schema)
