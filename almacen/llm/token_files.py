"""Token ids in Arrow files of equal-length sequences, for random access without copies.

The ids of all documents follow each other in ascending id order and are cut
into sequences of equal length.  A file has batches of fixed-size lists, one
column with the ids and one with a mask that is false where the last sequence
of a file is padding.  All batches but the last have the same number of
sequences, so sequence i is found by division.  A Parquet index beside the
files says where each document begins.

File systems other than local ones are reached through pyarrow, so the
folder's scheme must be one that pyarrow knows.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from almacen.llm.word_ids import WordIds, batches_of, packed
from almacen.sources import fs

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
#: Words with stops after a letter, and words of letters; İ is none here, because it ends in a combining dot when folded.
STOPPED = r"[^\x{130}\P{L}][.,]+$"
LETTERS = r"^[^\x{130}\P{L}]+$"


class WordTokenizer:
    """Encodes texts with the tokenizers library, each distinct word once.

    This gives the library's own ids only where a tokenizer drops white space
    and treats the parts between it one by one, which is checked on a sample text.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.ends_word = np.array([(name or "").endswith("</w>") for name in names])
        self.words = WordIds(self._encode_new, keeps_space=False)
        if not self.ends_word.any():
            raise ValueError("the vocabulary does not mark the ends of words")
        sample = "Zwei  Wörter,\n\n don't  split-them é 12345 <|endoftext|> ok"
        whole = self.tokenizer.encode(sample, add_special_tokens=False).ids
        if whole != self.encode(pa.array([sample]))[0].tolist():
            raise ValueError("the tokenizer does not encode words one by one")

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        stopped = pc.match_substring_regex(words, STOPPED)
        letters = pc.match_substring_regex(words, LETTERS)
        others = words.filter(pc.invert(pc.or_(stopped, letters))).to_pylist()
        kinds = [
            (stopped, self._from_parts(words.filter(stopped))),
            (letters, self._joined(words.filter(letters))),
            (pc.invert(pc.or_(stopped, letters)), packed(x.ids for x in self._encoded(others))),
        ]
        sizes = np.zeros(len(words), dtype=np.int64)
        masks = [mask.to_numpy(zero_copy_only=False) for mask, _ in kinds]
        for mask, (_, (_, some)) in zip(masks, kinds, strict=True):
            sizes[mask] = some
        out = np.zeros(sizes.sum(), dtype=np.int32)
        for mask, (_, (ids, _)) in zip(masks, kinds, strict=True):
            out[np.repeat(mask, sizes)] = ids
        return out, sizes

    def _encoded(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _from_parts(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Stops after a word's last letter are tokens of their own, so the rest of the word is often known."""
        if not len(words):
            return packed([])
        parts = pa.concat_arrays([pc.utf8_rtrim(words, ".,"), pc.replace_substring_regex(words, r"(?s)^.*?([.,]*)$", r"\1")])
        coded = parts.dictionary_encode()
        place = self.words.places(coded.dictionary)[coded.indices.to_numpy()]
        ids, sizes = self.words.gather(place.reshape(2, -1).T.ravel())
        return ids, sizes.reshape(-1, 2).sum(axis=1)

    def _joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words of letters go to the library as one text; the tokens that end a word part their ids again."""
        if not len(words):
            return packed([])
        ids = np.array(self._encoded([" ".join(words.to_pylist())])[0].ids, dtype=np.int32)
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's begin."""
        # A marker such as <|endoftext|> is a special token only in its own case.
        marked = pc.match_substring(texts, "<|")
        return self.words.encode(pc.replace_substring(pc.if_else(marked, texts, pc.ascii_lower(texts)), "\n", " "))


@lru_cache(2)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def encode_words(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_bytes: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id`` and ``ids``: the ids of every whole text and ``end_id``, as packed bytes.

    Each id takes ``id_bytes`` bytes, 2 or 4.  A null text counts as empty.
    The texts are sorted before they are encoded: each partition holds a range
    of ids in ascending order, null first, and rows of one id by their text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    kind = np.dtype(f"u{id_bytes}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        if max(end_id, tokenizer.tokenizer.get_vocab_size() - 1) >= 1 << 8 * id_bytes:
            raise ValueError(f"the vocabulary does not fit in {id_bytes} bytes")
        for batch in batches:
            for row, texts in batches_of(batch.column(1)):
                ids, bounds = tokenizer.encode(texts)
                # The end id follows the last id of every text.
                ended = np.insert(ids, bounds[1:], end_id).astype(kind).tobytes()
                offsets = (bounds + np.arange(len(bounds))) * id_bytes
                packed = pa.Array.from_buffers(
                    pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ended)]
                )
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), packed.cast(pa.binary())], ["id", "ids"])

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(n, "id").sortWithinPartitions("id", "text")
    return ordered.mapInArrow(encode, "id long, ids binary")


class SequenceWriter:
    """Writes a stream of ids to one Arrow file."""

    def __init__(self, sink, kind: pa.DataType, length: int) -> None:
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file, self.length = pa.ipc.new_file(sink, self.schema), length
        self.waiting: list[np.ndarray] = []
        self.count = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.count += len(ids)
        full = self.length * SEQUENCES_PER_BATCH
        if self.count >= full:
            joined = np.concatenate(self.waiting)
            for i in range(0, len(joined) - full + 1, full):
                self._write(joined[i : i + full], full)
            self.waiting = [joined[len(joined) // full * full :]]
            self.count = len(self.waiting[0])

    def _write(self, ids: np.ndarray, filled: int) -> None:
        mask = pa.array(np.arange(len(ids)) < filled)
        columns = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(ids), mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.count:
            joined = np.concatenate(self.waiting)
            self._write(np.pad(joined, (0, -len(joined) % self.length)), len(joined))
        self.file.close()


class SequenceReader:
    """Random access to the sequences and the ids of one Arrow file, without copies where it is mapped."""

    def __init__(self, uri: str) -> None:
        system, path = pafs.FileSystem.from_uri(uri)
        local = isinstance(system, pafs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """The ids and the mask of sequence ``i``."""
        batch = self.file.get_batch(i // SEQUENCES_PER_BATCH)
        row = i % SEQUENCES_PER_BATCH
        return batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file."""
        full, parts = self.length * SEQUENCES_PER_BATCH, []
        while count:
            held = self.file.get_batch(start // full).column(0).flatten().to_numpy()
            part = held[start % full : start % full + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return np.concatenate(parts) if len(parts) > 1 else parts[0] if parts else np.zeros(0, np.uint16)


def write_token_files(
    encoded: DataFrame, folder: str, sequence_length: int = SEQUENCE_LENGTH, id_bytes: int = 2
) -> None:
    """Write the packed ``ids`` of :func:`encode_words` to new files in ``folder``, in the order it gives them.

    ``id_bytes`` is the width of the packed ids.  Each range of documents
    becomes one file, written while its texts are encoded.  A task that runs again writes a file
    of another name, and only files that the index names count.  Null ids
    come first; rows with equal ids follow each other.
    """
    kind = np.dtype(f"u{id_bytes}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = stream = None
        at, part = 0, TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if writer is None:
                system, path = pafs.FileSystem.from_uri(folder)
                system.create_dir(path)
                stream = system.open_output_stream(f"{path}/{name}")
                writer = SequenceWriter(stream, pa.from_numpy_dtype(kind), sequence_length)
            starts = []
            for ids in batch.column(1):
                found = np.frombuffer(ids.as_buffer(), dtype=kind)
                starts.append((at, len(found)))
                writer.add(found)
                at += len(found)
            offsets, counts = zip(*starts, strict=True) if starts else ((), ())
            n = len(starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * n, pa.int32()), pa.array([name] * n, pa.string()),
                 pa.array(offsets, pa.int64()), pa.array(counts, pa.int64())],
                ["id", "part", "file", "offset", "n_tokens"],
            )
        if writer is not None:
            writer.close()
            stream.close()

    index = encoded.mapInArrow(write, "id long, part int, file string, offset long, n_tokens long")
    index.write.parquet(fs.join(folder, "index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, from the files.

    The checksum is that of the ids as little-endian 32-bit integers.
    """
    index = spark.read.parquet(fs.join(folder, "index"))
    # One row per file, so this order needs no more than one small task.
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = reader = None
        for batch in batches:
            sums = []
            for file, offset, count in zip(batch["file"], batch["offset"], batch["n_tokens"], strict=True):
                if file != name:
                    name, reader = file, SequenceReader(f"{folder}/{file}")
                sums.append(zlib.crc32(reader.ids(offset, count).astype("<u4").tobytes()))
            yield pd.DataFrame({"id": batch["id"], "start": batch["before"] + batch["offset"], "n_tokens": batch["n_tokens"], "ids_crc32": sums})

    placed = index.join(F.broadcast(starts), "file").select("id", "file", "offset", "n_tokens", "before")
    return placed.mapInPandas(check, "id long, start long, n_tokens long, ids_crc32 long")
