"""Token ids in binary shards, compressed by Re-Pair and readable at random.

Documents are encoded in ascending order of their ids and written to shards.
Within a shard, frequent pairs of neighbouring ids are replaced by new symbols,
and pairs of those again, until little is gained. The rules and the length of
every symbol's expansion are stored with the shard, so any document can be
expanded without the others. Symbols are below 65,536 where the vocabulary
allows and then take two bytes each.

A shard file holds, after an eight-byte mark and the length of a JSON header,
the arrays that the header lists: document ids, symbols and ids per document,
the rules' left and right symbols, expansion lengths, and the symbols.

Defined cases: a null or empty text has the end id alone. Rows that repeat an
id follow each other in the order of their texts; a null id comes first. Extra
columns are ignored. An empty table gives no shards.
"""

from __future__ import annotations

import functools
import json
import os
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ticketlens.llm.bpe import byte_symbols, tokenizer_path
from ticketlens.llm.shared_files import new_folder, whole_file
from ticketlens.llm.texts import read_documents, words
from ticketlens.sources.storage import materialize, open_system

MARK = b"TOKPAIR1"
END_ID = 2
#: Ids after which a shard is closed.
SHARD_IDS = 4_000_000
#: A pair is replaced when it occurs at least this often; rounds end when one saves less than this share.
LEAST_COUNT, LEAST_GAIN, MOST_ROUNDS = 6, 0.01, 12
SLOT_BITS = 21
#: Distinct words a worker remembers before it starts afresh, about 200 bytes each.
REMEMBERED_WORDS = 1_000_000
PUNCTUATION = string.punctuation.encode()
#: Letters of the Latin blocks.
LATIN = [chr(c) for c in range(0x250) if chr(c).isalpha()]
MANIFEST = "file string, documents long, ids long"
DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long, file string"


class WordIds(dict):
    """Packed ids of words, from the tokenizers library. White space always separates its words.

    Most words are Latin letters with some punctuation behind them. Where the
    tokenizer parts the two, drops case and spells bytes as symbols, the letters
    go straight to its model, which is three times as fast as the whole library
    call. Which letters allow that is found out by comparing both ways.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already fills the cores
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.model = self.tokenizer.model
        self.letter_runs: dict[str, bytes] = {}
        symbols = byte_symbols()
        self.spelling = {ord(c): "".join(symbols[b] for b in c.lower().encode()) for c in LATIN}
        added = self.tokenizer.get_added_tokens_decoder().values()
        apart = all(not t.content[:1].isalpha() for t in added) and all(
            self._ids(["b" + mark]) == [b"".join(self._ids(["b", mark]))] for mark in string.punctuation)
        whole = self._ids([f"{c}b{c}" for c in LATIN])
        self.letters = {c for c, ids in zip(LATIN, whole) if apart and self._letter_ids(f"{c}b{c}") == ids}
        self.plain_letters = self.letters.issuperset(string.ascii_letters)

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _letter_ids(self, letters: str) -> bytes:
        return self._spelled_ids(letters.translate(self.spelling))

    def _spelled_ids(self, spelled: str) -> bytes:
        if spelled not in self.letter_runs:
            self.letter_runs[spelled] = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return self.letter_runs[spelled]

    def __missing__(self, word: bytes) -> bytes:
        """Encode and remember a new word."""
        stem = word.rstrip(PUNCTUATION)
        if self.plain_letters and stem.isalpha():  # of bytes: ASCII letters only, which spell themselves
            ids = self._spelled_ids(stem.lower().decode())
        else:
            letters = stem.decode("utf-8", "replace")
            ids = self._letter_ids(letters) if letters and self.letters.issuperset(letters) else None
        if ids is None:
            ids = self._ids([word.decode("utf-8", "replace")])[0]
        elif len(stem) < len(word):
            ids += self[word[len(stem):]]
        self[word] = ids
        return ids

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """Ids of every text, the end id last."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.letter_runs.clear()
        last = np.array([end_id], np.uint32).tobytes()
        return [np.frombuffer(b"".join(map(self.__getitem__, words(t))) + last, np.uint32) for t in texts]


@functools.lru_cache(maxsize=2)
def load_words(path: str) -> WordIds:
    return WordIds(path)


def compress(ids: np.ndarray, starts: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, where each document's symbols start, and the rules as (left, right) rows.

    Every round counts pairs in hashed slots, gives each frequent slot's pair a
    new symbol and replaces it wherever no more frequent pair overlaps it.
    """
    symbols, rules = ids.astype(np.uint32), []
    most = (1 << 16 if vocabulary < 1 << 16 else 1 << 31) - vocabulary
    for _ in range(MOST_ROUNDS):
        if len(symbols) < 2 or len(rules) >= most:
            break
        left, right = symbols[:-1], symbols[1:]
        slots = ((left * np.uint32(0x9E3779B1)) ^ (right * np.uint32(0x85EBCA77))) >> np.uint32(32 - SLOT_BITS)
        slots = slots.astype(np.intp)
        slots[starts[1:] - 1] = 0  # no pair spans two documents; slot 0 is never used
        counts = np.bincount(slots, minlength=1 << SLOT_BITS)
        counts[0] = 0
        chosen = np.flatnonzero(counts >= LEAST_COUNT)
        room = most - len(rules)
        # Leave symbols for later rounds, whose pairs are longer.
        share = max(256, room // 3)
        if len(chosen) > share:
            chosen = chosen[np.argpartition(counts[chosen], -share)[-share:]]
        chosen = chosen[:room]
        if not len(chosen):
            break
        symbol_of = np.zeros(1 << SLOT_BITS, np.uint32)
        symbol_of[chosen] = np.arange(len(chosen), dtype=np.uint32) + vocabulary + len(rules)
        at = np.flatnonzero((symbol_of > 0)[slots])
        holder = np.zeros(1 << SLOT_BITS, np.int64)
        holder[slots[at[::-1]]] = at[::-1]  # a slot stands for the first pair in it
        first = holder[slots[at]]
        at = at[(left[at] == left[first]) & (right[at] == right[first])]
        weight = np.zeros(len(symbols) + 2, np.int64)
        weight[at + 1] = (counts[slots[at]] << SLOT_BITS) + slots[at]  # the slot decides between equal counts
        at = at[(weight[at + 1] >= weight[at]) & (weight[at + 1] >= weight[at + 2])]
        # What still overlaps is one id repeated: every other pair of such a run is replaced.
        fresh = np.diff(at, prepend=-2) != 1
        at = at[(at - np.maximum.accumulate(np.where(fresh, at, 0))) % 2 == 0]
        rules += list(zip(left[holder[chosen]].tolist(), right[holder[chosen]].tolist()))
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        changed = symbols.copy()
        changed[at] = symbol_of[slots[at]]
        starts = starts - np.searchsorted(at + 1, starts)
        gain = len(at) / len(symbols)
        symbols = changed[stay]
        if gain < LEAST_GAIN:
            break
    return symbols, starts, np.array(rules, np.uint32).reshape(-1, 2)


def expand(shard: dict[str, np.ndarray], vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a shard, and where each document's ids end."""
    table = [i.tobytes() for i in np.arange(vocabulary, dtype=np.uint32)]
    for left, right in shard["rules"].reshape(-1, 2).tolist():
        table.append(table[left] + table[right])
    sizes = np.concatenate([np.ones(vocabulary, np.int32), shard["expansion_lengths"].astype(np.int32)])
    begins = np.cumsum(sizes, dtype=np.int32) - sizes
    symbols = shard["symbols"]
    lengths = sizes[symbols]
    ends = np.cumsum(lengths, dtype=np.int32)
    # Each symbol's ids are copied from where they stand in the joined table.
    at = np.repeat(begins[symbols] - (ends - lengths), lengths)
    at += np.arange(len(at), dtype=np.int32)
    return np.frombuffer(b"".join(table), np.uint32)[at], ends[np.cumsum(shard["symbol_counts"], dtype=np.int64) - 1]


def write_shard(out, doc_ids: list[int | None], texts: list[np.ndarray], vocabulary: int) -> None:
    """Write the documents' ids as one shard."""
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    symbols, starts, rules = compress(np.concatenate(texts), starts, vocabulary)
    sizes = np.ones(vocabulary + len(rules), np.uint32)
    for i, (left, right) in enumerate(rules.tolist(), vocabulary):
        sizes[i] = sizes[left] + sizes[right]
    width = np.uint16 if len(sizes) <= 1 << 16 else np.uint32
    parts = {"doc_ids": np.array([d or 0 for d in doc_ids], np.int64),
             "null_ids": np.array([d is None for d in doc_ids], np.uint8),
             "symbol_counts": np.diff(np.append(starts, len(symbols))).astype(np.uint32),
             "id_counts": lengths.astype(np.uint32), "rules": rules.astype(width).ravel(),
             "expansion_lengths": sizes[vocabulary:], "symbols": symbols.astype(width)}
    head = json.dumps({"vocabulary": vocabulary, "arrays": [[k, v.dtype.str, len(v)] for k, v in parts.items()]})
    out.write(MARK + len(head).to_bytes(4, "little") + head.encode())
    for values in parts.values():
        out.write(values.tobytes())


def read_shard(stream) -> tuple[dict[str, np.ndarray], int]:
    """The arrays of a shard and the size of its vocabulary."""
    if stream.read(8) != MARK:
        raise ValueError("not a shard of token ids")
    head = json.loads(stream.read(int.from_bytes(stream.read(4), "little")))
    return ({name: np.frombuffer(stream.read(np.dtype(kind).itemsize * n), kind) for name, kind, n in head["arrays"]},
            head["vocabulary"])


def read_document(stream, number: int) -> np.ndarray:
    """Ids of one document of a shard, expanding its own symbols only."""
    shard, vocabulary = read_shard(stream)
    start = int(shard["symbol_counts"][:number].sum())
    rules, found = shard["rules"].reshape(-1, 2).tolist(), []
    waiting = shard["symbols"][start:start + int(shard["symbol_counts"][number])][::-1].tolist()
    while waiting:
        symbol = waiting.pop()
        if symbol < vocabulary:
            found.append(symbol)
        else:
            waiting += rules[symbol - vocabulary][::-1]
    return np.array(found, np.uint32)


def write_tokens(documents: DataFrame, folder: str, path: str | None = None, end_id: int = END_ID,
                 shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode and write all documents below ``folder``; returns the manifest of complete shards."""
    path = path or tokenizer_path()
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST))
    ordered = (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .select("doc_id", "text", F.spark_partition_id().alias("part")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_words(path)
        doc_ids, texts, held, number, part = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            name = f"tokens-{part:06d}-{number:06d}.ids"
            with whole_file(folder, name) as out:
                write_shard(out, doc_ids, texts, encoder.size)
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip((name, len(doc_ids), held), schema)], schema=schema)

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                part = rows.column(2)[0].as_py()
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist(), end_id)):
                    doc_ids.append(doc_id)
                    texts.append(ids)
                    held += len(ids)
                    if held >= shard_ids:
                        yield close()
                        doc_ids, texts, held, number = [], [], 0, number + 1
        if doc_ids:
            yield close()

    return materialize(ordered.mapInArrow(write, MANIFEST))


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """For every document in the shards: where its ids start, how many they are, and their checksum."""
    schema = to_arrow_schema(StructType.fromDDL(DOCUMENT))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # The manifest has a row for millions of ids.
    files = manifest.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_system(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            with system.open_input_stream(f"{path}/{row['file']}") as stream:
                shard, vocabulary = read_shard(stream)
            ids, ends = expand(shard, vocabulary)
            counts = shard["id_counts"].astype(np.int64)
            if not np.array_equal(ends, np.cumsum(counts)):
                raise ValueError(f"{row['file']} is damaged")
            sums = [zlib.crc32(ids[end - n:end]) for end, n in zip(ends.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard["doc_ids"], mask=shard["null_ids"].astype(bool)),
                 pa.array(row["start"] + np.cumsum(counts) - counts), pa.array(counts), pa.array(sums, pa.int64()),
                 pa.array([row["file"]] * len(sums), pa.string())], schema=schema)

    return files.repartition(max(1, manifest.count())).mapInArrow(read, DOCUMENT)


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards, then list the documents from the shards."""
    folder = new_folder(spark, "tokens")
    documents = read_tokens(write_tokens(read_documents(spark, tables_dir), folder), folder)
    return documents.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))
