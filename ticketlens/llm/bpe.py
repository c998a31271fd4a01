"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word exactly one token can be the last of the prefix's
encoding. It is found among the vocabulary entries that end there (an
automaton over the vocabulary yields them) by asking whether it may stand next
to the last token of the prefix before it: two tokens are compatible when no
merge across their border would have come before the merges that made them.
Following the stored last tokens back from the word's end gives the ids that
repeated merging gives, in time linear in the word's length for a given
vocabulary.

The tokenizer file is a ``tokenizers`` JSON file of the kind with word ends:
text is NFC-normalised and lower-cased, white space is dropped, and words are
split by the file's pattern. Its added tokens are recognised in the text.

Defined cases: null and empty texts and texts of white space have no ids and
decode to an empty text. Repeated rows each get a row. Extra columns are
ignored.
"""

from __future__ import annotations

import functools
import hashlib
import json
import math
import os
from array import array

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ticketlens.llm.texts import map_slices, read_documents, words

TOKENIZER_FILE = "word_bpe_49k.json"
#: Distinct words and token pairs a worker remembers before it starts afresh.
REMEMBERED_WORDS, REMEMBERED_PAIRS = 600_000, 500_000
#: Stands for the end of a word in the automaton's keys; no vocabulary entry holds it.
WORD_END = "\n"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or one from code point 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)]


class PrefixEncoder(dict):
    """Encodes texts; as a dictionary it keeps the ids of words already seen as packed integers."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        end = model["end_of_word_suffix"]
        if not end or [n["type"] for n in spec["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} is not a byte-pair tokenizer with word ends")
        self.ids = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.added.values()]))
        for token, i in [*self.ids.items(), *self.added.items()]:
            self.tokens[i] = token
        library = Tokenizer.from_file(path)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.symbols = byte_symbols()
        self.end = end
        self.rank = dict.fromkeys(self.ids.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            made = self.ids[left + right]
            pair = self.ids[left], self.ids[right]
            self.rank[made], self.parts[made], self.merged[pair] = rank, pair, rank
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            key = token[:-len(end)] + WORD_END if token.endswith(end) and token != end else token
            self.automaton.add_word(key, (i, len(key)))
        self.automaton.make_automaton()
        self.stand_together: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}
        self.seen_pieces: dict[str, bytes] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens gives these two tokens again.

        The merges that made them are undone from the latest to the earliest.
        A border pair that has a merge of its own, due before the merge just
        undone, would have joined the tokens.
        """
        due = math.inf
        while True:
            if self.merged.get((left, right), math.inf) < due:
                return False
            a, b = self.rank[left], self.rank[right]
            if a < 0 and b < 0:
                return True
            if a > b:
                due, left = a, self.parts[left][1]
            else:  # of equal merges the one further left comes first
                due, right = b + 1, self.parts[right][0]

    def reachable(self, token: int) -> bool:
        """Whether merging a token's own text ends in that token."""
        if token not in self.whole:
            symbols = self._base(token)
            while len(symbols) > 1:
                ranks = [self.merged.get(p, math.inf) for p in zip(symbols, symbols[1:])]
                at = ranks.index(min(ranks))
                if ranks[at] == math.inf:
                    break
                symbols[at:at + 2] = [self.ids[self.tokens[symbols[at]] + self.tokens[symbols[at + 1]]]]
            self.whole[token] = symbols == [token]
        return self.whole[token]

    def _base(self, token: int) -> list[int]:
        if self.rank[token] < 0:
            return [token]
        left, right = self.parts[token]
        return self._base(left) + self._base(right)

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one word, given as byte symbols."""
        text = piece + WORD_END
        last = [-1] * (len(text) + 1)
        before = [0] * (len(text) + 1)
        known = self.stand_together
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                previous = last[start]
                if previous < 0:
                    continue
                pair = previous, token
                fits = known.get(pair)
                if fits is None:
                    fits = known[pair] = self.compatible(previous, token)
                if not fits:
                    continue
            elif not self.reachable(token):
                continue
            last[end], before[end] = token, start
        found, at = [], len(text)
        while at:
            found.append(last[at])
            at = before[at]
        return found[::-1]

    def __missing__(self, word: bytes) -> bytes:
        found = b""
        text = word.decode("utf-8", "replace")
        for part in self.special.split(text) if self.special and self.special.search(text) else [text]:
            if part in self.added:
                found += array("i", [self.added[part]]).tobytes()
                continue
            if part.isascii():
                pieces = [p if p.isalnum() else "".join(map(self.symbols.__getitem__, p.encode())) for p in self.pieces.findall(part.lower())]
            else:  # the library's own tables of letters and cases
                pieces = [p for p, _ in self.split(self.normalize(part))]
            for piece in pieces:
                packed = self.seen_pieces.get(piece)
                if packed is None:
                    packed = self.seen_pieces[piece] = array("i", self.encode_piece(piece)).tobytes()
                found += packed
        self[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.seen_pieces.clear()
        if len(self.stand_together) > REMEMBERED_PAIRS:
            self.stand_together.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, words(text))), "i4")

    def decode(self, ids) -> str:
        """The tokens of the ids, joined by one space; the file names no other decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> PrefixEncoder:
    """One encoder for each worker process and file."""
    return PrefixEncoder(path)


def encode_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids`` of every whole text."""
    path = path or tokenizer_path()

    def run(doc_ids, texts):
        encoder = load_encoder(path)
        return {"doc_id": doc_ids, "ids": [encoder.encode(t) for t in texts]}

    return map_slices(documents.select("doc_id", "text"), run, "doc_id long, ids array<int>")


def round_trip_digests(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Number of ids and SHA-256 digests of the ids and of the text decoded from them."""
    path = path or tokenizer_path()

    def run(doc_ids, texts):
        encoder = load_encoder(path)
        numbers = [str(i) for i in range(len(encoder.tokens))]
        made = {"doc_id": doc_ids, "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for text in texts:
            ids = encoder.encode(text).tolist()
            made["n_tokens"].append(len(ids))
            made["ids_sha256"].append(hashlib.sha256(" ".join(map(numbers.__getitem__, ids)).encode()).hexdigest())
            made["decoded_sha256"].append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
        return made

    return map_slices(documents.select("doc_id", "text"), run,
                      "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the tokenizer file that TOKENIZER_DIR holds."""
    return round_trip_digests(read_documents(spark, tables_dir))
