"""Byte-level BPE: encode texts to token ids and ids back to text.

A text is split into pre-tokens; in each, the neighbouring pair of symbols
with the lowest merge rank is joined until no pair has a rank.  A priority
queue holds the pairs, a doubly linked list the symbols, and entries that an
earlier merge made stale are skipped.  Decoding concatenates the vocabulary's
strings.  The vocabulary is a tokenizer file that the caller names; every
executor gets its content with the task, so the file need only exist where
the job starts.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from dbpulse.session import ship_package

#: Pre-tokens: contractions, words, numbers and other signs with a blank before them, then white space.
#: L, N and S stand for letters, numbers and white space inside a character class.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^SLN]+|[S]+(?![^S])|[S]+"


def _splitter(module, letters: str, numbers: str, blanks: str):
    classes = {"L": letters, "N": numbers, "S": blanks}
    return module.compile(re.sub("[LNS]", lambda m: classes[m[0]], SPLIT)).findall


split_any = _splitter(regex, r"\p{L}", r"\p{N}", r"\s")
#: The same rule for texts within Latin-1, with the classes written out: the standard module is twice as fast.
split_latin = _splitter(re, "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0")


def pre_tokens(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return split_any(text)
    return split_latin(text)


#: Encoded pre-tokens a task remembers; the memory is emptied when full and fills again.
REMEMBERED = 500_000

#: Bits for a token id and for a place in a pre-token; NO_ID marks a symbol that a merge took or the end.
ID_BITS, PLACE_BITS = 24, 32
IDS, PLACES = (1 << ID_BITS) - 1, (1 << PLACE_BITS) - 1
NO_ID = IDS


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary's strings.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class _Known(dict):
    """Ids of pre-tokens as the bytes of an int array; what is asked for the first time gets encoded."""

    def __init__(self, merge: Callable[[str], list[int]]):
        super().__init__()
        self.merge = merge

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.merge(piece)).tobytes()
        if len(piece) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder over the content of one tokenizer file (JSON with vocabulary and merges)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        vocab = self.vocab
        #: Both ids of a pair in one number -> rank and joined id in one number
        self.merges = {vocab[a] << ID_BITS | vocab[b]: rank << ID_BITS | vocab[a + b]
                       for rank, (a, b) in enumerate(merges)}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile("|".join(map(regex.escape, longest_first))) if self.added else None
        letters = byte_letters()
        self.byte_ids = [vocab[c] for c in letters]
        byte_of = {c: b for b, c in enumerate(letters)}
        self.strings = {i: bytes(map(byte_of.__getitem__, s)) for s, i in vocab.items()}
        self.strings |= {i: s.encode() for s, i in self.added.items()}
        self.known = _Known(self._merge)

    def _merge(self, piece: str) -> list[int]:
        byte_ids, ranked = self.byte_ids, self.merges.get
        ids = [byte_ids[b] for b in piece.encode("utf-8", "replace")]
        end = len(ids)
        # An entry of the queue is rank, joined id and place of the left symbol in one number: lowest rank first, then
        # leftmost.
        queue = [found << PLACE_BITS | i for i in range(end - 1)
                 if (found := ranked(ids[i] << ID_BITS | ids[i + 1])) is not None]
        if not queue:
            return ids
        heapify(queue)
        before, after = list(range(-1, end)), list(range(1, end + 1))
        ids.append(NO_ID)
        while queue:
            entry = heappop(queue)
            left = entry & PLACES
            right = after[left]
            if ranked(ids[left] << ID_BITS | ids[right]) != entry >> PLACE_BITS:
                continue  # stale: an earlier merge took one of the two
            ids[left] = joined = entry >> PLACE_BITS & IDS
            ids[right] = NO_ID
            after[left] = follower = after[right]
            before[follower] = left
            if (found := ranked(joined << ID_BITS | ids[follower])) is not None:
                heappush(queue, found << PLACE_BITS | left)
            leader = before[left]
            if leader >= 0 and (found := ranked(ids[leader] << ID_BITS | joined)) is not None:
                heappush(queue, found << PLACE_BITS | leader)
        return [i for i in ids if i != NO_ID]

    def _encode_plain(self, text: str, out: array) -> None:
        out.frombytes(b"".join(map(self.known.__getitem__, pre_tokens(text))))

    def encode(self, text: str, out: array) -> None:
        """Append the ids of ``text`` to ``out``; an added token's string becomes its id."""
        start = 0
        for hit in self.added_pattern.finditer(text) if self.added_pattern else ():
            self._encode_plain(text[start:hit.start()], out)
            out.append(self.added[hit[0]])
            start = hit.end()
        self._encode_plain(text[start:] if start else text, out)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _codec(content: str) -> BytePairCodec:
    return BytePairCodec(content)


class Tokenizer:
    """BPE over DataFrame columns.

    ``encode(column)`` gives the ids (array<int>), ``decode(column)`` the text
    of such an array.  A null text gives null, an empty one no ids.  Ids that
    the vocabulary lacks fail the job; bytes that form no UTF-8 decode to
    U+FFFD.
    """

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        with open(path, encoding="utf-8") as file:
            shared = spark.sparkContext.broadcast(file.read())

        def encode(texts: pa.Array) -> pa.Array:
            codec, ids, offsets = _codec(shared.value), array("i"), array("i", [0])
            for text in texts:
                if text.is_valid:
                    codec.encode(text.as_py(), ids)
                offsets.append(len(ids))
            return pa.ListArray.from_arrays(pa.array(np.frombuffer(offsets, np.int32)),
                                            pa.array(np.frombuffer(ids, np.int32)), mask=texts.is_null())

        def decode(arrays: pa.Array) -> pa.Array:
            codec = _codec(shared.value)
            return pa.array([codec.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in arrays], pa.string())

        self._encode = F.arrow_udf(encode, ArrayType(IntegerType()))
        self._decode = F.arrow_udf(decode, StringType())

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)


def encoding_report(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """One row per document: doc_id, n_tokens and SHA-256 digests of its ids and of the text they decode to.

    ``ids_sha256`` is taken over the decimal ids joined by commas.  A null
    text counts as empty.
    """
    encoded = docs.select("doc_id", tokenizer.encode(F.coalesce("text", F.lit(""))).alias("ids"))
    decoded = encoded.withColumn("decoded", tokenizer.decode(F.col("ids")))
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
