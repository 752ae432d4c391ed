"""Byte-level BPE encoding and decoding with a public rank file.

Tokens lie in a trie, with bytes mapped to characters. The encoder takes the longest token at each place of
a piece of text and steps back to a shorter one when two neighbours could not stand side by side in the
result of the merges, which is remembered for each pair. That gives exactly what merging pair by
pair gives, in time linear in the text.
"""

from __future__ import annotations

import base64
import os
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.llm import texts

#: How the public rank files expect a text to be split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces and pairs remembered since the last change of generation, and as many from the one before.
REMEMBERED = 200_000
#: Bytes of text that are encoded before their ids are handed on (a single longer text is taken whole).
BATCH_BYTES = 4 << 20
#: Rank of what is no token.
NEVER = 1 << 40
#: Ids turned into bytes in one step.
DECODE_STEP = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Pieces(dict):
    """Ids, packed as 32-bit integers, of each piece of text asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.before, self.pairs, self.pairs_before = ranks, {}, {}, {}
        self.automaton, self.halves = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), {}
        # others are never the result of merges
        self.own = {token: rank for token, rank in ranks.items() if len(token) == 1 or self.merges_to(token)}
        self.widest = max(map(len, self.own))
        for token in self.own:
            self.automaton.add_word(token.decode("latin-1"))

    def merges_to(self, token: bytes) -> bool:
        """Whether merging the neighbours of least rank makes one token of its bytes; keeps the last two parts."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank == NEVER:
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        self.halves[token] = parts
        return True

    def apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of two tokens never joins them across their border.

        Goes back in time through the parts that touch the border. Two such parts would have been joined if
        their merge came before those that swallowed them; of equal merges the leftmost comes first.
        """
        ranks, left_ends, right_ends = self.ranks, NEVER, NEVER
        while True:
            joined = ranks.get(left + right, NEVER)
            if joined < left_ends and joined < NEVER and joined <= right_ends:
                return False
            born_left, born_right = (ranks[x] if len(x) > 1 else -1 for x in (left, right))
            if born_left < 0 and born_right < 0:
                return True
            if born_left > born_right:
                left, left_ends = self.halves[left][1], born_left
            else:
                right, right_ends = self.halves[right][0], born_right

    def fit(self, left: bytes, right: bytes) -> bool:
        pair = left, right
        known = self.pairs.get(pair)
        if known is None:
            known = self.pairs_before.get(pair)
            if len(self.pairs) >= REMEMBERED:
                self.pairs_before, self.pairs = self.pairs, {}
            self.pairs[pair] = known = self.apart(left, right) if known is None else known
        return known

    def encode(self, text: bytes) -> list[int]:
        if text in self.ranks:
            return [self.ranks[text]]
        plain, own, longest = text.decode("latin-1"), self.own, self.automaton.longest_prefix
        taken, dead, place, size = [], set(), 0, longest(plain)
        while place < len(text):
            while size:
                token = text[place:place + size]
                if token in own and place + size not in dead and (not taken or self.fit(taken[-1], token)):
                    break
                size -= 1
            if size:
                taken.append(token)
                place += size
                size = longest(plain[place:place + self.widest])
            else:
                dead.add(place)
                size = len(taken.pop())
                place -= size
                size -= 1
        return [own[token] for token in taken]

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        if len(self) >= REMEMBERED:
            self.before = dict(self)
            self.clear()
        if ids is None:
            ids = array("i", self.encode(piece.encode("utf-8", "surrogatepass"))).tobytes()
        self[piece] = ids
        return ids


class Encoder:
    """Turns text columns into arrays of token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces, self.split = Pieces(ranks), regex.compile(SPLIT)

    def __call__(self, column: pa.Array) -> pa.Array:
        found = [b"".join(map(self.pieces.__getitem__, self.split.findall(x))) if x else b"" for x in column.to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


class Decoder:
    """Turns arrays of token ids into the bytes that they stand for."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.size = np.array([len(t) for t in tokens])
        self.start, self.held = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def __call__(self, column: pa.Array) -> pa.Array:
        counts, values, found = np.asarray(column.value_lengths().fill_null(0)), np.asarray(column.flatten()), []
        for i in range(0, len(values), DECODE_STEP):
            some = values[i:i + DECODE_STEP]
            n = self.size[some]
            found.append(self.held[np.repeat(self.start[some] - np.cumsum(n) + n, n) + np.arange(n.sum())])
        at = np.append(0, np.cumsum(self.size[values]))[np.append(0, np.cumsum(counts))]
        data = np.concatenate(found) if found else np.zeros(0, dtype=np.uint8)
        return pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])


def _slices(batch: pa.RecordBatch, place: int):
    """The batch in runs of rows with a bounded size of text."""
    _, offsets = texts.buffer_of(batch.column(place))
    first = 0
    while first < len(batch):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BATCH_BYTES, side="right")) - 1)
        yield batch.slice(first, end - first)
        first = end


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the array of token ids of each whole text; null and empty texts have none.

    Special tokens are ordinary text. All columns and rows stay, repeated ones too; a column named like
    ``ids`` is replaced. An empty table stays empty. The longest run of one kind of characters must fit into
    memory with its tokens.
    """
    docs = docs.drop(ids)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the rank file, whatever the data
    place = docs.columns.index(text)

    def encoded(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            for some in _slices(batch, place):
                yield pa.RecordBatch.from_arrays([*some.columns, encoder(some.column(place))], names=[*some.schema.names, ids])

    return docs.mapInArrow(encoded, T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for; a null array gives none."""
    encoded = encoded.drop(out)
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    place = encoded.columns.index(ids)

    def decoded(batches):
        decoder = Decoder(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decoder(batch.column(place))], names=[*batch.schema.names, out])

    return encoded.mapInArrow(decoded, T.StructType([*encoded.schema.fields, T.StructField(out, T.BinaryType())]))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", with_bytes: bool = True) -> DataFrame:
    """Replace the text by its token ``ids``, whether they decode to exactly that text (``exact``) and, if asked for,
    the bytes they decode to (``decoded``), in one step of each task.

    As ``encode`` then ``decode``, without the text travelling between them.
    """
    docs = docs.drop("ids", "decoded", "exact")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    place = docs.columns.index(text)

    def both(batches):
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        for batch in batches:
            for some in _slices(batch, place):
                ids = encoder(some.column(place))
                decoded, own = decoder(ids), some.column(place).cast(pa.binary()).fill_null(b"")
                rest = some.select([c for c in some.schema.names if c != text])
                yield pa.RecordBatch.from_arrays([*rest.columns, ids, pc.equal(decoded, own), *[decoded] * with_bytes], names=[*rest.schema.names, *added])

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("exact", T.BooleanType()), T.StructField("decoded", T.BinaryType())]
    fields = fields[:2 + with_bytes]
    added = [f.name for f in fields]
    return docs.mapInArrow(both, T.StructType([*docs.drop(text).schema.fields, *fields]))


def ranks_of(folder: str | None = None) -> dict[bytes, int]:
    """The ranks of the multilingual vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the bytes they decode to."""
    found = round_trip(docs.select("doc_id", "text"), ranks)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and their round trip, as digests."""
    return digests(texts.documents(spark, folder), ranks_of())
