"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Among all ways to cut a byte string into tokens, exactly one is what merging by
rank produces, and any of its prefixes is encoded in exactly one way as well.
So it is enough to remember, for every prefix, the last token of its encoding:
a token may end a prefix if it fits the last token of what precedes it, that is,
if merging would leave the border between the two alone.  Bytes can be appended
without touching earlier entries, and after an edit only the entries near it
are computed again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from quarry.llm import batches
from quarry.sources.tables import table_path

#: How text is cut before merging, as the rank files' vocabularies expect it.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
                 r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 100_000
PART_CHARS = 1 << 20
NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


class Vocabulary:
    """Ranks, and for every token the two tokens that it is merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.base = max(self.tokens, default=0) + 1
        self._fits: dict[int, bool] = {}  # by left * base + right
        self._edges: tuple[dict, dict] = ({}, {})
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            self.parts[rank] = self._halves(token, rank) if len(token) > 1 else (rank, rank)
        self.length = {rank: len(token) for token, rank in ranks.items()}
        #: Finds all tokens that end at a byte.  Those that merging can't make
        #: stand for whole pieces only and are left out.
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if self.parts[rank]:
                self.endings.add_word(token.decode("latin-1"), rank)
        self.endings.make_automaton()

    def _halves(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The pair whose merge makes ``token``; None if merging never makes it."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut], NEVER), self.ranks.get(token[cut:], NEVER)
            if left < rank and right < rank and self.parts[left] and self.parts[right] \
                    and self.fits(left, right, rank):
                return left, right
        return None

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens at a side of ``token`` while it is merged, with the rank that ends each."""
        known = self._edges[side].get(token)
        if known is None:
            below = []
            if len(self.tokens[token]) > 1:
                below = self._edge(self.parts[token][side], side)
                below = [*below[:-1], (below[-1][0], token)]
            known = self._edges[side][token] = [*below, (token, NEVER)]
        return known

    def fits(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether merging (by ranks under ``before``) leaves both tokens whole side by side."""
        lefts, rights, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            merged = self.ranks.get(self.tokens[a] + self.tokens[b], NEVER)
            if merged < before and merged < a_ends and merged <= b_ends:
                return False  # among equal ranks the leftmost pair is merged first
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def extend(self, data: bytes, last: list[int], end: int) -> None:
        """Add the last tokens of the prefixes of ``data`` up to ``end`` to ``last``.

        Of the tokens that end there, exactly one fits.
        """
        first = len(last)  # the next prefix to end
        begin = max(0, first - self.longest)
        fits, length, base = self._fits, self.length, self.base
        for at, token in self.endings.iter(data[begin:end].decode("latin-1")):
            stop = begin + at + 1
            if stop < first:
                continue
            start = stop - length[token]
            if start > 0:
                pair = last[start] * base + token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self.fits(last[start], token)
                if not fit:
                    continue
            elif start < 0:
                continue
            last.append(token)
            first = stop + 1
        if first <= end:
            raise ValueError("the vocabulary lacks a byte of the text")


    def walk_back(self, last: list[int]) -> list[int]:
        """The tokens of the longest prefix that ``last`` covers."""
        length, out, end = self.length, [], len(last) - 1
        while end > 0:
            token = last[end]
            out.append(token)
            end -= length[token]
        out.reverse()
        return out


class PrefixEncoding:
    """The encoding of a byte string that can grow and be edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = [-1]  # the last token of every prefix
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        self.vocabulary.extend(self.data, self.last, len(self.data))

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` for bytes start..end; returns how many entries were computed.

        Entries after the edit are kept from where as many of them as the
        longest token has bytes have come out unchanged.
        """
        kept = self.last[end + 1:]
        self.data = self.data[:start] + data + self.data[end:]
        self.last = self.last[:start + 1]
        same = done = 0
        while len(self.last) <= len(self.data):
            at = len(self.last)
            self.vocabulary.extend(self.data, self.last, at)
            done += 1
            old = at - (start + len(data)) - 1
            same = same + 1 if old >= 0 and kept[old] == self.last[at] else 0
            if same >= self.vocabulary.longest:
                self.last += kept[old + 1:]
        return done

    def tokens(self) -> list[int]:
        return self.vocabulary.walk_back(self.last)


class PieceTokens(dict):
    """Token ids of pieces of text, as little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        if whole is None:
            last = [-1]
            self.vocabulary.extend(data, last, len(data))
            ids = self.vocabulary.walk_back(last)
        else:
            ids = [whole]
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = found
        return found


class TextEncoder:
    """Encodes whole texts, piece by piece, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self.pieces = PieceTokens(self.vocabulary)
        self.pattern = regex.compile(pattern)
        self.border = regex.compile(r"(?<=\p{L}) (?=\p{L})")

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers.

        Long texts are cut in parts at a single space between letters, where
        the pattern always begins a new piece.
        """
        out, start = [], 0
        while start < len(text):
            border = self.border.search(text, start + PART_CHARS) if len(text) - start > PART_CHARS else None
            end = border.start() if border else len(text)
            out.append(b"".join(map(self.pieces.__getitem__, self.pattern.findall(text[start:end]))))
            start = end
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[bytes, TextEncoder] = {}


def encoder_for(ranks: dict[bytes, int], key: bytes) -> TextEncoder:
    """One encoder per Python worker and vocabulary."""
    if key not in _encoders:
        _encoders[key] = TextEncoder(ranks)
    return _encoders[key]


def with_tokens(docs: DataFrame, rank_file: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """``docs`` with each text's ids as packed little-endian 32-bit integers.

    The driver reads the rank file; executors need no copy.  A null or empty
    text has no ids.
    """
    ranks = read_ranks(rank_file)
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).digest()

    def encode(column):
        coder = encoder_for(ranks, key)
        return [pa.array([coder.encode(x.as_py() or "") for x in column], pa.binary())]

    return batches.with_columns_of(docs, text, [StructField(name, BinaryType())], encode)


def decoded(docs: DataFrame, rank_file: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that packed ids stand for."""
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}

    def decode(column):
        return [pa.array([b"".join(map(tokens.__getitem__, np.frombuffer(x.as_py() or b"", "<u4").tolist()))
                          for x in column], pa.binary())]

    return batches.with_columns_of(docs, ids, [StructField(name, BinaryType())], decode)


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the decoded bytes.

    The rank file is by default the multilingual one of ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).digest()
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")

    def digest(column):
        coder = encoder_for(ranks, key)
        counts, ids, decoded_bytes = [], [], []
        for value in column:
            found = coder.encode(value.as_py() or "")
            counts.append(len(found) // 4)
            ids.append(hashlib.sha256(found).hexdigest())
            decoded_bytes.append(hashlib.sha256(coder.decode(found)).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded_bytes, pa.string())]

    return batches.with_columns_of(docs, "text", [
        StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
        StructField("decoded_sha256", StringType())], digest).drop("text")
