"""Byte-level BPE encoding by a lazily determinised finite-state transducer, and streaming decoding.

A sequence of tokens is what BPE makes of its bytes exactly when each token is reachable and each neighbouring
pair is compatible: no merge across their border would have come before the merges that built them.  So the merges
make up a transducer whose states are tokens, with an arc between each compatible pair.  Arcs are worked out when a
text first needs them.  The bytes ahead leave several arcs open; the longest is followed, and given up if it leads
nowhere, which shows after a bounded number of bytes.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched
from operator import methodcaller
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same split for texts of ASCII alone, where the standard library's faster module can do it.
ASCII_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)

# Beyond these a worker forgets pieces it hasn't met lately, or arcs, and works them out anew as needed.  Pieces of more
# characters than KEPT_PIECE are rare and aren't kept, so the number of pieces bounds their bytes too.
MAX_PIECES = 80_000
KEPT_PIECE = 48
MAX_ARCS = 250_000
MAX_AHEAD = 80_000

# Texts handled at once, and pieces of a long text: what they need besides their tokens is then small.
SLICE_ROWS = 250
RUN_PIECES = 1 << 15

# Bytes of lookahead that choose the arcs to try.
AHEAD = 5

_NEVER = 1 << 62
_START = -1


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids from the text of a ``.tiktoken`` file: base64 and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class Encoder:
    """BPE over pieces of a text, with the tokens that merging by rank gives."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.edges: dict[int, tuple[list, list] | None] = {}
        self.arcs: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN)
        self.split_ascii = re.compile(ASCII_PATTERN)
        # Lengths of the tokens longer than AHEAD bytes, by how they begin, and the tokens that can follow each
        # run of bytes ahead that a text has shown so far.
        self.longer: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > AHEAD:
                self.longer.setdefault(token[:AHEAD], set()).add(len(token))
        self.open: dict[bytes, list[tuple[int, int | None]]] = {}

    def _merged(self, piece: bytes) -> list[tuple[bytes, list, list]]:
        """Merge a short piece by rank.  Each part comes with its left and right edge: every part that stood at that
        edge, with the rank of the merge that ended it."""
        parts = [(piece[k : k + 1], [(piece[k : k + 1], _NEVER)], [(piece[k : k + 1], _NEVER)]) for k in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a[0] + b[0], _NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            (a, left, _), (b, _, right) = parts[at : at + 2]
            ended = lambda edge: [*edge[:-1], (edge[-1][0], rank)]
            parts[at : at + 2] = [(a + b, [*ended(left), (a + b, _NEVER)], [*ended(right), (a + b, _NEVER)])]
        return parts

    def _edges(self, token: int) -> tuple[list, list] | None:
        """The edges of a token; None if merging its bytes doesn't give it."""
        if token not in self.edges:
            parts = self._merged(self.tokens[token])
            self.edges[token] = parts[0][1:] if len(parts) == 1 else None
        return self.edges[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``left`` then ``right`` is what BPE makes of their bytes.

        A merge over the border happens if its rank comes before the merge that ends either of its parts; of equal
        ranks the left one comes first.
        """
        own, other = self._edges(left) if left != _START else ([], []), self._edges(right)
        return own is not None and other is not None and not self._merges(own[1], other[0])

    def _merges(self, left: list, right: list) -> bool:
        find = self.ranks.get
        for a, until_a in left:
            for b, until_b in right:
                rank = find(a + b)
                if rank is not None and rank < until_a and rank <= until_b:
                    return True
        return False

    def _follow(self, ahead: bytes) -> list[tuple[int, int | None]]:
        """Lengths and tokens that may come next, longest first; a longer token than ``ahead`` shows is left open."""
        found = [(length, None) for length in sorted(self.longer.get(ahead, ()), reverse=True)]
        found += [(k, self.ranks[ahead[:k]]) for k in range(len(ahead), 0, -1) if ahead[:k] in self.ranks]
        self.open[ahead] = found
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one piece; a piece that is a token itself stays whole.

        Each position can be reached in one way only, so one that led nowhere is never tried again.
        """
        ranks, arcs, follow = self.ranks, self.arcs, self.open
        if piece in ranks:
            return [ranks[piece]]
        if len(arcs) > MAX_ARCS:
            arcs.clear()
        if len(follow) > MAX_AHEAD:
            follow.clear()
        path, begins, at, closed, state, size = [], [], 0, None, _START, len(piece)
        while at < size:
            ahead = piece[at : at + AHEAD]
            for length, token in follow.get(ahead) or self._follow(ahead):
                if token is None:
                    token = ranks.get(piece[at : at + length])
                    if token is None or at + length > size:
                        continue
                if closed and at + length in closed:
                    continue
                key = state << 32 | token
                arc = arcs.get(key)
                if arc is None:
                    arc = arcs[key] = self.compatible(state, token)
                if arc:
                    path.append(token)
                    begins.append(at)
                    at += length
                    state = token
                    break
            else:
                closed = closed or set()
                closed.add(at)
                path.pop()
                at = begins.pop()
                state = path[-1] if path else _START
        return path

    def encode(self, text: str) -> bytes:
        """Tokens of a text, split into pieces first, as 32-bit integers."""
        split = self.split_ascii if text.isascii() else self.split
        if len(text) <= RUN_PIECES:
            return self._encode_pieces(split.findall(text))
        matches = map(methodcaller("group"), split.finditer(text))
        return b"".join(map(self._encode_pieces, batched(matches, RUN_PIECES)))

    def _encode_pieces(self, pieces: Sequence[str]) -> bytes:
        if len(self.pieces) > MAX_PIECES:
            self.pieces, self.older = {}, self.pieces
        known, passing = self.pieces, []
        for piece in set(pieces).difference(known):
            known[piece] = self.older.get(piece) or np.array(self.encode_piece(piece.encode()), np.int32).tobytes()
            if len(piece) > KEPT_PIECE:
                passing.append(piece)
        found = b"".join(map(known.__getitem__, pieces))
        for piece in passing:
            del known[piece]
        return found


class StreamDecoder:
    """Turns tokens into text as they arrive; a character whose bytes aren't complete waits for the next tokens."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)))

    def end(self) -> str:
        """What is left; bytes that never became a character are replaced."""
        return self.characters.decode(b"", final=True)


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> Encoder:
    return Encoder(read_ranks(content))


@lru_cache(maxsize=1)
def _token_bytes(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(content).items()}


def _encoded(texts: pa.Array, encoder: Encoder) -> pa.ListArray:
    found = [encoder.encode(x.as_py() or "") for x in texts]
    starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _decoded(lists: pa.ListArray, tokens: dict[int, bytes], run: int) -> pa.Array:
    out = []
    for row in lists:
        values = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
        stream = StreamDecoder(tokens)
        parts = [stream.feed(values[k : k + run].tolist()) for k in range(0, len(values), run)]
        out.append("".join(parts) + stream.end())
    return pa.array(out, pa.string())


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for rows in batches:
        yield from (rows.slice(k, SLICE_ROWS) for k in range(0, max(1, len(rows)), SLICE_ROWS))


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids of each text as array<int>, by a ``.tiktoken`` rank file; none for a null or empty text."""
    content = Path(tokenizer_file).read_bytes()

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(content)
        for texts in _slices(batches):
            yield _encoded(texts, encoder)

    return encoded(text)


def decode(ids: Column, tokenizer_file: str, run: int = 1 << 16) -> Column:
    """The text of each array of token ids, decoded ``run`` ids at a time; a null array gives an empty text."""
    content = Path(tokenizer_file).read_bytes()

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _token_bytes(content)
        for lists in _slices(batches):
            yield _decoded(lists, tokens, run)

    return decoded(ids)


def round_trip(text: Column, tokenizer_file: str, run: int = 1 << 16) -> Column:
    """``ids`` as ``encode`` gives them and ``decoded``, what ``decode`` makes of these, worked out side by side.

    Spark keeps a Python process for each function that feeds another, each with its own vocabulary; this needs one.
    """
    content = Path(tokenizer_file).read_bytes()

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(content)
        for texts in _slices(batches):
            ids = _encoded(texts, encoder)
            yield pa.StructArray.from_arrays([ids, _decoded(ids, encoder.tokens, run)], ["ids", "decoded"])

    return both(text)
