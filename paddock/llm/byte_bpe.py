"""Byte-level BPE encoding and decoding in linear time.

The merge procedure of byte-pair encoding always ends in the one token sequence
whose neighbouring tokens are *compatible*: merging the two texts together
would have given exactly these two tokens.  So instead of merging pair by pair,
the encoder walks from left to right, takes the longest token that starts at
the current byte and is compatible with the token before it, and steps back
when no token fits.  An Aho-Corasick automaton finds the longest tokens of a
whole piece in one pass, and the answer for a pair of tokens is remembered.

Token ids travel as packed little-endian unsigned 32-bit integers: four bytes a
token, ready to be written to a training shard or hashed.
"""

from __future__ import annotations

import base64
import hashlib
import sys
from array import array

import ahocorasick
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from paddock.llm.arrow_rows import map_values

#: The split pattern that belongs to the rank files: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a task remembers (twice as many at most), the longest such piece, and the pairs it remembers.
REMEMBERED_PIECES = 400_000
REMEMBERED_PIECE_CHARS = 48
REMEMBERED_PAIRS = 1_000_000

#: Bytes of a piece up to which all tokens in it are listed at once.  Longer pieces take a fixed number of bytes of memory for each byte.
LISTED_BYTES = 4096

#: Characters of a text that are split into pieces at a time.
SPLIT_CHARS = 1 << 20


def _little_endian(ids: array) -> array:
    if sys.byteorder == "big":
        ids.byteswap()
    return ids


class ByteBpe:
    """One vocabulary.  ``ranks`` maps each token's bytes to its id; lower ids merge first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} of the 256 single bytes")
        self.ranks = ranks
        self.text_of = {i: t for t, i in ranks.items()}
        self.size_of = {i: len(t) for t, i in ranks.items()}
        self.pieces = regex.compile(pattern)
        self.cut = regex.compile(r"(?<=\S)\s")
        self.packed: dict[str, bytes] = {}
        self.packed_before: dict[str, bytes] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.shorter: dict[int, int | None] = {}
        # Reversed tokens over reversed text: a match that ends at a byte is a token that starts there.
        self.starts = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            if self._learn(token, rank):
                self.starts.add_word(token[::-1].decode("latin-1"), rank)
        self.starts.make_automaton()
        reachable = self.halves
        for token, rank in ranks.items():
            if rank in reachable:
                prefixes = (ranks.get(token[:n]) for n in range(len(token) - 1, 0, -1))
                self.shorter[rank] = next((p for p in prefixes if p is not None and p in reachable), None)

    def _learn(self, token: bytes, rank: int) -> bool:
        """Find the merge that makes ``token``; False if merging never produces it."""
        if len(token) == 1:
            self.halves[rank] = (rank, rank)
            return True
        for n in range(1, len(token)):
            left, right = self.ranks.get(token[:n]), self.ranks.get(token[n:])
            if left is None or right is None or max(left, right) >= rank:
                continue
            if left in self.halves and right in self.halves and self._compatible(left, right):
                self.halves[rank] = (left, right)
                self.merged[left, right] = rank
                return True
        return False

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined texts of two tokens gives these two tokens again.

        Undo the merges of both, latest first.  If the parts that touch at the
        border could have merged before the step being undone, they would have.
        """
        before = len(self.ranks) + max(left, right) + 1
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < before:
                return False
            # A token that merged later than its neighbour is undone first; on a tie, the left one
            # was merged first, so the right one is undone.
            undo_left = left > right
            for side in (undo_left, not undo_left):
                token = left if side else right
                first, second = self.halves[token]
                if first == token:
                    continue
                before = token if side else token + 1
                left, right = (second, right) if side else (left, first)
                break
            else:
                return True

    def _pair_fits(self, left: int, right: int) -> bool:
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        fit = self.fits[left, right] = self._compatible(left, right)
        return fit

    def _longest(self, piece: bytes) -> dict[int, int] | array:
        """The longest token that starts at each byte, counted from the end of the piece."""
        found = self.starts.iter(piece[::-1].decode("latin-1"))
        # Of several tokens at one place the automaton reports the longest first.
        if len(piece) <= LISTED_BYTES:
            return dict(list(found)[::-1])
        longest = array("i", [-1]) * len(piece)
        for place, token in found:
            if longest[place] < 0:
                longest[place] = token
        return longest

    def encode_piece(self, piece: bytes) -> list[int] | array:
        """Ids of one piece of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        last, longest = len(piece) - 1, self._longest(piece)
        size_of, fits, shorter = self.size_of, self.fits, self.shorter
        ids = [] if len(piece) <= LISTED_BYTES else array("I")
        closed = bytearray(len(piece) + 1)
        at, token, before = 0, longest[last], None
        while True:
            end = at + size_of[token]
            if not closed[end]:
                fit = True if before is None else fits.get((before, token))
                if fit is None:
                    fit = self._pair_fits(before, token)
                if fit:
                    ids.append(token)
                    if end > last:
                        return ids
                    at, before, token = end, token, longest[last - end]
                    continue
            token = shorter[token]
            if token is None:
                closed[at] = 1
                token = ids.pop()
                at -= size_of[token]
                before = ids[-1] if ids else None

    def _pack(self, piece: str) -> bytes:
        """Packed ids of a piece that is not among the pieces seen lately."""
        packed = self.packed_before.get(piece)
        if packed is None:
            packed = _little_endian(array("I", self.encode_piece(piece.encode("utf-8")))).tobytes()
        if len(piece) <= REMEMBERED_PIECE_CHARS:
            if len(self.packed) >= REMEMBERED_PIECES:
                self.packed_before = dict(self.packed)
                self.packed.clear()
            self.packed[piece] = packed
        return packed

    def _stretches(self, text: str):
        """The text in stretches that start where white space follows other text: no piece crosses there."""
        at = 0
        while len(text) - at > SPLIT_CHARS:
            found = self.cut.search(text, at + SPLIT_CHARS)
            if not found:
                break
            yield text[at:found.start()]
            at = found.start()
        yield text[at:]

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        known, pack, out = self.packed.get, self._pack, []
        for stretch in self._stretches(text):
            out.append(b"".join([known(p) or pack(p) for p in self.pieces.findall(stretch)]))
        return b"".join(out)

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.text_of.__getitem__, _little_endian(array("I", packed))))


def read_rank_file(path: str) -> bytes:
    """A rank file (one ``base64 rank`` pair a line) as bytes, to be sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in content.splitlines() if x)}


#: The vocabulary that this Python worker used last, by the digest of its rank file and its pattern.
_loaded: dict[tuple[str, str], ByteBpe] = {}


def _vocabulary(digest: str, pattern: str, content: Broadcast) -> ByteBpe:
    if (digest, pattern) not in _loaded:
        _loaded.clear()
        _loaded[digest, pattern] = ByteBpe(parse_ranks(content.value), pattern)
    return _loaded[digest, pattern]


def encode_texts(
    df: DataFrame, rank_file: str, keep: list[str], text: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Columns ``keep`` and ``token_ids BINARY``: each whole text as packed token ids.

    Special tokens are never produced: their strings in a text are ordinary text.
    A null or empty text gives no ids (an empty value).  Rows are independent, so
    ties, repeated rows and an empty table need no rule; columns not named in
    ``keep`` are left out, whatever their names.

    The rank file is read on the driver and broadcast; its size is that of the
    vocabulary (about a megabyte) and does not depend on the corpus.
    """
    content = read_rank_file(rank_file)
    digest, shared = hashlib.sha256(content).hexdigest(), df.sparkSession.sparkContext.broadcast(content)

    def encode(texts: list[bytes | None]) -> dict[str, list]:
        bpe = _vocabulary(digest, pattern, shared)
        return {"token_ids": [bpe.encode(t.decode("utf-8", "replace")) if t else b"" for t in texts]}

    return map_values(df, keep, text, "token_ids BINARY", encode)


def decode_ids(df: DataFrame, rank_file: str, keep: list[str], token_ids: str = "token_ids") -> DataFrame:
    """Columns ``keep`` and ``decoded BINARY``: the bytes behind packed token ids (null or empty ids: no bytes)."""
    content = read_rank_file(rank_file)
    digest, shared = hashlib.sha256(content).hexdigest(), df.sparkSession.sparkContext.broadcast(content)

    def decode(values: list[bytes | None]) -> dict[str, list]:
        bpe = _vocabulary(digest, SPLIT_PATTERN, shared)
        return {"decoded": [bpe.decode(v) if v else b"" for v in values]}

    return map_values(df, keep, token_ids, "decoded BINARY", decode)
