"""SentencePiece BPE encoding and decoding of whole texts.

Encoding follows the reference algorithm of byte-pair encoding with scores: in
every word the adjacent pair whose merged piece has the best score is merged,
the leftmost first, until no adjacent pair forms a piece.  Here this runs for
all distinct words of a slice of texts at once, in rounds over flat numpy
arrays of symbols: look up the rank of every adjacent pair, find each word's
smallest, merge its occurrences from the left, close the gaps, and set words
without any pair aside.

Results equal those of the sentencepiece library for models with an identity
normaliser and byte fallback; other models are refused with a ValueError.

* NULL text encodes like the empty text, to no ids.
* NULL ids decode to the empty text, as no ids do.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import Words, code_points, slices

SPACE = "▁"
NO_RANK = np.iinfo(np.int64).max
RUN_CHARS = 1_000_000  # encoded at a time; the symbol arrays take about 200 bytes a character
EMPTY = -1
SLOT_MASK = 2**20 - 1
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Piece types of the model format.
NORMAL, USER_DEFINED, BYTE = 1, 4, 6


class PieceModel:
    """Vocabulary of one model file as lookup arrays.

    Symbols are numbered like the pieces; characters that occur in pieces
    without being a piece themselves get numbers after the last piece, and a
    character that occurs in no piece is symbol -1.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as format_pb2

        proto = format_pb2.ModelProto()
        proto.ParseFromString(model)
        trainer, normalizer = proto.trainer_spec, proto.normalizer_spec
        types = {p.type for p in proto.pieces[3:]}
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix
                or len(normalizer.precompiled_charsmap) or normalizer.remove_extra_whitespaces
                or not normalizer.add_dummy_prefix or not types <= {NORMAL, BYTE}):
            raise ValueError("only BPE models with byte fallback and an identity normaliser are supported")
        text = [p.piece for p in proto.pieces]
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in normal):
            raise ValueError("models with pieces that span words are not supported")
        symbols = dict(normal)
        for c in sorted({c for piece in normal for c in piece} - set(symbols)):
            symbols[c] = len(text)
            text.append(c)
        self.size = len(text)
        self.byte_ids = np.zeros(256, np.int32)
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
        # Best score first; pieces of equal score share a rank, so the leftmost goes first.
        scores = np.array([proto.pieces[i].score for i in normal.values()], np.float32)
        ranks = np.unique(-scores, return_inverse=True)[1]
        pairs = {}
        for (piece, i), rank in zip(normal.items(), ranks):
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = (int(rank), i)
        self._table(pairs)
        singles = {ord(s): i for s, i in symbols.items() if len(s) == 1}
        self.symbol_of = np.full(0x110000, -1, np.int32)
        self.symbol_of[list(singles)] = list(singles.values())
        self.is_piece = np.zeros(self.size + 1, bool)
        self.is_piece[list(normal.values())] = True
        # Text of every id as bytes, for decoding.
        raw = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else
               p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces]
        if proto.pieces[trainer.unk_id].piece:
            raw[trainer.unk_id] = trainer.unk_surface.encode()
        self.raw_lengths = np.array([len(b) for b in raw], np.int64)
        self.raw_starts = np.concatenate([[0], np.cumsum(self.raw_lengths)])[:-1]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; NO_RANK where the pair forms no piece."""
        keys = left.astype(np.int64) * self.size + right
        keys[(left < 0) | (right < 0)] = EMPTY
        at = _slot(keys)
        held = self.pair_keys[at]
        # Few keys sit beyond their own slot; only lookups that met another key go on.
        open_ = np.flatnonzero((held != keys) & (held != EMPTY))
        while len(open_):
            at[open_] = (at[open_] + 1) & SLOT_MASK
            held = self.pair_keys[at[open_]]
            open_ = open_[(held != keys[open_]) & (held != EMPTY)]
        return self.pair_ranks[at], self.pair_symbols[at]

    def _table(self, pairs: dict[int, tuple[int, int]]) -> None:
        """Pairs as an open-addressing hash table; an empty slot has no rank."""
        self.pair_keys = np.full(SLOT_MASK + 1, EMPTY, np.int64)
        self.pair_ranks = np.full(SLOT_MASK + 1, NO_RANK, np.int64)
        self.pair_symbols = np.zeros(SLOT_MASK + 1, np.int32)
        for key, at in zip(pairs, _slot(np.array(list(pairs), np.int64)).tolist()):
            while self.pair_keys[at] != EMPTY:
                at = (at + 1) & SLOT_MASK
            self.pair_keys[at], (self.pair_ranks[at], self.pair_symbols[at]) = key, pairs[key]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of ids of each word."""
        points, lengths = code_points(words)
        symbols = self.symbol_of[points]
        word = np.repeat(np.arange(len(words)), lengths)
        first = np.arange(len(points))  # where each symbol begins in ``points``
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(symbols):
            inside = word[:-1] == word[1:]
            ranks, merged = self.rank(symbols[:-1], symbols[1:])
            ranks[~inside] = NO_RANK
            ranks, merged = np.append(ranks, NO_RANK), np.append(merged, 0)
            begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(begins, len(word)))
            best = np.minimum.reduceat(ranks, begins)
            ended = np.repeat(best == NO_RANK, sizes)
            if ended.any():
                done.append((symbols[ended], word[ended], first[ended]))
            low = np.repeat(best, sizes)
            at = self._leftmost(np.flatnonzero((ranks == low) & ~ended))
            at = self._safe(at, symbols, word, merged, low)
            symbols[at] = merged[at]
            keep = ~ended
            keep[at + 1] = False
            symbols, word, first = symbols[keep], word[keep], first[keep]
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        symbols, word, first = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(first, kind="stable")
        return self._with_bytes(symbols[order], word[order], points[first[order]], len(words))

    @staticmethod
    def _leftmost(at: np.ndarray) -> np.ndarray:
        """Of positions whose pairs overlap (as in ``aaaa``), every second one from the left."""
        if len(at) < 2:
            return at
        new_run = np.concatenate([[True], np.diff(at) > 1])
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
        return at[(np.arange(len(at)) - run_start) % 2 == 0]

    def _safe(self, at, symbols, word, merged, low) -> np.ndarray:
        """Merging a pair can create one that ranks as well or better; such words merge one pair a round."""
        if len(at) < 2:
            return at
        same = word[at[1:]] == word[at[:-1]]
        if not same.any():
            return at
        several = np.zeros(len(at), bool)
        several[1:] |= same
        several[:-1] |= same
        m = at[several]
        after = symbols.copy()
        after[at] = merged[at]
        taken = np.zeros(len(symbols) + 2, bool)
        taken[at + 1] = True
        left_at = np.where(taken[m - 1], m - 2, m - 1)
        has_left = (left_at >= 0) & (word[left_at] == word[m])
        right_at = np.minimum(m + 2, len(symbols) - 1)
        has_right = (m + 2 < len(symbols)) & (word[right_at] == word[m])
        new_left = np.where(has_left, self.rank(after[left_at], merged[m])[0], NO_RANK)
        new_right = np.where(has_right, self.rank(merged[m], symbols[right_at])[0], NO_RANK)
        risky = np.unique(word[m[np.minimum(new_left, new_right) <= low[m]]])
        if not len(risky):
            return at
        first_of_word = np.concatenate([[True], ~same])
        return at[first_of_word | ~np.isin(word[at], risky)]

    def _with_bytes(self, symbols, word, points, n_words) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the ids of their UTF-8 bytes."""
        unknown = np.flatnonzero(~self.is_piece[symbols])
        ids, spans = symbols.astype(np.int32), np.ones(len(symbols), np.int64)
        if len(unknown):
            spelled, which = np.unique(points[unknown], return_inverse=True)
            raw = [np.frombuffer(chr(p).encode(), np.uint8) for p in spelled.tolist()]
            spans[unknown] = np.array([len(r) for r in raw])[which]
            starts = np.cumsum(spans) - spans
            ids = np.repeat(ids, spans)
            for k in range(4):
                byte = np.array([self.byte_ids[r[k]] if k < len(r) else -1 for r in raw], np.int32)[which]
                ids[starts[unknown][byte >= 0] + k] = byte[byte >= 0]
        return ids, np.bincount(word, spans, n_words).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each text."""
        words = Words(texts, lambda t: _UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [])
        ids, sizes = self.encode_words(words.distinct)
        begins = np.cumsum(sizes) - sizes
        return take_runs(ids, begins[words.codes], sizes[words.codes]), words.sums(sizes).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Text of each run of ids, without the space that encoding puts in front."""
        lengths = self.raw_lengths[ids]
        raw = take_runs(self.raw, self.raw_starts[ids], lengths).tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        texts = []
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            text = raw[a:b].decode("utf-8", "replace")
            texts.append(text[1:] if text.startswith(" ") else text)
        return texts


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * 0x9E3779B97F4A7C1 >> 23) & SLOT_MASK


def take_runs(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[b:b + n]`` for every run, end to end."""
    total = int(sizes.sum())
    if not total:
        return values[:0]
    shift = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
    return values[shift + np.arange(total)]


def _parts(rows: pa.Array, size: int) -> list[pa.Array]:
    """A batch in parts of about ``RUN_CHARS`` bytes, so that few of its rows are unpacked at a time."""
    step = max(1, len(rows) * RUN_CHARS // max(1, size))
    return [rows.slice(i, step) for i in range(0, len(rows), step)]


@lru_cache(maxsize=4)
def _model(raw: bytes) -> PieceModel:
    return PieceModel(raw)


class PieceCoder:
    """Column functions for one model file, which the driver reads and ships to the tasks."""

    def __init__(self, spark: SparkSession, model_path: str):
        with open(model_path, "rb") as f:
            raw = f.read()
        _model(raw)  # refuses an unsupported model before any task starts
        shipped = spark.sparkContext.broadcast(raw)

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            model, parts = _model(shipped.value), []
            for part in _parts(texts, texts.nbytes):
                for run in slices(part.to_pylist(), RUN_CHARS):
                    ids, counts = model.encode(run)
                    parts.append(pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids, pa.int32())))
            return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            model, parts = _model(shipped.value), []
            for part in _parts(ids, ids.nbytes):
                counts = np.nan_to_num(part.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                parts.append(pa.array(model.decode(part.flatten().to_numpy(zero_copy_only=False), counts), pa.string()))
            return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

        @F.arrow_udf("struct<ids: array<int>, text: string>")
        def round_trip(texts: pa.Array) -> pa.Array:
            model, parts = _model(shipped.value), []
            for part in _parts(texts, texts.nbytes):
                for run in slices(part.to_pylist(), RUN_CHARS):
                    ids, counts = model.encode(run)
                    coded = pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids, pa.int32()))
                    parts.append(pa.StructArray.from_arrays([coded, pa.array(model.decode(ids, counts), pa.string())], ["ids", "text"]))
            return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("text", pa.string())]))

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """Piece ids of a text, without begin and end ids."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """Text of an array of piece ids."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """``struct<ids, text>``: piece ids of a text and what they decode to.

        One Python worker does both.  ``decode(encode(text))`` gives the same but
        keeps two workers busy in every task, each with its own memory.
        """
        return self._round_trip(text)
