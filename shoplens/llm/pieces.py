"""Token ids of texts under a SentencePiece model of merges, and back.

Merging pairs step by step needs a queue over the whole text.  Its result can
also be recognised: a row of pieces is the one that merging yields if and only if
every two neighbours come out of merging their joint text unchanged.  So the
encoder takes the longest piece that fits its neighbour, tries shorter ones where
none fits, and steps back where no piece is left.  A prefix has only one such row
of pieces; a position where the text cannot go on is marked and never met again.

Texts are first cut where no piece can lie, at white space and unknown
characters, and the pieces of short parts are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

_SPACE = "▁"
#: Longest part, in characters, whose pieces are remembered, and how many parts.
_SHORT, _REMEMBERED = 40, 1 << 19


class _Remembered(dict[str, bytes]):
    """What ``ids_of`` gives for a part, kept for the short ones."""

    def __init__(self, ids_of: Callable[[str], array]):
        self.ids_of = ids_of

    def __missing__(self, part: str) -> bytes:
        ids = self.ids_of(part).tobytes()
        if len(part) <= _SHORT:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[part] = ids
        return ids


class PieceEncoder:
    """Encodes texts as the model ``proto`` says; ``ids`` are the same as the library's.

    The model must be one of merges with byte fallback that leaves texts as they
    are, in which every piece has its own score, but for runs of spaces, which are
    merged last.
    """

    def __init__(self, proto: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): array("i", [i]) for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spaces = {len(p): i[0] for p, i in self.ids.items() if not p.strip(_SPACE)}
        words = [p for p in self.ids if p.strip(_SPACE) or p == _SPACE]
        self.scores = {p: model.get_score(self.ids[p][0]) for p in words}
        merged = [self.scores[p] for p in words if len(p) > 1]
        late = [model.get_score(i) for n, i in self.spaces.items() if n > 1]
        given = sentencepiece_model_pb2.ModelProto.FromString(proto).normalizer_spec
        if (
            given.precompiled_charsmap or given.remove_extra_whitespaces or not given.add_dummy_prefix
            or not all(model.is_byte(i) for i in self.bytes)
            or any(model.is_unused(i) for i in plain)
            or len(set(merged)) < len(merged)
            or len(set(late)) > 1
            or any(_SPACE in p[1:] for p in words)
            or max(late, default=-np.inf) >= min(merged, default=np.inf)
        ):
            raise ValueError("unsupported kind of SentencePiece model")

        for char in {c for p in words for c in p} - self.scores.keys():
            self.scores[char], self.ids[char] = -np.inf, self._as_bytes(char)
        self.matches = ahocorasick.Automaton()
        self.whole = {p for p in self.scores if self._merged(p) == [p]}
        for piece in self.whole:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        # No piece goes on from a letter to another kind of character, or back.
        groups = [[c for c in self.scores if len(c) == 1 and c != _SPACE and c.isalpha() == letter] for letter in (True, False)]
        if any(a.isalpha() != b.isalpha() for p in words for a, b in zip(p.lstrip(_SPACE), p.lstrip(_SPACE)[1:])):
            groups = [groups[0] + groups[1]]
        inside = "|".join(f"{_SPACE}*[{''.join(map(re.escape, g))}]+" for g in groups)
        self.parts = re.compile(f"{inside}|{_SPACE}+|.", re.DOTALL)
        self.end = model.eos_id()
        self.known = _Remembered(self._part)
        self.fits = lru_cache(1 << 20)(self._fits)
        self.shorter = lru_cache(None)(self._shorter)

    def _as_bytes(self, text: str) -> array:
        return array("i", [self.bytes[b] for b in text.encode()])

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best pair again and again."""
        parts, score = list(text), self.scores.get
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                own = score(parts[i] + parts[i + 1])
                if own is not None and (best is None or own > best):
                    best, at = own, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, left: str, right: str) -> bool:
        return self._merged(left + right) == [left, right]

    def _shorter(self, piece: str) -> str:
        """The longest piece that ``piece`` starts with; empty if there is none."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.whole), "")

    def _pieces(self, text: str) -> list[str]:
        longest, fits, shorter = self.matches.iter_long, self.fits, self.shorter
        dead = bytearray(len(text) // 8 + 1)
        found, last, at, size = [], "", 0, len(text)
        piece = next(longest(text))[1]
        while True:
            while piece:
                end = at + len(piece)
                if not dead[end >> 3] >> (end & 7) & 1 and (not last or fits(last, piece)):
                    break
                piece = shorter(piece)
            if piece:
                found.append(piece)
                if end == size:
                    return found
                last, at, piece = piece, end, next(longest(text, end))[1]
            else:
                dead[at >> 3] |= 1 << (at & 7)
                piece = shorter(found.pop())
                at -= len(last)
                last = found[-1] if found else ""

    def _part(self, part: str) -> array:
        if part[-1] not in self.scores:
            return self._as_bytes(part)
        word = part.lstrip(_SPACE)
        spaces = len(part) - len(word)
        pieces = self._pieces(_SPACE + word if spaces else word)
        if spaces:
            # The last space belongs to the run if no piece of the word took it.
            alone = pieces[0] == _SPACE
            ids, pieces = self._run_of_spaces(spaces - 1 + alone), pieces[alone:]
        else:
            ids = array("i")
        for piece in pieces:
            ids.extend(self.ids[piece])
        return ids

    def _run_of_spaces(self, n: int) -> array:
        """Spaces are merged from the left, as far as there are pieces for them."""
        runs: list[int] = []
        for _ in range(n):
            runs.append(1)
            while len(runs) > 1 and runs[-2] + runs[-1] in self.spaces:
                runs[-2:] = [runs[-2] + runs[-1]]
        return array("i", [self.spaces[r] for r in runs])

    def encode(self, text: str, out: array) -> None:
        """Append the ids of ``text`` and an end id to ``out``."""
        parts = self.parts.findall(_SPACE + text.replace(" ", _SPACE) if text else "")
        out.frombytes(b"".join(map(self.known.__getitem__, parts)))
        out.append(self.end)


@lru_cache(maxsize=2)
def _encoder(proto: bytes) -> PieceEncoder:
    """The encoder of a worker, kept for its next tasks."""
    return PieceEncoder(proto)


def piece_codec(spark: SparkSession, model_file: str) -> tuple[Callable[[Column | str], Column], Callable[[Column | str], Column]]:
    """Functions that turn a text column into token ids, and such ids into text.

    Whole texts are encoded, with an end id and no start id.  A null text counts
    as empty, null ids as no ids.  The model is read here and sent to the tasks,
    so only this machine needs the file.
    """
    with open(model_file, "rb") as file:
        proto = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, ids, ends = _encoder(proto.value), array("i"), [0]
        for text in texts:
            encoder.encode(text.as_py() or "", ids)
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        model = _encoder(proto.value).model
        # Whole lists are cut from the flat ids: taking them one value at a time is slow.
        ids, ends = rows.flatten().to_numpy(), np.cumsum(rows.value_lengths().fill_null(0)).tolist()
        return pa.array([model.decode(ids[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())

    return encode, decode


def document_pieces(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to.

    The model defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode, decode = piece_codec(spark, model_file)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", encode("text").alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )
