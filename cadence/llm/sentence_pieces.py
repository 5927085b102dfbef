"""SentencePiece encoding and decoding of BPE models, with a table of prefixes.

SentencePiece joins the neighbouring pair of symbols with the highest score, the
leftmost of equal ones, until no pair is a piece.  Two facts about that rule give
the same ids without any queue of pairs:

* a sequence of pieces is an encoding exactly if each two neighbours are the
  encoding of their own joined text, and so
* every prefix of a text has one last piece: the only one ending there that goes
  with the last piece of the prefix before it.

An automaton finds the pieces that end at each character.  The first of them that
is compatible fills the table, and ids are read off it from the end.  The time
grows with the length of a text, whatever it holds.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"


class Follow(dict):
    """What can come after one piece: the following piece's own entry, or None if it can't.

    Two pieces are compatible if they are the encoding of their joined text.
    """

    def __init__(self, piece: str, encoder: PieceEncoder) -> None:
        super().__init__()
        self.piece = piece
        self.encoder = encoder

    def __missing__(self, after: str) -> Follow | None:
        both = [part for part in (self.piece, after) if part]
        fits = self.encoder.merge("".join(both)) == both
        self.encoder.tested += 1
        self[after] = self.encoder.following(after) if fits else None
        return self[after]


class PieceEncoder(dict):
    """An encoder and decoder over one SentencePiece BPE model.

    As a dict it maps stretches of text, which no piece reaches beyond, to their
    packed ids.  It fills itself and starts afresh when it holds ``most_kept`` of them,
    and so does its record of compatible pieces, so its memory stays bounded.
    """

    def __init__(self, model: bytes, most_kept: int = 400_000) -> None:
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        piece = sentencepiece_model_pb2.ModelProto.SentencePiece
        normalizer, trainer = proto.normalizer_spec, proto.trainer_spec
        kinds = {entry.type for entry in proto.pieces}
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback
                or normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
                or not normalizer.add_dummy_prefix or trainer.treat_whitespace_as_suffix
                or kinds & {piece.USER_DEFINED, piece.UNUSED}):
            raise ValueError("only BPE models with byte fallback and unchanged text are supported")
        self.most_kept = most_kept
        self.pieces = [entry.piece for entry in proto.pieces]
        self.ids = {}
        self.scores = {}
        self.bytes = {}
        self.hidden = set()
        for number, entry in enumerate(proto.pieces):
            if entry.type == piece.NORMAL:
                self.ids[entry.piece] = number
                self.scores[entry.piece] = entry.score
            elif entry.type == piece.BYTE:
                self.bytes[int(entry.piece[1:-1], 16)] = number
            elif entry.type == piece.CONTROL:
                self.hidden.add(number)
            else:
                self.pieces[number] = trainer.unk_surface
        self.byte_values = {number: value for value, number in self.bytes.items()}
        self.surfaces = {number: text.replace(SPACE, " ") for number, text in enumerate(self.pieces)
                         if number not in self.byte_values and number not in self.hidden}
        # An ASCII byte is a character wherever it stands.
        self.surfaces |= {number: chr(value) for number, value in self.byte_values.items() if value < 128}
        self.automaton = ahocorasick.Automaton()
        for text in self.ids:
            self.automaton.add_word(text, text)
        self.automaton.make_automaton()
        self.follow: dict[str, Follow] = {}
        self.tested = 0
        self.split = self.stretches()

    def stretches(self):
        """A function that cuts a text where no piece can reach across.

        Characters that are in no longer piece stand alone.  If no piece has a
        space after another character, each word does, too, and so do letters and
        other characters if no piece has both.
        """
        longer = [text for text in self.ids if len(text) > 1]
        joining = sorted(set("".join(longer)) - {SPACE})
        letters = "".join(re.escape(char) for char in joining if char.isalpha())
        others = "".join(re.escape(char) for char in joining if not char.isalpha())
        if any(re.search(f"[^{SPACE}]{SPACE}", text) for text in longer):
            pattern = f"[{SPACE}{letters}{others}]+|."
        elif any(re.search(f"[{letters}][{others}]|[{others}][{letters}]", text) for text in longer):
            pattern = f"{SPACE}*[{letters}{others}]+|{SPACE}+|."
        else:
            pattern = f"{SPACE}*[{letters}]+|{SPACE}*[{others}]+|{SPACE}+|."
        return re.compile(pattern, re.DOTALL).findall

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by the joining rule itself."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[joined], at) for at in range(len(parts) - 1)
                     if (joined := parts[at] + parts[at + 1]) in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def last_pieces(self, text: str) -> list[Follow]:
        """For each prefix of ``text``, from the empty one on, the last piece of its encoding."""
        if self.tested >= self.most_kept:
            self.tested, self.follow = 0, {}
        table = [self.following("")]
        filled = 0
        for at, piece in self.automaton.iter(text):
            if at < filled:
                continue
            # A character that no piece ends with is a part of its own.
            for char in text[filled:at]:
                table.append(self.following(char))
            filled = at
            last = table[at + 1 - len(piece)][piece]
            if last is not None:
                table.append(last)
                filled += 1
        table.extend(map(self.following, text[filled:]))
        return table

    def following(self, piece: str) -> Follow:
        if piece not in self.follow:
            self.follow[piece] = Follow(piece, self)
        return self.follow[piece]

    def __missing__(self, text: str) -> bytes:
        table, end, found = self.last_pieces(text), len(text), []
        while end:
            piece = table[end].piece
            found.append(piece)
            end -= len(piece)
        ids = []
        for piece in reversed(found):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[value] for value in piece.encode())
        packed = pack(f"<{len(ids)}i", *ids)
        if len(text) <= 64:
            if len(self) >= self.most_kept:
                self.clear()
            self[text] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, without those for its beginning and end.

        They are packed as little-endian 32-bit integers.
        """
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.split(SPACE + text.replace(" ", SPACE))))

    def decode(self, packed: bytes) -> str:
        """The text that packed ids stand for.

        Ids of control pieces stand for nothing.  Bytes that are no UTF-8 become
        U+FFFD one by one.
        """
        ids = np.frombuffer(packed, "<i4").tolist()
        try:
            text = "".join(map(self.surfaces.__getitem__, ids))
        except KeyError:
            text = "".join(self._with_bytes(ids))
        first = next((number for number in ids if number not in self.hidden), None)
        return text[1:] if first in self.surfaces and self.pieces[first].startswith(SPACE) else text

    def _with_bytes(self, ids: list[int]) -> Iterator[str]:
        waiting = bytearray()
        for number in ids:
            if self.byte_values.get(number, 0) >= 128:
                waiting.append(self.byte_values[number])
                continue
            if waiting:
                yield decode_bytes(bytes(waiting))
                waiting.clear()
            yield self.surfaces.get(number, "")
        yield decode_bytes(bytes(waiting))


def decode_bytes(data: bytes) -> str:
    """UTF-8 as text, each byte that isn't part of a character as U+FFFD."""
    text = []
    while data:
        try:
            text.append(data.decode())
            break
        except UnicodeDecodeError as error:
            text.append(data[:error.start].decode() + "�")
            data = data[error.start + 1:]
    return "".join(text)


def share_model(spark: SparkSession, path: str) -> str:
    """Send a model file to every executor; returns the name to load it by there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@cache
def shared_pieces(name: str) -> PieceEncoder:
    """The encoder of a shared model file, kept by each Python worker between tasks."""
    with open(SparkFiles.get(name), "rb") as model:
        return PieceEncoder(model.read())


def encode_and_decode_pieces(docs: DataFrame, model_path: str, rows_at_once: int = 64) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each whole text, and ``decoded``, their text.

    A null text is encoded like an empty one, to no ids.  The strings of control
    pieces are ordinary text.  Columns named ``ids`` and ``decoded`` are replaced;
    rows keep their others, and repeated rows stay.  An empty table gives no rows.

    The worker sends its results on after every ``rows_at_once`` rows, so it never
    holds those of a whole Arrow batch.
    """
    name = share_model(docs.sparkSession, model_path)
    docs = docs.drop("ids", "decoded")
    schema = StructType([*docs.schema, StructField("ids", ArrayType(IntegerType())),
                         StructField("decoded", StringType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = shared_pieces(name)
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                packed = [encoder.encode(text or "") for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                decoded = pa.array(map(encoder.decode, packed), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, ids, decoded],
                    names=[*part.schema.names, "ids", "decoded"])

    return docs.mapInArrow(convert, schema)
