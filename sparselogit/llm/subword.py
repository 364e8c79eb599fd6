"""SentencePiece encoding and decoding with a shared-prefix trellis.

Texts are cut into marked words that no piece can cross. The distinct words of a
slice are sorted, which lays them out as a depth-first walk of their trie, and each
word keeps the forward states of the prefix that it shares with the word before it.

For a unigram model a state is the best score up to that character. For a merge (BPE)
model it is the last piece of the prefix's own encoding: a piece may follow another
exactly if merging the two together leaves them as they are, so every prefix has one
valid last piece and no merge has to be undone.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.llm.tables import fresh_name, list_rows, map_arrow, slices
from sparselogit.sources.tables import read_table

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
# Words whose encoding a task keeps between slices.
KEPT_WORDS = 150_000
# Larger slices have more words that share prefixes.
ENCODED_BYTES = 2 << 20
DECODED_ROWS = 1000


def _fields(data: bytes):
    """(number, value) of each field of a protocol-buffer message."""
    at = 0

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, data[at:at + size]
            at += size


class PieceModel:
    """Pieces, scores and settings of a SentencePiece model file."""

    def __init__(self, data: bytes):
        self.pieces: list[str] = []
        self.scores: list[float] = []
        self.kinds: list[int] = []
        self.model_type, self.dummy_prefix, self.trim_spaces = UNIGRAM, True, True
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append(piece.get(1, b"").decode())
                self.scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
                self.kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                self.model_type = dict(_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                settings = dict(_fields(value))
                if settings.get(2):
                    raise ValueError("models with a character normalisation table are not supported")
                self.dummy_prefix, self.trim_spaces = bool(settings.get(3, 1)), bool(settings.get(4, 1))
        if self.model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if USER_DEFINED in self.kinds:
            raise ValueError("models with user-defined pieces are not supported")
        self.ids = {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == NORMAL}
        self.unknown = self.kinds.index(UNKNOWN) if UNKNOWN in self.kinds else 0
        self.byte_ids = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == BYTE}
        # A suffix of some piece has that piece's id if it is one itself, else None.
        self.suffixes: dict[str, int | None] = {}
        for piece in self.ids:
            for start in range(len(piece)):
                self.suffixes.setdefault(piece[start:], self.ids.get(piece[start:]))
        self.words = self._word_pattern()

    def _word_pattern(self) -> re.Pattern:
        """Cuts marked text where no piece can reach across: before a mark, between a
        letter and another character, and around characters that no piece has. A cut
        that some piece of the model does cross is not made."""
        pairs = [(x, y) for p in self.ids for x, y in zip(p, p[1:])]
        known = sorted({c for p in self.ids for c in p} - {MARK})
        groups = [[c for c in known if c.isalpha()], [c for c in known if not c.isalpha()]]
        if any(MARK not in (x, y) and x.isalpha() != y.isalpha() for x, y in pairs):
            groups = [known]
        classes = ["".join(map(re.escape, g)) for g in groups if g]
        if any(y == MARK != x for x, y in pairs):
            return re.compile(f"[{MARK}{''.join(map(re.escape, known))}]+|.", re.DOTALL)
        return re.compile("|".join([*(f"{MARK}*[{c}]+" for c in classes), f"{MARK}+|."]), re.DOTALL)

    def marked(self, text: str) -> str:
        if self.trim_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        if not text:
            return ""
        return (MARK if self.dummy_prefix else "") + text.replace(" ", MARK)

    def spelled(self, character: str) -> list[int]:
        """A character without a piece: its bytes, or the unknown piece."""
        if self.byte_ids:
            return [self.byte_ids[b] for b in character.encode()]
        return [self.unknown]


class Trellis:
    """Forward states along one path of the trie of words."""

    def __init__(self, model: PieceModel):
        self.model, self.word = model, ""
        self.starts, self.lasts, self.best = [0], [None], [0.0]
        self.fits: dict[tuple, bool] = {}
        self.worst = min(model.scores, default=0.0) - 10.0

    def merged(self, text: str) -> list[str]:
        """Merge neighbours while some pair makes a piece, the best-scored and leftmost first."""
        ids, scores, parts = self.model.ids, self.model.scores, list(text)
        while True:
            best = max(((scores[i], -k) for k in range(len(parts) - 1)
                        if (i := ids.get(parts[k] + parts[k + 1])) is not None), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _follows(self, last, piece, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when their text is merged anew."""
        if len(self.fits) > 2_000_000:
            self.fits.clear()
        fits = self.fits[last, piece] = self.merged(left + right) == ([left, right] if left else [right])
        return fits

    def _extend_merges(self, word: str, end: int) -> None:
        """Find the last piece of each longer prefix under a merge model."""
        starts, lasts, fits, suffixes = self.starts, self.lasts, self.fits, self.model.suffixes
        for end in range(end, len(word) + 1):
            start = end - 1
            while True:
                part = word[start:end]
                piece = suffixes.get(part, part)
                if piece is part and start < end - 1:
                    raise AssertionError(f"no last piece for {word[:end]!r}")
                if piece is None and start == end - 1:
                    piece = part
                if piece is not None:
                    last = lasts[start]
                    ok = fits.get((last, piece))
                    if ok is None:
                        ok = self._follows(last, piece, word[starts[start]:start], part)
                    if ok:
                        break
                start -= 1
            starts.append(start)
            lasts.append(piece)

    def _extend_scores(self, word: str, end: int) -> None:
        """Find the best-scored last piece of each longer prefix under a unigram model."""
        starts, lasts, best = self.starts, self.lasts, self.best
        scores, suffixes = self.model.scores, self.model.suffixes
        for end in range(end, len(word) + 1):
            part = word[end - 1:end]
            piece = suffixes.get(part)
            found = (best[end - 1] + (self.worst if piece is None else scores[piece]), end - 1, part if piece is None else piece)
            for start in range(end - 2, -1, -1):
                piece = suffixes.get(word[start:end], -1)
                if piece == -1:
                    break
                if piece is not None and best[start] + scores[piece] > found[0]:
                    found = (best[start] + scores[piece], start, piece)
            best.append(found[0])
            starts.append(found[1])
            lasts.append(found[2])

    def encode(self, word: str) -> list[int]:
        """The word's piece ids; states of the prefix shared with the last word are reused."""
        shared = 0
        for a, b in zip(self.word, word):
            if a != b:
                break
            shared += 1
        del self.starts[shared + 1:], self.lasts[shared + 1:], self.best[shared + 1:]
        (self._extend_merges if self.model.model_type == BPE else self._extend_scores)(word, shared + 1)
        self.word = word
        starts, lasts = self.starts, self.lasts
        out, end = [], len(word)
        while end:
            piece = lasts[end]
            if type(piece) is int:
                out.append(piece)
            else:
                out.extend(reversed(self.model.spelled(piece)))
            end = starts[end]
        out.reverse()
        return out


@lru_cache(maxsize=1)
def _encoding_state(data: bytes) -> tuple[PieceModel, Trellis, dict]:
    """A worker process keeps its model and what it has learned between tasks."""
    model = PieceModel(data)
    return model, Trellis(model), {}


def _encoder(data: bytes, text_col: str):
    def run(batches):
        model, trellis, known = _encoding_state(data)
        for batch in batches:
            for part in slices(batch, text_col, ENCODED_BYTES):
                texts = [model.words.findall(model.marked(t or "")) for t in part.column(text_col).to_pylist()]
                if len(known) > KEPT_WORDS:
                    known.clear()
                used = set().union(*texts)
                for word in sorted(used.difference(known)):
                    known[word] = array("i", trellis.encode(word)).tobytes()
                index = dict(zip(used, range(len(used))))
                flat = np.frombuffer(b"".join([known[w] for w in index]), np.int32)
                sizes = np.array([len(known[w]) // 4 for w in index], np.int64)
                at = np.concatenate([np.fromiter(map(index.__getitem__, words), np.int64, len(words)) for words in texts])
                counts = sizes[at]
                ends = np.cumsum(counts)
                first = np.cumsum(sizes) - sizes
                ids = flat[np.repeat(first[at] - (ends - counts), counts) + np.arange(len(at) and ends[-1])]
                words_upto = np.cumsum([0, *map(len, texts)])
                bounds = np.concatenate([[0], ends])[words_upto].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids), mask=part.column(text_col).is_null())
                yield pa.record_batch([*part.columns, lists], [*part.schema.names, "ids"])
    return run


def _decoder(data: bytes, ids_col: str):
    def run(batches):
        model = PieceModel(data)
        spelled = [b"" if k == CONTROL else " ⁇ ".encode() if k == UNKNOWN else bytes([int(p[3:5], 16)])
                   if k == BYTE else p.replace(MARK, " ").encode() for p, k in zip(model.pieces, model.kinds)]
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                column = part.column(ids_col)
                flat, bounds = list_rows(column)
                texts = []
                for a, b, null in zip(bounds[:-1].tolist(), bounds[1:].tolist(), column.is_null().to_pylist()):
                    text = b"".join([spelled[i] for i in flat[a:b].tolist()]).decode(errors="replace")
                    texts.append(None if null else text[1:] if model.dummy_prefix and text[:1] == " " else text)
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])
    return run


def _model_bytes(model_path: str) -> bytes:
    with open(model_path, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """`docs` with a last column `ids_col` holding each text's piece ids.

    An empty text has an empty list and a null text a null one. All rows and other
    columns stay as they are; `ids_col` must not exist yet.
    """
    if fresh_name(docs, ids_col) != ids_col:
        raise ValueError(f"column {ids_col} exists already")
    schema = docs.withColumn(ids_col, F.lit(None).cast("array<int>")).schema
    return map_arrow(docs, _encoder(_model_bytes(model_path), text_col), schema)


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """`encoded` with a last column `text_col` holding the text that the ids spell.

    A null list gives a null text. `text_col` must not exist yet.
    """
    if fresh_name(encoded, text_col) != text_col:
        raise ValueError(f"column {text_col} exists already")
    schema = encoded.withColumn(text_col, F.lit(None).cast("string")).schema
    return map_arrow(encoded, _decoder(_model_bytes(model_path), ids_col), schema)


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's piece ids and the text decoded from them: doc_id, token_ids, decoded."""
    path = model_path or default_model()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decode_pieces(encode_pieces(docs, path).select("doc_id", "token_ids"), path)
