"""SentencePiece encoding and decoding of whole texts by a streaming Viterbi search.

The search goes through a text once and keeps, for each position, the last piece of the
best path that ends there. In a byte-pair model that path is the model's own encoding of
the text so far, and a piece can follow another only if the model would not merge across
their border (:meth:`PieceCodec._holds`), which leaves one choice per position. A later
piece can only reach back by the length of the longest piece, so once all paths from that
window run through one boundary, everything before it is final: its ids are given out and
forgotten. Memory is bounded by the window, however long the text is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import free_name, texts_in_small_batches
from shopflow.llm.memo import WordMemo

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
MOST_BORDERS = 250_000  # pairs of pieces that a Python worker remembers
ROWS = 200  # texts whose ids are held at a time


def encode_texts(docs: DataFrame, model: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``token_ids`` and ``lossless`` (decoding the ids gives back the text).

    ``model`` is the path of a byte-pair SentencePiece model that every Python worker can
    read; by default the 32k model in the folder that TOKENIZER_DIR names. A null text has
    null in both columns, an empty one no ids. Input columns of those names are replaced.
    """

    @F.pandas_udf("token_ids array<int>, lossless boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of(model)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                texts = batch.iloc[start:start + ROWS]
                ids = [None if t is None else codec.encode(t) for t in texts]
                yield pd.DataFrame({"token_ids": ids, "lossless": [
                    None if t is None else codec.decode(i.tolist()) == t for t, i in zip(texts, ids)]})

    texts_in_small_batches(docs)
    docs = docs.drop("token_ids", "lossless")
    mark = free_name(docs, "encoded")
    return docs.withColumn(mark, encode(text_col)).select("*", f"{mark}.*").drop(mark)


def decode_texts(encoded: DataFrame, model: str | None = None, ids_col: str = "token_ids",
                 text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its token ids in ``text_col``; null ids give a null text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        codec = codec_of(model)
        return pd.Series([None if i is None else codec.decode(i) for i in ids], dtype=object)

    return encoded.withColumn(text_col, decode(ids_col))


@cache
def codec_of(model: str | None) -> PieceCodec:
    """The codec of a model file, loaded once per Python worker."""
    return PieceCodec(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


class PieceCodec:
    """Encodes as the model's own library does, and any text comes back whole.

    A literal ``▁``, which stands for a space in the pieces, is written as its bytes.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        kinds = [(i, model.id_to_piece(i)) for i in range(model.vocab_size())]
        self.byte_ids = {int(p[1:-1], 16): i for i, p in kinds if model.is_byte(i)}
        self.ids = {p: i for i, p in kinds if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.bytes_of = [b""] * model.vocab_size()
        for piece, i in self.ids.items():
            self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        # If no piece goes on past the end of a word, all paths meet at each space after one.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.memo = WordMemo(lambda word: np.fromiter(self.search(SPACE + word), np.int32).tobytes())
        self.borders: dict[int, bool] = {}
        self.pieces = {i: p for p, i in self.ids.items()}
        # Finds the pieces that end at each position. A piece that the model never writes,
        # not even for its own text, is left out.
        self.halves = {p: h for p in self.ids if len(p) > 1 and (h := self._halves(p))}
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) == 1 or piece in self.halves:
                self.matcher.add_word(piece, (i, len(piece)))
        self.matcher.make_automaton()

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.array([], np.int32)
        if self.by_word and SPACE not in text and "  " not in text and text[0] != " " != text[-1]:
            return np.frombuffer(b"".join(map(self.memo.__getitem__, text.split(" "))), np.int32)
        ids: list[int] = []
        for k, part in enumerate((" " + text).split(SPACE)):
            if k:
                ids.extend(self.byte_ids[b] for b in SPACE.encode())
            ids.extend(self.search(part.replace(" ", SPACE)))
        return np.array(ids, np.int32)

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")[1:]

    def search(self, text: str) -> Iterator[int]:
        """The ids of ``text``, given out as soon as they are final."""
        borders, many, window = self.borders, len(self.bytes_of), 4 * self.longest
        # The last piece, and its length, of the path that ends at base + k. Piece -1 stands
        # for the start, and for a character that is written as bytes.
        base, last, length = 0, [-1], [0]
        done = 0  # characters up to which the path is known
        for end, (piece, size) in self.matcher.iter(text):
            if end < done:
                continue
            while done < end:
                last.append(-1)
                length.append(1)
                done += 1
            before = last[end + 1 - size - base]
            if before >= 0:
                holds = borders.get(before * many + piece)
                if not (self._holds(before, piece) if holds is None else holds):
                    continue
            last.append(piece)
            length.append(size)
            done += 1
            if done - base > window:
                kept = self._meeting(length)
                yield from self._ids(text, base, last, length, kept)
                base, last, length = base + kept, last[kept:], length[kept:]
        last.extend([-1] * (len(text) - done))
        length.extend([1] * (len(text) - done))
        yield from self._ids(text, base, last, length, len(last) - 1)

    def _meeting(self, length: list[int]) -> int:
        """The latest boundary that the paths to all positions of the window share."""
        ends = set(range(len(length) - self.longest, len(length)))
        while len(ends) > 1:
            furthest = max(ends)
            ends.remove(furthest)
            ends.add(furthest - length[furthest])
        return ends.pop()

    def _ids(self, text: str, base: int, last: list[int], length: list[int], end: int) -> list[int]:
        """The ids on the path from the window's start to ``end``."""
        ids: list[int] = []
        while end > 0:
            if last[end] >= 0:
                ids.append(last[end])
            else:
                ids.extend(self.byte_ids[b] for b in reversed(text[base + end - 1].encode()))
            end -= length[end]
        return ids[::-1]

    def _holds(self, left: int, right: int) -> bool:
        """True if the model, writing the joint text of two pieces, does not merge across their border.

        Goes back through the merges that made the two pieces, latest first. At each stage
        the parts that touch the border would have merged if their joint piece had been due
        before the merge that is undone; of equal scores the leftmost merge comes first.
        """
        a, b, holds = self.pieces[left], self.pieces[right], True
        bar, ties = -np.inf, True
        while True:
            joint = self.scores.get(a + b, -np.inf)
            if joint > bar or (ties and joint == bar > -np.inf):
                holds = False
                break
            made_a, made_b = (self.scores[p] if len(p) > 1 else np.inf for p in (a, b))
            if made_a == made_b == np.inf:
                break
            if made_a < made_b:
                bar, ties, a = made_a, False, self.halves[a][1]
            else:
                bar, ties, b = made_b, True, self.halves[b][0]
        if len(self.borders) >= MOST_BORDERS:
            self.borders.clear()
        self.borders[left * len(self.bytes_of) + right] = holds
        return holds

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes the piece; None if the model never writes it.

        Neighbours merge into the piece with the best score, leftmost first.
        """
        parts = list(piece)
        while len(parts) > 2:
            best = max(((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.scores), default=None)
            if best is None:
                return None
            at = -best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]
