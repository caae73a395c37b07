"""Write the token ids of a corpus as flat binary files that training jobs map into memory.

A folder holds, for each run (shard) of documents in ascending order of their ids:

- ``tokens-00000.u16`` (or ``.u32``, for vocabularies that need it): all ids, one after the
  other, as little-endian unsigned integers;
- ``offsets-00000.u64``: as little-endian unsigned 64-bit integers, the number of ids in the
  whole corpus before each of the shard's documents, and before what follows its last one;

and ``documents``, a Parquet table that tells the shard and place of each document. Any
document is read by two offsets and one slice, without reading what lies before it.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import cache
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shopflow.llm.frames import texts_in_small_batches
from shopflow.llm.memo import WordMemo
from shopflow.session import shuffle_partitions

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
ROWS = 500  # documents whose ids are held at a time
WORDS = 200_000  # words, and pieces of words, that are surely remembered

# How a vocabulary folds text and cuts it into the pieces that it merges on their own.
CUTTING = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
# Latin and Cyrillic letters that folding turns into one letter, whatever stands beside them.
LETTERS = "".join(c for c in map(chr, [*range(0x80), *range(0xC0, 0x180), *range(0x400, 0x530)]) if c.isalpha() and len(c.lower()) == 1)
PLAIN = LETTERS + "0123456789" + string.punctuation
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+").findall
# Merges work on one printable character for each byte.
BYTE_LETTERS = {ord(c): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0] for c in LETTERS}


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID,
                      shards: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the files described above.

    ``folder`` is new and must be a path that every machine has mounted, since files are
    mapped into memory. ``vocabulary`` is the path of a tokenizer file, by default the 49k
    one in the folder that TOKENIZER_DIR names. ``shards`` defaults to the shuffle partitions.

    Null and empty texts have the end id alone. Null ids come first; rows that repeat an id
    are documents of their own, in the order of a hash of their texts. An empty table gives
    an empty ``documents`` table and no files. Other columns are not looked at.

    A task writes under a name of its own and renames the whole file, and a repeated task
    writes the same ids, so lost executors and doubled tasks leave no half-written file.
    """
    spark, local = docs.sparkSession, mounted(folder)
    texts_in_small_batches(docs)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard, place = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], encoder.kind).tobytes()
        with _Replaced(_path(local, "tokens", shard, encoder.suffix)) as out:
            for batch in batches:
                for start in range(0, len(batch), ROWS):
                    rows = batch.iloc[start:start + ROWS]
                    sizes = [out.write(ids + end) // len(end) for ids in encoder.encode([t or "" for t in rows["text"]])]
                    yield pd.DataFrame({"id": rows["id"], "shard": shard, "suffix": encoder.suffix,
                                        "place": np.arange(place, place + len(sizes)), "n_tokens": sizes})
                    place += len(sizes)

    def index(documents: pd.DataFrame) -> pd.DataFrame:
        documents = documents.sort_values("place")
        starts = int(documents["base"].iloc[0]) + np.concatenate([[0], documents["n_tokens"].cumsum()])
        with _Replaced(_path(local, "offsets", int(documents["shard"].iloc[0]), "u64")) as out:
            out.write(starts.astype("<u8").tobytes())
        return documents[["shard"]].head(1)

    order = ["id", F.xxhash64("text")]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    (texts.repartitionByRange(shards or shuffle_partitions(spark), *order).sortWithinPartitions(*order)
     .mapInPandas(write, f"id {kind}, shard int, suffix string, place long, n_tokens long")
     .write.parquet(f"{folder}/documents"))
    listed = spark.read.parquet(f"{folder}/documents").select("shard", "place", "n_tokens")
    # One row per shard: where it starts is the sum of those before it.
    bases = listed.groupBy("shard").agg(F.sum("n_tokens").alias("size")).select("shard", F.coalesce(F.sum("size").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    listed.join(bases, "shard").groupBy("shard").applyInPandas(index, "shard int").count()


def read_token_files(spark: SparkSession, folder: str, measure: Callable[[np.ndarray], object] | None = None,
                     kind: str = "array<int>") -> DataFrame:
    """One row per document of the files in ``folder``: id, start, n_tokens, token_ids.

    ``start`` is the number of ids in the corpus before the document. With ``measure``, the last
    column is what that function makes of the ids, of Spark type ``kind``, and is called
    ``measured``; the ids themselves are then not sent through Spark.
    """
    name = "measured" if measure else "token_ids"
    measure = measure or (lambda ids: ids.astype(np.int32))
    local = mounted(folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (shard, suffix), rows in batch.groupby(["shard", "suffix"], sort=False):
                ids = np.memmap(_path(local, "tokens", shard, suffix), f"<{suffix[0]}{int(suffix[1:]) // 8}", "r")
                offsets = np.memmap(_path(local, "offsets", shard, "u64"), "<u8", "r").astype(np.int64)
                for at in range(0, len(rows), ROWS):
                    part = rows.iloc[at:at + ROWS]
                    place = part["place"].to_numpy()
                    cuts = np.stack([offsets[place], offsets[place + 1]], axis=1) - offsets[0]
                    yield pd.DataFrame({"id": part["id"], "start": offsets[place], "n_tokens": cuts[:, 1] - cuts[:, 0],
                                        name: [measure(ids[a:b]) for a, b in cuts]})

    documents = spark.read.parquet(f"{folder}/documents")
    id_kind = documents.schema["id"].dataType.simpleString()
    return (documents.select("id", "shard", "suffix", "place")
            .mapInPandas(read, f"id {id_kind}, start long, n_tokens long, {name} {kind}"))


def mounted(folder: str) -> str:
    """The plain path of a folder that may be given as a file: address."""
    address = urlparse(folder)
    if address.scheme not in ("", "file"):
        raise ValueError(f"token files are mapped into memory and need a mounted folder, not {folder}")
    return unquote(address.path) if address.scheme else folder


def _path(folder: str, name: str, shard: int, suffix: str) -> str:
    return os.path.join(folder, f"{name}-{shard:05d}.{suffix}")


class _Replaced:
    """A file that gets its name only once it is whole; an empty one gets none."""

    def __init__(self, path: str):
        context = TaskContext.get()
        self.path, self.draft = path, f"{path}.{context.taskAttemptId()}"

    def __enter__(self):
        os.makedirs(os.path.dirname(self.path), exist_ok=True)
        self.file = open(self.draft, "wb")
        return self.file

    def __exit__(self, error, *_) -> None:
        size = self.file.tell()
        self.file.close()
        if error or not size:
            os.remove(self.draft)
        else:
            os.replace(self.draft, self.path)


class Encoder:
    """A tokenizer that gives the ids of texts as bytes.

    A vocabulary that writes nothing for white space encodes each word by itself, so a word
    seen before need not be encoded again. Others get the whole text at once.

    Where the vocabulary folds and cuts words in the way of ``CUTTING``, new words of plain
    characters are cut here, and pieces seen before ("word" of "Word," and "(word)") are known
    too: only new pieces go to the vocabulary's merges. Words with any other character go to
    the tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.kind, self.suffix = ("<u2", "u16") if small else ("<u4", "u32")
        self.by_word = not self._ids(" \n ")
        settings = json.loads(self.tokenizer.to_str())
        cuts = self.by_word and {k: settings[k] for k in CUTTING} == CUTTING
        # A special token may stand inside a word; none of its first characters is plain.
        special = {t.content[0] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.plain = re.compile(f"[{re.escape(''.join(c for c in PLAIN if c not in special))}]+").fullmatch
        self.merges = self.tokenizer.model.tokenize
        self.pieces = WordMemo(self._piece, WORDS)
        self.memo = WordMemo(self._word if cuts else self._ids, WORDS)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [self._ids(t) for t in texts]
        return [b"".join(map(self.memo.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]

    def _word(self, word: str) -> bytes:
        if self.plain(word):
            return b"".join(map(self.pieces.__getitem__, PIECES(word.lower())))
        return self._ids(word)

    def _piece(self, piece: str) -> bytes:
        tokens = self.merges(piece if piece.isascii() else piece.translate(BYTE_LETTERS))
        return np.array([t.id for t in tokens], self.kind).tobytes()

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()


@cache
def _encoder(vocabulary: str | None) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return Encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
