"""Judge texts by simple counts and by how well a public tokenizer's vocabulary fits them.

Ordinary prose in a language that the vocabulary covers takes few tokens per character
(fertility), seldom falls back to single bytes, and spreads over many tokens. Garbled text,
markup, encoded data and endless repetition leave those bands, which differ by script.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import free_name, texts_in_small_batches

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How a text is cut before its pieces are encoded: contractions, words, numbers, marks, space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
# First code points of script ranges beyond ASCII, in order, and the script from there on.
SCRIPTS = ((0x80, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "other"), (0x590, "hebrew"),
           (0x600, "arabic"), (0x780, "other"), (0x900, "indic"), (0xE00, "thai"), (0xE80, "other"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "symbols"),
           (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
           (0xE000, "symbols"), (0xF900, "han"), (0xFB00, "other"), (0x1F000, "symbols"), (0x20000, "han"), (0xE0000, "symbols"))
# Per script: least and most characters per token, most byte-fallback share, least entropy in bits.
BANDS = {"latin": (1.3, 8.0, 0.10, 3.0), "greek": (0.8, 6.0, 0.15, 3.0), "cyrillic": (1.0, 6.0, 0.15, 3.0),
         "hebrew": (0.6, 4.0, 0.30, 3.0), "arabic": (0.6, 4.0, 0.30, 3.0), "indic": (0.3, 4.0, 0.80, 3.0),
         "thai": (0.3, 4.0, 0.80, 3.0), "hangul": (0.3, 3.0, 0.80, 3.0), "kana": (0.4, 3.0, 0.60, 3.0),
         "han": (0.4, 3.0, 0.60, 3.0), "symbols": (0.2, 8.0, 0.50, 3.0),
         # Living scripts that the vocabulary writes as bytes: each byte may be a token.
         "other": (0.2, 8.0, 1.00, 3.0)}
# The split pattern goes back over a run of white space, so a very long one is cut up first.
LONG_SPACE = re.compile(r"(\s{5000})")
COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, script string, chars_per_token double, byte_share double, entropy double")
NAMES = [c.split()[0] for c in COLUMNS.split(", ")]


def judge_quality(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` plus the counts, the fit to the vocabulary and the verdict ``kept`` of each text.

    ``base_failed``: fewer than 50 words, or over half of them in three-word windows that
    occur twice or more. ``kept``: that did not fail, and characters per token, byte share
    and token entropy lie in the bands of the text's main script. ``vocabulary`` is the path of a
    file of byte-pair ranks, by default the multilingual one in the folder that TOKENIZER_DIR
    names; byte fallback means tokens that hold only a part of a character. Null and empty texts have no words and fail. Input columns with the
    names of added ones are replaced.
    """
    @F.pandas_udf(COLUMNS)
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = [_judged(t or b"", vocabulary) for t in texts]
        return pd.DataFrame(rows, columns=NAMES)

    texts_in_small_batches(docs)
    docs = docs.drop(*NAMES)
    mark = free_name(docs, "quality")
    return docs.withColumn(mark, judge(F.col(text_col).cast("binary"))).select("*", f"{mark}.*").drop(mark)


def _judged(text: bytes, vocabulary: str | None) -> tuple:
    # bytes.split() cuts at ASCII white space alone.
    words = text.split()
    chars = sum(map(len, words)) - _continuation_bytes(text)
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > 50 * len(words)
    script = _main_script(text)
    per_token, byte_share, entropy = _fit(text, chars, vocabulary)
    low, high, most_bytes, least_entropy = BANDS[script]
    kept = not failed and low <= per_token <= high and byte_share <= most_bytes and entropy >= least_entropy
    return (len(words), chars, sum(map(text.count, (SYMBOLS[i:i + 1] for i in range(len(SYMBOLS))))),
            repeated_lines(text), repeated, failed, kept, script, per_token, byte_share, entropy)


def _continuation_bytes(text: bytes) -> int:
    """UTF-8 bytes that do not start a character; none of them is white space."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in three-word windows found twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    # Numbering the pairs first keeps the products within 64 bits for any length.
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:len(again) + k] |= again
    return int(covered.sum())


def _main_script(text: bytes) -> str:
    """The script of most letters; ASCII letters are Latin."""
    codes = np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), np.uint32)
    ascii_letters = int(np.count_nonzero(((codes | 32) - 97) < 26))
    starts, names = zip(*SCRIPTS)
    found = np.bincount(np.searchsorted(starts, codes[codes >= starts[0]], side="right") - 1, minlength=len(names))
    totals: dict[str, int] = {"latin": ascii_letters}
    for name, n in zip(names, found.tolist()):
        totals[name] = totals.get(name, 0) + n
    return max(totals, key=lambda n: (totals[n], n == "latin"))


def _fit(text: bytes, chars: int, vocabulary: str | None) -> tuple[float, float, float]:
    """(characters per token, share of byte-fallback tokens, entropy of the tokens in bits)."""
    encoding, partial = _encoding(vocabulary)
    parts = filter(None, LONG_SPACE.split(text.decode(errors="replace")))
    ids = np.concatenate([[], *(encoding.encode_to_numpy(part, disallowed_special=()) for part in parts)]).astype(np.int64)
    if not len(ids):
        return 0.0, 0.0, 0.0
    counts = np.bincount(ids, minlength=len(partial))
    shares = counts[counts > 0] / len(ids)
    return chars / len(ids), float(counts[partial].sum() / len(ids)), float(-(shares * np.log2(shares)).sum())


@cache
def _encoding(vocabulary: str | None) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer, loaded once per Python worker, and which ids hold a part of a character."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    partial = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        partial[rank] = "\ufffd" in token.decode(errors="replace")
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), partial
