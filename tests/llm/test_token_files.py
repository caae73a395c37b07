"""Binary token files against the tokenizer's own ids, on made-up texts."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.token_files import END_ID, PLAIN, VOCABULARY, Encoder, mounted, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def own_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]


def test_files_hold_the_ids_of_all_documents_in_order(spark, scratch_dir, tokenizer):
    pick = random.Random(1)
    bits = ["the", "It's", " ", "  ", "\n", "\t", "\r", "\x1c", "　", "é", "́", "é", "ΑΣ", "中文", "😀", "'s", "12,5", "<|endoftext|>", "--"]
    texts = [None, "", " ", "word " * 50_000, "x" * 20_000] + ["".join(pick.choice(bits) for _ in range(pick.randint(1, 30))) for _ in range(300)]
    ids = pick.sample(range(-500, 5_000), len(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, shard int")
    write_token_files(docs, f"file://{scratch_dir}/corpus", shards=7)
    rows = read_token_files(spark, f"{scratch_dir}/corpus").select("id", "start", "token_ids").orderBy("id").collect()
    want, start = [], 0
    for i, text in sorted(zip(ids, texts)):
        want.append((i, start, own_ids(tokenizer, text)))
        start += len(want[-1][2])
    assert [tuple(r) for r in rows] == want
    # The files themselves, as a training job maps them.
    folder = f"{scratch_dir}/corpus"
    flat = [np.memmap(f"{folder}/{f}", "<u2", "r") for f in sorted(os.listdir(folder)) if f.endswith(".u16")]
    assert len(flat) > 1 and np.concatenate(flat).tolist() == [t for _, _, x in want for t in x]
    ends = [np.memmap(f"{folder}/{f}", "<u8", "r")[-1] for f in sorted(os.listdir(folder)) if f.endswith(".u64")]
    assert ends == np.cumsum([len(f) for f in flat]).tolist()


def test_odd_rows_keep_a_place_each(spark, scratch_dir, tokenizer):
    docs = spark.createDataFrame([(None, "b"), (1, "a"), (1, "a"), (1, None)], "doc_id int, text string")
    write_token_files(docs, f"{scratch_dir}/odd")
    rows = read_token_files(spark, f"{scratch_dir}/odd").orderBy("start").collect()
    assert [r.id for r in rows] == [None, 1, 1, 1]
    assert sorted(len(r.token_ids) for r in rows) == [1, 2, 2, 2]
    write_token_files(docs.limit(0), f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_other_vocabularies_see_the_whole_text(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  words\n\nand a line."
    write_token_files(spark.createDataFrame([(1, text)], "doc_id long, text string"), f"{scratch_dir}/bytes", path, end_id=50_256)
    ids = read_token_files(spark, f"{scratch_dir}/bytes").first().token_ids
    assert ids == Tokenizer.from_file(path).encode(text).ids + [50_256] and not Encoder(path).by_word


def test_pieces_of_words_are_merged_once(tokenizer):
    encoder, merged, whole = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), [], []
    merge, ids = encoder.merges, encoder._ids
    encoder.merges = lambda piece: merged.append(piece) or merge(piece)
    encoder._ids = lambda text: whole.append(text) or ids(text)
    text = "Naïve, (naïve) NAÏVE's naïve-naïve? 'naïve'\nnaïve"
    assert encoder.encode([text, text]) == [ids(text)] * 2
    assert len(merged) == len(set(merged)) == len(set(re.findall(r"'s|\w+|[^\w\s]+", text.lower()))) and not whole


def test_words_cut_here_have_the_ids_of_the_tokenizer():
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    pick = random.Random(2)
    # Made-up words: every plain character in each place, and mixed with others that need the whole word.
    odd = ["<|endoftext|>", "<", "İ", "Σ", "ς", "\u0308", "\u0331", "²", "½", "ª", "’", "\u00a0", "\u0085", "\t", "中", "😀", "'S", "'ll", "..."]
    words = [w for c in PLAIN for w in (c, f"a{c}", f"{c}b", f"A{c}B{c}{c}")]
    words += ["".join(pick.choice(pick.choice([PLAIN, "'strevmld", odd])) for _ in range(pick.randint(1, 12))) for _ in range(20_000)]
    assert encoder.encode(words) == [encoder._ids(w) for w in words]


def test_files_need_a_mounted_folder():
    assert mounted("file:///a%20b/c") == "/a b/c"
    with pytest.raises(ValueError):
        mounted("hdfs://store/corpus")


def test_documents_of_a_table(spark, sf_small, scratch_dir, tokenizer):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    write_token_files(docs, f"{scratch_dir}/table")
    found = {r.id: r.token_ids for r in read_token_files(spark, f"{scratch_dir}/table").collect()}
    assert found == {r.doc_id: own_ids(tokenizer, r.text) for r in docs.select("doc_id", "text").collect()}
    assert docs.where(F.length("text") > 20_000).count() > 0
