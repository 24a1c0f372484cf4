"""Counts equal those of the tokenizer for whole texts, also where texts are cut and words forgotten."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm.batches import Memory, parts
from kerbside.llm.token_counts import Counter, token_count
from tests.llm.texts import ODD, frame, sentence

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Made up to meet the rules of the tokenizer: contractions, digits, marks that combine, white space of all kinds.
TRICKY = ["It's 12 O'CLOCK 's", "a b　c\x1cd\x85e", "é ́x", "<|endoftext|> a<|endoftext|>b", "漢字かな " * 50, "ΑΣ ΑΣΑ", "🙂🙂!?", "x" * 5_000]


def exact(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


def test_counts_equal_the_tokenizers(spark):
    rng = random.Random(3)
    texts = ODD + TRICKY + ["".join(rng.choice("abS'1 .,\n\té́Ж²—  ") for _ in range(80)) for _ in range(500)]
    rows = frame(spark, texts).select("doc_id", token_count(F.col("text"), PATH).alias("n")).collect()
    assert [r.n for r in sorted(rows)] == exact(texts)


def test_small_batches_and_a_small_memory_change_nothing():
    rng = random.Random(4)
    texts = [sentence(rng, 400) for _ in range(20)] + TRICKY + [None]
    assert Counter(PATH, memory=20_000).count(pa.array(texts), batch=700).tolist() == exact(texts)


def test_a_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError):
        Counter(os.path.join(os.path.dirname(PATH), "byte_bpe_50k.json"))


def test_no_rows(spark):
    assert frame(spark, []).select(token_count(F.col("text"), PATH)).collect() == []


def test_parts_give_back_the_text():
    text = b"one two  three\nfour " + b"x" * 30 + b" end"
    assert b"".join(parts(text, 5)) == text and len(list(parts(text, 5))) > 3
    assert list(parts(b"", 5)) == [b""]


def test_frequent_keys_stay_in_memory():
    asked, memory = [], Memory(2_000)
    for i in range(200):
        memory.learn({b"often", b"%d" % i}, lambda keys: asked.extend(keys) or keys)
    assert asked.count(b"often") == 1 and len(asked) == 201 and len(memory.held) + len(memory.before) < 50
