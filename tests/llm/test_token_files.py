"""Files give back exactly what the tokenizer returns, and can be read in part."""

import os
import random

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from kerbside.llm.token_files import Encoder, new_token_folder, read_token_files, write_token_files
from tests.llm.texts import ODD, frame, sentence

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# Made up to meet every split rule of the tokenizer.
TRICKY = [" a", "a ", "a  b", "a \n b", "a\n\nb c", "it's 12 o'clock 's", "x y z", "a 　b", "q\0r s", "<|endoftext|> a<|endoftext|> b", "é漢 字 🙂 !?", "a\x1cb c\x85 d", "tab\t x\ty"]


def test_encoder_equals_the_library():
    rng = random.Random(6)
    texts = TRICKY + [t or "" for t in ODD] + ["".join(rng.choice("abs'1 .,\n\téЖ²— \u2003") for _ in range(60)) for _ in range(2_000)]
    tokenizer = Tokenizer.from_file(PATH)
    import numpy as np

    for got, text in zip(Encoder(PATH, most=500).encode(texts), texts):
        assert np.frombuffer(got, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_repeated_pieces_are_looked_up_once():
    class Counted(dict):
        lookups = 0

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    encoder = Encoder(PATH)
    encoder.known = Counted()
    texts = ["one two, trois Жук\n" * 50] * 20
    got = encoder.encode(texts)
    assert encoder.known.lookups <= len(encoder.known) < 10
    assert got == encoder._ids(texts)


def test_round_trip_in_order(spark):
    rng = random.Random(7)
    texts = ODD + TRICKY + [sentence(rng, rng.randrange(300)) for _ in range(400)]
    docs = frame(spark, texts).orderBy("n_chars").repartition(5)
    path = new_token_folder(spark)
    write_token_files(docs, path, PATH, 2)
    rows = sorted(read_token_files(spark, path).collect())
    tokenizer, start = Tokenizer.from_file(PATH), 0
    for i, (r, text) in enumerate(zip(rows, texts, strict=True)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (i, start, len(ids), ids)
        start += len(ids)
    assert read_token_files(spark, path, ()).columns == ["doc_id", "start", "n_tokens"]
    file = next(f for f in os.listdir(path.removeprefix("file:")) if f.endswith(".parquet"))
    group = pq.ParquetFile(os.path.join(path.removeprefix("file:"), file)).metadata.row_group(0)
    kinds = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in kinds["doc_id"].encodings and "RLE_DICTIONARY" in kinds["ids"].encodings
    assert all(c.has_column_index and c.has_offset_index for c in kinds.values())


def test_no_rows(spark):
    path = new_token_folder(spark)
    write_token_files(frame(spark, []), path, PATH, 2)
    assert read_token_files(spark, path).count() == 0
