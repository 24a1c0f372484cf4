"""Queries over a folder of small made-up tables return whole results, reckoned here over lists."""

import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from kerbside.llm import queries
from tests.llm.test_merkle import digest, plain_tree
from tests.llm.test_resampling import plain
from tests.llm.texts import ODD, sentence

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, root = random.Random(11), tmp_path_factory.mktemp("tables")
    # Made-up texts over a few lines each, of three sources and one without.
    texts = ODD + ["\n".join(sentence(rng, rng.randrange(1, 40), 200) for _ in range(rng.randrange(1, 5))) for _ in range(150)]
    rows = [(i, t, rng.choice(["en", None]), rng.choice([None, "a", "b", "é"]), len(t) if t else None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(4).write.parquet(str(root / "documents.parquet"))
    items = [(i, sentence(rng, 30, 80)) for i in range(12)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(root / "benchmark.parquet"))
    return str(root), rows, items


def test_large_ids_stay_exact_beside_missing_ones(spark, tmp_path):
    rng, big = random.Random(5), 1 << 60
    passage = sentence(rng, 60)
    rows = [(i, passage, None, None, None) for i in (big + 1, None, big + 2)]
    spark.createDataFrame(rows, DOCUMENTS).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pages = [(i, "http://a.example/", "<p>x") for i in (big + 1, None, big + 2)]
    spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1).write.parquet(str(tmp_path / "pages.parquet"))
    root, ids = str(tmp_path), {big + 1, None, big + 2}
    assert {r.doc_id for r in queries.text_log_probabilities(spark, root).collect()} == ids
    assert [r.doc_id for r in queries.token_index(spark, root).orderBy("start").collect()] == [big + 1, big + 2, None]
    assert {(r.doc_id, r.n_removed) for r in queries.without_repeated_passages(spark, root).collect()} == {(big + 1, 0), (big + 2, 60), (None, 60)}
    assert {r.doc_id for r in queries.leaked_items(spark, root).collect()} == ids
    assert {r.page_id for r in queries.page_texts(spark, root).collect()} == ids


def test_token_counts(spark, tables):
    root, rows, _ = tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = queries.token_counts(spark, root)
    assert got.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows]
    assert sorted(map(tuple, got.collect())) == [(*r, r[2] > 2048) for r in want] and any(r[2] > 2048 for r in want)


def test_manifest_audit(spark, tables):
    root, rows, _ = tables

    def leaf(i, text, lang, source, n_chars):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n_chars, text)))

    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [[r for r in rows if r[3] == s] for s in sources]
    trees = [plain_tree([leaf(*r) for r in g]) for g in groups]
    top, above = plain_tree([t[0] for t in trees])
    want = {}
    for group, (subroot, paths), upper in zip(groups, trees, above):
        for row, path in zip(group, paths):
            touched = row[1] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0
            node = leaf(row[0], row[1].replace("\n", "") if touched else row[1], *row[2:])
            for before, after in path + upper:
                node = digest(before + node + after)
            proof = digest("".join(before + after for before, after in path + upper))
            want[row[0]] = (leaf(*row), subroot, top, proof, node, node == top)
    got = queries.manifest_audit(spark, root)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want
    assert {w[-1] for w in want.values()} == {True, False}


def test_benchmark_like_draw(spark, tables):
    root, rows, items = tables
    got = queries.benchmark_like_draw(spark, root)
    assert got.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain([r[1] for r in rows], [t for _, t in items], 1, 10_000, 10, 20, 2024)
