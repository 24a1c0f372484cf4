"""Made-up texts for the tests: random words, copies, edited copies, odd rows."""

import random

ODD = [None, "", "   ", "\t\n", "one", "one two", "a b c", "x " * 30_000]


def sentence(rng: random.Random, n: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def frame(spark, texts, first=0):
    rows = [(first + i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
