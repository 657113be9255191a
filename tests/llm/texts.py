"""Invented texts for the corpus tests."""

import os
import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se") for b in ("n", "t", "ra", "vel", "dor", "sik", "pu", "mb")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Random words; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(words))


def frame(spark, texts):
    """Documents with ids from 0, or from (id, text) pairs, in three partitions."""
    rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "src0", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def odd_texts() -> list:
    """Null, empty and blank texts, signs of other scripts, and a long text."""
    return [None, "", " \t\n ", "x", "  two  spaces \n\n and\x0blines ", "Ünïcode İ. ﬁ 가 🙂 á 'S don't",
            "<|endoftext|> </s> ▁a ▁", "lo " * 3000, prose(1, 5000), prose(2, 60), prose(2, 60), "a" * 2000]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
