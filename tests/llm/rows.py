"""Small made-up corpora for the tests, odd rows included."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, doc string, code int"


def corpus(n: int = 60, seed: int = 1) -> list[tuple]:
    """Made-up texts: copies, edited copies, repeated lines, nulls, blanks, one long text, a null id and source.

    The last columns have names that the operators use themselves.
    """
    rng = random.Random(seed)
    words = [a + b for a in ("ba", "ko", "mi", "tu", "ré", "lo") for b in ("s", "n", "ra", "tik", "a", "Xe")]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(rng.randint(1, 9))) for _ in range(n)]
    texts[5] = texts[6] = texts[9]
    texts[7] = texts[9] + " tail"
    texts[8] = texts[3] = "menu home about\n" + texts[8]
    texts[10], texts[11], texts[12], texts[13] = None, "", " \t\n ", "one"
    texts[14] = " ".join(rng.choices(words, k=40_000))
    texts[15] = " ".join([*words[:12], "x|", *words[:12], "y", *words[:12]])
    rows = [
        (k, t, "en", f"s{k % 3}" if k % 10 else None, len(t or ""), "own", "own", k) for k, t in enumerate(texts)
    ]
    return rows + [(None, texts[20], None, None, None, None, None, None), rows[21], rows[21]]


def frame(spark, rows):
    return spark.createDataFrame(rows, DOCS)
