"""Small corpora for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, keys string, score string"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "One  word.\r\n", "😀 é x <|endoftext|> y　z", "x" * 3000, "no no no " * 400]


def texts(count: int = 60, seed: int = 1) -> list:
    """Random texts with copies, near copies, shared lines and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    lines = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 25))) for _ in range(150)]
    out = list(ODD_TEXTS)
    while len(out) < count:
        kind = rng.random()
        if kind < 0.2:
            out.append(rng.choice(out))
        elif kind < 0.5:
            near = (rng.choice(out) or "x").split(" ")
            near[rng.randrange(len(near))] = rng.choice(words).upper()
            out.append(" ".join(near))
        else:
            out.append("\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12))))
    return out


def documents(spark, rows=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = list(enumerate(texts())) if rows is None else rows
    return spark.createDataFrame([(i, t, "xx", None if i is None or i % 7 == 0 else f"s{i % 3}", "k", "s") for i, t in rows], SCHEMA)
