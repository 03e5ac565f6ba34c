"""Small made-up documents, odd rows among them, for the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, kept string, id string, bucket int"


def prose(seed: int, words: int) -> list[str]:
    """Invented words; texts of different seeds share no long run."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abdegiklmnoprstu") for _ in range(rng.randint(3, 7))) for _ in range(words)]


def documents(spark, texts: dict[int | None, str | None]):
    """The texts with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 3) for i, t in texts.items()], SCHEMA)


def odd_texts() -> dict[int | None, str | None]:
    return {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One", None: "a row without an id", 5: "Äö \x1c\x00 \U0001F600"}
