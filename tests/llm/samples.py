"""Made-up texts for the tests."""

import random


def prose(seed: int, words: int, syllables: str = "ba ce di fo gu ha ki lo mu ne") -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))
