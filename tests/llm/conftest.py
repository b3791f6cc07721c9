import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ter", "un", "sol", "ven", "dra", "pi", "ost", "ge", "ri", "na", "fu", "bel"]


@pytest.fixture()
def prose():
    """A source of made-up prose: ``prose(words)`` gives that many random words."""
    rng = random.Random(5)

    def write(words: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))

    write.rng = rng
    return write
