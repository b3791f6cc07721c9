"""Work done once per distinct word rather than once per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any


class WordMemo(dict):
    """What ``describe`` (a list of distinct words to one value each) says about
    the words met of late.

    It holds ``most`` words at most, or those of one call if they are more. The
    older half goes first, which changes no value.
    """

    def __init__(self, describe: Callable[[list[str]], Iterable[Any]], most: int = 200_000):
        super().__init__()
        self.describe, self.most = describe, most
        self.older: dict[str, Any] = {}

    def meet(self, texts: list[list[str]]) -> None:
        """Make sure that every word of ``texts`` has its value."""
        words = set().union(*texts)
        missing = words - self.keys()
        if len(self) + len(missing) > self.most // 2:
            self.older = dict(self)
            self.clear()
            missing = words
        known = missing & self.older.keys()
        self.update((w, self.older[w]) for w in known)
        new = list(missing - known)
        self.update(zip(new, self.describe(new)))
