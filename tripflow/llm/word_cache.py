"""A bounded cache of per-word tokenizer results."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice
from typing import TypeVar

Result = TypeVar("Result")

_MAX_WORD_LENGTH = 32


class WordCache(dict[str, Result]):
    """A cache of ``compute(word)`` that uses about 70 MB at the default capacity.

    When full, it evicts the most recently inserted half, since frequent words tend to appear early. ``compute`` must
    not reference the cache's owner, or the reference cycle keeps both alive in a reused worker long after the job ends.
    """

    def __init__(
        self, compute: Callable[[str], Result], capacity: int = 340_000
    ) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, word: str) -> Result:
        result = self._compute(word)
        if len(word) <= _MAX_WORD_LENGTH:
            if len(self) >= self._capacity:
                for key in list(islice(self, self._capacity // 2, None)):
                    del self[key]
            self[word] = result
        return result
