"""Small corpora made up for the tests, and plain-Python helpers to check results against."""

from __future__ import annotations

import random
import re

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string"


def words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return WORD.findall(data.lower() if lower else data)


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Nulls in every column, blank texts, repeated rows, a very long text, odd white space and scripts."""
    rng = random.Random(1)
    shared = " ".join(sentence(rng, 90))
    return [
        (1, shared, "en", "web"), (2, shared, "en", "web"), (2, shared, "en", "web"), (3, None, "en", "web"),
        (4, "", None, None), (5, " \n\t\x0b ", "en", None), (None, shared, "en", "books"), (None, None, None, None),
        (6, "one", "en", "books"), (7, "One word here \x1c naïve 日本語のテキスト\n\nü", "ja", "books"),
        (8, "start " + shared + " end", None, "news"), (9, " ".join(sentence(rng, 150_000, 10**6)), "en", "news"),
        (10, "x" * 3_000_000, "en", "news"), (11, "same same " * 40, "en", "web"), (-5, "a\r\nb\ra b", "en", "web"),
    ]


def components(ids: list[int], links: set[tuple[int, int]]) -> dict[int, int]:
    """The smallest id that each one reaches over the links."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            if low[a] != least or low[b] != least:
                low[a] = low[b] = least
                changed = True
    return low
