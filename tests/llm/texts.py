"""Small invented texts for the tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, digest string, bucket int"


def words(seed: int, n: int) -> list[str]:
    """Invented words, the same for the same seed."""
    chosen = random.Random(seed)
    return ["".join(chosen.choice("aeioulnrst") for _ in range(chosen.randint(2, 8))) for _ in range(n)]


def odd_documents() -> list[tuple]:
    """Copies, near copies, shared passages, null, empty, blank, long and non-ASCII texts; a null id; a repeated row."""
    base, passage = words(1, 120), " ".join(words(2, 60))
    near = base.copy()
    near[60] = "changed"
    texts = [
        " ".join(base), " ".join(base), " ".join(near), None, "", " \n ", "one", "one two", "ünï cödé  text\n\nwith  spaces",
        " ".join(words(3, 40)) + " " + passage, passage + " " + " ".join(words(4, 40)), "ab" * 400, " ".join(words(5, 20_000)),
        "<|endoftext|> don't stop 12345 !!!", None,
    ]
    rows = [(i, text, "en" if i % 2 else None, f"d{i}", i) for i, text in enumerate(texts)]
    return [*rows, (None, "a row without an id", None, None, None), rows[7], rows[7]]
