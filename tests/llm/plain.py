"""Plain Python versions of what the text operators compute, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(covered))


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        x = int(c) * (1 + i % 2)
        total += x - 9 if x > 9 else x
    return total % 10 == 0


def base_spans(text: str | None) -> list[str]:
    """Places of the personal data that the fixed patterns find."""
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return spans


def kept_words(texts: list[tuple[int, str | None]], size: int = 20) -> dict[int, tuple[int, int, str]]:
    """Per document: words, removed words, and a digest of the words left after removing later repeats."""
    first, marks, words = {}, {}, {}
    for key, text in sorted(texts, key=lambda x: x[0]):
        w = words[key] = WORD.findall(text or "")
        gone = marks[key] = [False] * len(w)
        for i in range(len(w) - size + 1):
            if first.setdefault(tuple(w[i:i + size]), (key, i)) != (key, i):
                gone[i:i + size] = [True] * size
    return {k: (len(w), sum(marks[k]), hashlib.sha256(
        " ".join(x for x, g in zip(w, marks[k]) if not g).encode()).hexdigest()) for k, w in words.items()}
