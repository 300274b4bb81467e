"""Plain Python versions of the operators, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def overlap(texts, items, window=10):
    """(words, hit words, items, digest) per text."""
    windows = {}
    for name, text in items:
        words = ITEM_WORD.findall(lower(text))
        width = min(window, len(words))
        for k in range(len(words) - width + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + width]), set()).add(name)
    widths = {len(w) for w in windows}
    out = []
    for text in texts:
        words, hit, names = ITEM_WORD.findall(lower(text)), set(), set()
        for width in widths:
            for k in range(len(words) - width + 1):
                if found := windows.get(tuple(words[k : k + width])):
                    hit.update(range(k, k + width))
                    names |= found
        names = sorted(str(n) for n in names if n is not None)
        out.append((len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest()))
    return out


def fingerprint(text):
    words = WORD.findall(lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, bits=3):
    """The first place that each code is linked to, over every pair."""
    root = list(range(len(codes)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(codes)):
        for b in range(a):
            if (codes[a] ^ codes[b]).bit_count() <= bits:
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return [top(k) for k in range(len(codes))]


def quality(text):
    """(words, characters, symbols, repeated lines, words in repeated runs)."""
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    count = Counter(runs)
    covered = {k + j for k, r in enumerate(runs) if count[r] > 1 for j in range(5)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)
