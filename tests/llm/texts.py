"""Synthetic text data for tests."""

from __future__ import annotations

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "  two  spaces,\n\n\nthree breaks \n and a tab\t.",
    "it's 3.14, isn't it?! ...,. 'tis so'. A., B",
    "no\u00a0 break\u2003 space\u3000\n\u0085 end \x1f \x00 nul",
    "Größe, café. Ελληνικά, русский. 日本語 のテキスト 🙂 👩‍👩‍👧 \U0010ffff .",
    "marks \u2581 inside\u2581\u2581 <s> </s> <unk> <0x41> <|endoftext|>. a <|endoftext|> b",
    "a" * 3000,
    " " * 100 + "indented" + "\n" * 40,
]


def make_words(seed: int, count: int) -> list[str]:
    """Generate random pseudo-words, nearly all distinct."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(seed: int, word_count: int) -> str:
    """Generate sentences of pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    words = make_words(seed, word_count)
    sentences = []
    while words:
        size = rng.randint(4, 14)
        sentences.append(
            " ".join(words[-size:]).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        del words[-size:]
    return "".join(sentences).strip()


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
