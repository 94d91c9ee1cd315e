"""Synthetic text helpers for the corpus tests."""

import random
import re

DOCS_SCHEMA = "doc_id long, text string"


def random_text(n_words: int, seed: int | str) -> str:
    """Generate random words, deterministically per seed. Different seeds rarely share a word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdeghiklmnoprstuäé", k=6)) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int | str) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    for position, word in zip(positions, random_text(n_edits, f"edit {seed}").split()):
        words[position] = word
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
