"""Small test corpora. All texts, addresses and labels are synthetic."""

import random
import re

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string"
SYLLABLES = ["ka", "lo", "mi", "ne", "ßu", "té", "ra", "on", "vi", "zh", "ap", "el"]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return ``SCHEMA`` rows with nulls, blanks, ties, repetition, duplicates, multibyte characters and one long text."""
    rng = random.Random(7)
    shared_passage = generate_text(rng, 40)
    duplicate_text = generate_text(rng, 60)
    rows = [
        (10 + i, generate_text(rng, rng.randint(1, 150)), f"s{i % 4}")
        for i in range(40)
    ]
    rows += [
        (
            60 + i,
            f"{generate_text(rng, 50)} {shared_passage}\n{generate_text(rng, 50)}",
            "é",
        )
        for i in range(6)
    ]
    rows += [
        (70 + i, apply_random_edits(rng, duplicate_text, i), "Z") for i in range(8)
    ]
    return rows + [
        (1, None, "s0"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r ", "blank"),
        (None, duplicate_text, "s1"),
        (None, generate_text(rng, 30), None),
        (None, None, None),
        (5, duplicate_text, "s2"),
        (5, duplicate_text, "s2"),
        (5, generate_text(rng, 25), "s2"),
        (6, duplicate_text.upper().replace(" ", "  "), "s3"),
        (7, "one", "s3"),
        (-8, "ONE\n", "s3"),
        (9, "日本語😀" * 30 + "\u00a0e\u0301\x00\x1c\u2028 <|endoftext|> it's", "😀"),
        (80, "x" + "日本語😀" * 9 + "日月", "😀"),
        (81, "a b c d e f\n" * 12 + "# $ % & * | < >", "s0"),
        (82, "a" * 20_000, "s0"),
        (83, "b" + "a" * 70 + "b", "s0"),
        (1 << 62, generate_text(rng, 12_000) + " " + shared_passage, "s0"),
    ]


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
