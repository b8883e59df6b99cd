"""Synthetic sample texts shared by the tests."""

import hashlib
import re
from random import Random

import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "no\xa0break\u2003wide \x1c \x85 nul\x00byte",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße e\u0301 \u0301",
    "😀 😀😀 𝒳 汉字 汉字 汉字",
    "it's  they'll\r\n\r\n <|endoftext|> 1234567 \n",
    "same line\nsame line\n\n \n \nsame line \nsame line",
    "a b c d e a b c d e a b c d",
    "x" * 30_000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed,
    n_words,
    syllables=(
        "ta",
        "ri",
        "mon",
        "el",
        "us",
        "the",
        "and",
        "or",
        "ing",
        "ba",
        "lo",
        "st",
    ),
):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_rows():
    """Return rows of edge-case and very long texts, plus a duplicate row and a row with a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(0, 40), prose(1, 60_000)]))
    return [*rows, rows[-2], (None, prose(2, 30))]


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()
