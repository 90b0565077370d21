"""Small test corpora. All texts, addresses, numbers and keys are synthetic."""

import os
import random
import re
from functools import cache
from pathlib import Path

from tokenizers import Tokenizer

from airshed.llm.corpus import DOCUMENTS_SCHEMA, WORD_PATTERN
from tests.building import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "word",
    "mask",
    "size",
    "copies",
    "edits",
    "kept",
    "spans",
    "shard",
    "start",
    "count",
    "Weight",
]


def generate_words(seed, count, vocab_size=5000):
    """Generate pronounceable pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    word_ids = (rng.randrange(vocab_size) for _ in range(count))
    return [
        syllables[n % 70] + syllables[n // 70 % 70] + "n" * (n % 3) for n in word_ids
    ]


def generate_text(seed, word_count):
    """Generate text from pseudo-words, with punctuation and line breaks."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for word in generate_words(seed, word_count):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).strip()


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (1, None, "en", "a", 0),
    (2, "", None, None, None),
    (3, " \t\r\n\v\f ", "en", "a", 7),
    (4, "One", "en", "B", 3),
    (5, "Été à Zürich 😀 ΟΔΟΣ İ ́x y z\x1cw <|endoftext|> it's 12", "fr", "é", 0),
    (6, generate_text(6, 80), "en", "a", 0),
    (6, generate_text(6, 80), "en", "a", 0),
    (7, generate_text(7, 70), "en", "B", 0),
    (7, generate_text(8, 90), "en", None, 0),
    (None, generate_text(9, 60), "en", "B", 0),
    (-(2**62), generate_text(10, 200_000), "en", "a", 0),
    (2**62, generate_text(6, 80), "en", "é", 0),
]


def documents(spark, rows, clashing=False):
    """Build a DataFrame from leading ``DOCUMENTS_SCHEMA`` columns, adding ``CONFLICTING_COLUMN_NAMES`` if ``clashing``."""
    df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    return (
        df.selectExpr("*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES])
        if clashing
        else df
    )


def get_tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def token_ids(text, name="word_bpe_49k.json"):
    """Return the token ids of the full text by calling the tokenizer directly."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))
