"""Synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_rank",
    "variant",
    "fields",
    "row",
    "spans",
    "n_words",
    "failures",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no break here \x00 \x1c \x85",
    "Ünï çödé 漢字 🙂 é İstanbul ΟΔΟΣ",
    "x" * 5_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocabulary=5_000):
    """Generate random words separated by irregular whitespace."""
    rng = random.Random(seed)
    separators = [" "] * 20 + ["\n", "  ", "\t", "\r\n"]
    digits_to_letters = str.maketrans("0123456789", "abcdeéghik")
    words = (
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).rstrip()


def make_documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    padded_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    extra_schema = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA + extra_schema).coalesce(
        num_partitions
    )


def make_edge_case_rows(first_id):
    return [(first_id + offset, text) for offset, text in enumerate(EDGE_CASE_TEXTS)]


def shingles_of(text, width=5):
    words = split_words(text)
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def reference_deduplicate_passages(rows, window_size):
    """Return (id, word count, retained words) per row. Rows sharing an id must have the same text."""
    seen, retained_words = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(ngram)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return [
        (doc_id, len(split_words(text)), retained_words[doc_id])
        for doc_id, text in rows
    ]
