"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row order digest draw origin size copies epoch count target weight score spans passages kept matches cut "
    "fingerprint leader quality features held_out key number vector cell shard entry query floor part kind sequence"
).split()


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, num_words, vocab_size=2000):
    """Generate synthetic sentences with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ten", "ur", "é", "sa", "vo", "ri", "dan"]
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = ("".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks)
    return " ".join(
        word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words
    ).capitalize()


def make_edge_case_rows():
    """Return ``(id, text, source)`` rows with nulls, empty and very long texts, and duplicate IDs and rows."""
    duplicate_row = (9001, generate_text("repeated", 80), "web")
    return [
        (9000, None, None),
        duplicate_row,
        duplicate_row,
        (9001, generate_text("same id", 70), "web"),
        (None, generate_text("no id", 60), None),
        (None, generate_text("no id either", 65), "books"),
        (9002, "", "books"),
        (9003, " \t\r\n\x0b\x0c", ""),
        (9004, "One", "Web"),
        (9005, "ÉCOLE İstanbul 𠮷 no break\x00nul\x1cfs\x85nel é ́ΟΔΟΣ", "émigré"),
        (9006, "x" * 30_000, "web"),
        (-9007, generate_text("long", 40_000), "web"),
    ]


def documents(spark, rows, clashing=False):
    """Create a multi-partition documents DataFrame from ``(id, text[, source])`` rows."""
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    docs = spark.createDataFrame(full_rows, DOCUMENT_SCHEMA)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df):
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "with.dot"], lit("extra"))
    return df.withColumns({**extra_columns, "unordered": create_map(lit(1), lit(2))})


def embeddings(spark, rows):
    converted_rows = [
        (vec_id, vector.tolist() if hasattr(vector, "tolist") else vector)
        for vec_id, vector in rows
    ]
    return spark.createDataFrame(converted_rows, "vec_id long, embedding array<float>")
