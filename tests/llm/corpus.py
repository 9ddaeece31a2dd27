"""Small synthetic corpora and simple reference implementations of text processing."""

import random
import re
import string

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null, empty and blank text, non-ASCII and control characters, duplicate rows, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Straße ÉCOLE İ ΣΑΣ no break \x00 \x1c 你好 😀"),
    (9006, "the same row twice, word for word"),
    (9006, "the same row twice, word for word"),
    (9006, "and quite another text under that id"),
    (None, "a text that lost its id"),
]

# Column names that the operators use internally, added to their input to test for name collisions.
CONFLICTING_COLUMN_NAMES = "row doc_key score words label threshold fingerprint keeper count shard slot size path _salt".split()


def documents(spark, rows, num_partitions=3):
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def lowercase_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    syllables = "ba de fi go hu ka le mi no pu".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
