"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_NAMES = (
    "row version score Lang_Pred n_words kept_text spans hits host verdict fields col digest first "
    "set_id class_id item_id ids start licenses sequence fingerprint versions n_tokens a.b"
).split()


def random_words(seed, n_words, vocabulary=5000):
    """Return a list of random lowercase words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bdfgklmnpr")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    ]


def text(*word_lists):
    return " ".join(word for words in word_lists for word in words)


def make_corpus(spark, texts):
    return make_df(spark, enumerate(texts), DOCUMENT_SCHEMA).repartition(3)


def edge_case_rows():
    """Return rows with nulls, blank and very long texts, a duplicate ID and a duplicate row."""
    duplicate_row = (7, text(random_words("repeated", 60)))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (None, None),
        (None, text(random_words("anonymous", 50))),
        (4, "one"),
        (5, text(random_words("long", 30_000))),
        (6, "x" * 20_000),
        duplicate_row,
        duplicate_row,
        (8, text(random_words("first of an id", 50))),
        (
            8,
            "Zoë 東京\N{NO-BREAK SPACE}\N{SLIGHTLY SMILING FACE} \x00 <s> <|endoftext|> 1,5",
        ),
        (-(2**63), "123 ... !"),
    ]


def edge_case_corpus(spark):
    """Return the edge-case rows with extra columns whose names collide with operator columns."""
    return with_clashing_columns(
        make_df(spark, edge_case_rows(), DOCUMENT_SCHEMA).repartition(2)
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in CLASHING_NAMES))


def empty_corpus(spark):
    return make_df(spark, [], DOCUMENT_SCHEMA)
