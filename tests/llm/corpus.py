"""Small synthetic corpora for the tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output or internal columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "hash",
    "row",
    "order",
    "size",
    "score",
    "kept",
    "Count",
    "a.b",
    "c`d",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "12 34 !?",
    "Straße   naïve 日本語 😀",
    "x" * 5000,
)


def tokenize_words(text):
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def generate_text(seed, num_words, vocabulary=5000):
    """Generate text with highly skewed word frequencies, where each word favours a few successors."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(num_words):
        successor_id = (word_ids[-1] * 7 + rng.randrange(3)) % vocabulary
        word_ids.append(
            successor_id if rng.random() < 0.4 else int(vocabulary ** rng.random())
        )
    return " ".join(f"w{word_id}" for word_id in word_ids[1:])


def edge_case_documents():
    """Return rows with edge-case texts, a very long text, null and duplicate IDs, and a duplicate row."""
    rows = [(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1000)]
    duplicate_row = (1100, generate_text("repeated", 40))
    duplicate_id_rows = [
        (doc_id, generate_text(f"{doc_id} {n}", 30))
        for doc_id in (None, 1101)
        for n in range(2)
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (-5, generate_text("long", 30_000)),
    ]


def with_conflicting_columns(docs_df):
    """Add each of ``CONFLICTING_COLUMNS`` to the documents with the sentinel value "mine"."""
    column_exprs = [
        "'mine' AS `" + name.replace("`", "``") + "`" for name in CONFLICTING_COLUMNS
    ]
    return docs_df.selectExpr("*", *column_exprs)


def assert_columns_preserved(result_df, replaced=()):
    """Assert that each conflicting column appears once and is unchanged unless listed in ``replaced``."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    row = result_df.first()
    assert [name for name in CONFLICTING_COLUMNS if row[name] != "mine"] == list(
        replaced
    )
