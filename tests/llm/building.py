"""Builders for small synthetic corpora, including edge cases that tend to break text operators."""

import random

from pyspark.sql import functions as F

from marketbars.llm.corpus import DOCUMENTS
from tests.building import make_df

SYLLABLES = "ka lo mi ru sen tor vi pa den ul".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r",
    "one",
    "Two Words",
    "ÄÖÜ ß İ 語 🙂\u00a0x\u2028y",
    "a\x00b\x1cc \vd\fe",
    "\n\nx\n\nx\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size count hash cell _cell earlier cut row id words n_words kept groups region value a.b".split()
CONFLICTING_COLUMN_NAMES += ["key", "salt"]


def generate_text(seed, num_words=60, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"x{rng.randrange(3)}"
    return " ".join(words)


def make_document_rows(texts, first_id=0, lang="en", source="web"):
    return [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]


def documents(spark, *row_lists):
    return make_df(spark, [row for rows in row_lists for row in rows], DOCUMENTS)


def make_corpus_df(spark, texts):
    return documents(spark, make_document_rows(texts))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df, *names):
    """Collect the named columns into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {
        row[0]: tuple(row[name] for name in names) if len(names) > 1 else row[names[0]]
        for row in rows
    }


def ids(df):
    return sorted(
        (row.doc_id for row in df.select("doc_id").collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )
