"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "ed", "st", "ly", "ou", "wh"],
    "de": ["sch", "ung", "ge", "ä", "keit", "zu", "ß", "ch", "pf", "ei"],
    "es": ["ción", "ñ", "ado", "ll", "que", "ra", "ó", "mi", "ez", "ja"],
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "_row",
        "_result",
        "_piece",
        "Score",
        "kept",
        "keep_id",
        "group",
        "group_size",
    ),
    *(
        "n_tokens",
        "n_words",
        "n_hit",
        "contaminated",
        "component_id",
        "digest",
        "label",
        "key",
    ),
    *(
        "secrets",
        "owner",
        "repeats",
        "length",
        "offset",
        "size",
        "runs",
        "matches",
        "a.b",
    ),
)


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(seed: int, num_words: int, lang: str = "en") -> str:
    return " ".join(words(random.Random(seed), num_words, lang))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = rng.choice(["the", "of", *words(rng, 3)])
    return " ".join(tokens)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame of the given texts with sequential ids starting at 0."""
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


PASSAGE = random_text(1, 40)
OTHER = random_text(2, 40)
VERY_LONG = random_text(3, 60_000)

# Covers nulls in every column, empty and very long texts, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n", "en", None),
    (4, PASSAGE, "en", "a"),
    (4, PASSAGE, "en", "a"),
    (5, OTHER, "en", "b"),
    (5, "12 + 34", "en", "b"),
    (-6, VERY_LONG, "en", "b"),
    (None, OTHER, None, None),
    (None, None, None, None),
]


def edge_case_documents(spark: SparkSession, rows=EDGE_CASE_ROWS) -> DataFrame:
    """Create documents with a ``number`` row index and all `CONFLICTING_COLUMNS` set to "mine"."""
    schema = "number int, doc_id bigint, text string, lang string, source string"
    docs = create_df(spark, schema, [(i, *row) for i, row in enumerate(rows)])
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_edge_case_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that other input columns are unchanged, then return ``columns`` in `EDGE_CASE_ROWS` order."""
    rows = sorted(df.collect(), key=lambda row: row["number"])
    assert [
        (row.doc_id, row.text, row.lang, row.source) for row in rows
    ] == EDGE_CASE_ROWS
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in columns
    ]
    assert {row[name] for row in rows for name in passthrough_columns} == {"mine"}
    return [tuple(row[name] for name in columns) for row in rows]


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list[tuple]:
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row.doc_id)
    return [tuple(row[1:]) for row in rows]
