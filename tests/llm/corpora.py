"""Small test corpora. All words, names and texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = {
    "en": "th er on an re he in ed nd ing".split(),
    "de": "sch ung ein ver ach keit üb ge zu pf".split(),
    "fr": "eau que ment oi ré ai elle eux vi tre".split(),
}


def random_words(chance: random.Random, n: int, lang: str = "en") -> list[str]:
    return [
        "".join(chance.choices(_SYLLABLES[lang], k=chance.randint(1, 4)))
        for _ in range(n)
    ]


def prose(chance: random.Random, n_words: int, lang: str = "en") -> str:
    remaining_words = iter(random_words(chance, n_words, lang))
    sentences = []
    while sentence := " ".join(islice(remaining_words, chance.randint(4, 18))):
        sentences.append(sentence.capitalize() + chance.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


def junk(chance: random.Random, n_words: int) -> str:
    words = random_words(chance, n_words)
    return chance.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            "### ".join(words),
            " ".join(words[:1] * n_words),
        ]
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame from `(doc_id, text[, source])` tuples."""
    records = [
        (doc_id, text, "en", source[0] if source else "web", text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return make_df(spark, records, DOCUMENTS_SCHEMA).repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return `(doc_id, text)` rows: nulls, blanks, duplicates, a reused id, Unicode, a long text."""
    return [
        (900_001, None),
        (900_002, ""),
        (900_003, " \t\n\x0b\x0c\r"),
        (None, "a text without an id"),
        (None, None),
        (900_004, "The same row twice."),
        (900_004, "The same row twice."),
        (900_005, "One id."),
        (900_005, "Two texts."),
        (900_006, "Ünï cödé 😀 İK \x00 ’quoted’"),
        (-7, prose(random.Random(7), 400_000)),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with output and internal columns, each set to its name."""
    internal_columns = (
        "key",
        "_key",
        "_KEY2",
        "_record",
        "_found",
        "tag",
        "count",
        "row",
        "with.dot",
    )
    return df.select(
        "*", *(lit(name).alias(name) for name in (*internal_columns, *names))
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    extra_columns = (
        with_conflicting_columns(result.sparkSession.range(1)).drop("id").columns
    )
    values = (
        result.select(*(f"`{name}`" for name in extra_columns)).distinct().collect()
    )
    assert [list(row) for row in values] == [extra_columns]
    assert len(set(map(str.lower, result.columns))) == len(result.columns)
