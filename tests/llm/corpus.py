"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree",
    "It's 3.14, isn't it?!  They'll say 'no'...\n\n  <|endoftext|>",
    "ÉCOLE école İstanbul ß   wide  space 　 x\x1c\x1f y\x85 z",
    "日本語の文 😀😀 é \x00 nul",
    "x" * 20_000,
    "a b c " * 3000,
    "same line\nsame line\n \n \nsame line \nsame line\r\n#*$%&|<>",
]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


class SyntheticLanguage:
    """Generates Zipf-distributed words from a vocabulary built from the given syllables."""

    def __init__(self, syllables: str = "ka lo mi nu pe ra si to vu we", seed: int = 0):
        self.words = [
            "".join(parts)
            for length in (1, 2, 3, 4)
            for parts in product(syllables.split(), repeat=length)
        ]
        self._weights = list(
            accumulate(1 / rank for rank in range(1, len(self.words) + 1))
        )
        self.random = random.Random(seed)

    def draw(self, num_words: int) -> list[str]:
        return self.random.choices(self.words, cum_weights=self._weights, k=num_words)

    def text(self, num_words: int) -> str:
        return " ".join(self.draw(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[self.random.randrange(len(words))] = self.random.choice(self.words)
        return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with three partitions and sequential IDs starting at 0."""
    return table(
        spark, [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)]
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_DDL
) -> DataFrame:
    return frame(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators create."""
    names = "score key count size weight rate copy doc row kept digest version host lines words _0 _row token_ids"
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in names.split()), "'extra' AS `a.b`"
    )


def unreliable(df: DataFrame) -> DataFrame:
    """Return the same rows, making each task fail its first attempt after emitting all of its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    struct_df = df.selectExpr("struct(*) AS row")
    return struct_df.mapInArrow(fail_first_attempt, struct_df.schema).select("row.*")
