"""Small text datasets for tests. All words, pages and credentials here are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.sources.scratch import create_small_df

# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "id key row doc digest bits block rank node pivot bucket counts score kept keep_id class_id "
    "host path paths page payload original position context start offset ids n_words trusted masked"
).split()

_SYLLABLES = "ba ko li mur sen ta vo ré ün zi".split()
_COMMON_WORDS = "the of and to in".split()


def reference_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, as a naive reference implementation."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: object, num_words: int) -> str:
    """Generate ``num_words`` words of text. Texts from different seeds share no long passage."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2], k=num_words)
    return "".join(generate_word() + separator for separator in separators).rstrip()


def make_corrupted_text(seed: int, num_words: int) -> str:
    """Generate text with one of four kinds of corruption, selected by ``seed``."""
    words = reference_words(prose(seed, num_words))
    return [
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:4] for _ in range(num_words // 4)),
    ][seed % 4]


def edited(text: str, *positions: int, mark: object = "") -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"new{n}_{mark}" if n in positions else w
        for n, w in enumerate(reference_words(text))
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, unusual characters, long text, duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "one"),
        (9005, "a b c\x1cd\x85e \x00 ΟΔΟΣ é 🍜 <|endoftext|>"),
        (9006, prose("long", 40_000)),
        (9007, "x" * 70_000),
        *[(9008, prose("repeated row", 60))] * 3,
        (9009, prose("shared id", 60)),
        (9009, prose("same id, other text", 60)),
        (None, prose("no id", 60)),
        (None, prose("shared id", 60)),
        (None, None),
        (-(2**63), prose("lowest id", 60)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns with conflicting names."""
    df = create_small_df(spark, list(rows), "doc_id long, text string")
    return with_conflicting_columns(df, partitions)


def pages(spark: SparkSession, rows: Iterable[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame of ``page_id``, ``url`` and ``html``, plus the conflicting columns."""
    df = create_small_df(spark, list(rows), "page_id long, url string, html string")
    return with_conflicting_columns(df, partitions)


def with_conflicting_columns(df: DataFrame, partitions: int) -> DataFrame:
    """Repartition ``df`` and add a literal column for each of ``CONFLICTING_COLUMN_NAMES``."""
    return df.repartition(partitions).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
