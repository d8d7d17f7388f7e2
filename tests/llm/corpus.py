"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "  two  spaces\tand\va\fmix \r\n\r\n of white space ",
    "It's 3.14, isn't it?! We'LL see...\n\n\n  done.",
    "Café Ünïcode, İstanbul; cafe\N{COMBINING ACUTE ACCENT}. ΟΔΟΣ. 学校 🏫👩‍🏫 ٣",
    "no\N{NO-BREAK SPACE}break \N{IDEOGRAPHIC SPACE} \x85 next\x1c\x1f \0 nul ﻿�",
    "before <|endoftext|> between<|startoftext|>after",
    "x" * 3_000,
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
_FUNCTION_WORDS = "the of and to a in is that it for".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate prose-like random words, including function words and punctuation."""

    def random_word() -> str:
        stem = (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        return stem + rng.choice([""] * 12 + [".", ","])

    return [random_word() for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of `num_words` words using `generate_words`."""
    return " ".join(generate_words(rng, num_words))


def replace_random_words(text: str, rng: random.Random, num_replacements: int) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a string column for each of `names` and for names likely to collide with operators' internal columns."""
    internal_names = [
        "row",
        "key",
        "id",
        "size",
        "count",
        "rank",
        "kind",
        "address",
        "group",
        "end",
        "odd.name",
        "_slice",
    ]
    return df.select(
        "*",
        *(
            lit(f"own {name}").alias(name)
            for name in dict.fromkeys([*internal_names, *names])
        ),
    )


def write_documents(data_dir: Path, texts: Sequence[str | None]) -> str:
    """Write `texts` as a documents table with sequential IDs from 0 and return the data directory."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(["made up"] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    return str(data_dir)
