"""Helpers for generating synthetic test documents."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "words spans block shard group copy start length offset ids code fingerprint component_id node root kept stratum "
    "n_words n_tokens count origin epoch position weight content metadata page host path rule verdict features "
    "label original digest rank distance _row _rows id tree index size leaf proof bucket cohort n_shingles point"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic text of synthetic lowercase words, 20 per line."""
    rng = random.Random(seed)
    words = (
        "".join("badefikosu"[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if i % 20 == 19 else " ") for i, word in enumerate(words)
    ).strip()


def make_edge_case_texts() -> dict[int, str | None]:
    """Return texts covering nulls, blanks, non-ASCII, unusual whitespace, duplicates, extreme IDs, and very long texts and words."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "Two WORDS",
        "a b c",
        "a b c d",
        "a a a a",
        "É é İ ß \U0001f600 漢字",
    ]
    texts += [
        "no\xa0break\u2003here\x85or\x1chere \0 nul",
        "x\n\nx\n \n \nx\r\nx",
        "<a> & #b * $c % |",
        "w" * 50_000,
    ]
    texts += [
        generate_text(1, 80),
        generate_text(1, 80),
        f"  {generate_text(1, 80)}\n",
        generate_text(2, 40_000),
        "spam and eggs\n" * 3000,
    ]
    return dict(enumerate(texts, start=-3)) | {
        2**63 - 1: generate_text(1, 80),
        -(2**63): generate_text(3, 60),
    }


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    return make_df(
        spark, DOCUMENTS_SCHEMA, texts.items() if isinstance(texts, Mapping) else texts
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def with_dirty_records(df: DataFrame) -> DataFrame:
    """Duplicate each row, append a third copy with a null ID, and add columns with conflicting names."""
    return with_conflicting_columns(
        df.union(df).union(df.withColumn(df.columns[0], lit(None)))
    )
