"""Small synthetic corpora and helpers for the tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"
FULL_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint"

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als".split(),
}
_SYLLABLES = "ba ko mi ra tu len sor vi da pe nu gal fi mo re sta li bur ne cho".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\f",
    "\n\n",
    "one",
    "ONE",
    "two words",
    "ÄRGER İ ẞ ǅ not\u00a0split\u2003here \x1c\x85 😀😀 漢字",
    "nul\x00byte nul\x00 nul",
    "x" * 5000,
    "x" * 4999 + "y",
    "same " * 90,
]
# Column names that collide with the operators' internal columns or require escaping.
COLLIDING_COLUMNS = (
    "key _key _parts _salt row record count bucket document _document digest node root value values hash position "
    "start stop weight group _fields _hits _plan _epoch _cut _bitmap _group _verdict _spans _candidates candidate "
    "_host _templates _judgement language offset a.b back`tick"
).split()


def generate_prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences that mix common words with pseudowords built from random syllables."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(COMMON_WORDS[lang]) + 1)]
    words = [
        (
            rng.choices(COMMON_WORDS[lang], weights)[0]
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` randomly chosen words with unique tokens."""
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_replacements):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`, filling omitted trailing fields with nulls."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_table(
    data_dir: Path, name: str, rows: Iterable[Sequence], schema: str = FULL_DOCS_SCHEMA
) -> str:
    pq.write_table(_to_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def read_texts(data_dir: str) -> dict[int, str | None]:
    return dict(read_rows(data_dir, "documents", "doc_id", "text"))


def add_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add `COLLIDING_COLUMNS`, which an operator must preserve, and `output_columns`, which it must overwrite."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in [*COLLIDING_COLUMNS, *output_columns]),
    )


def assert_colliding_columns_preserved(result_df: DataFrame) -> list[dict]:
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.toArrow().to_pylist()
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )
    return rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not any(
        node in get_executed_plan(df)
        for node in ("Python", "Pandas", "Arrow", "UDF", "Cartesian", "NestedLoop")
    )
