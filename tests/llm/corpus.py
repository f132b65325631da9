"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import physical_plan

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "it's THEY'RE we'll 'd ''s don’t",
    "ΟΔΟΣ İstanbul ẞ ǅ e\u0301 é ﬁ \u212a",
    "no\u00a0break\u2003em\u0085next\x1cfile\u200bzero\ufeffmark\x00null",
    "😀 👩\u200d👩\u200d👧 𝒳 中文没有空格 ١٢٣ ½ 12345678",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "trailing   \n\n\n   spaces   ",
    "a" * 3000,
    "la " * 500,
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row identity verdict score fingerprint component_id count copies label masked matches secrets _salt".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with common stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is", "was", "for"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 3)))

    return " ".join(generate_word() + "." * (i % 11 == 10) for i in range(num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, an exact duplicate, a duplicate ID and null IDs."""
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 30_000)]
    duplicates = [
        (50, generate_prose(2, 40)),
        (50, generate_prose(2, 40)),
        (50, generate_prose(3, 40)),
    ]
    return [
        *enumerate(texts),
        *duplicates,
        (None, generate_prose(4, 40)),
        (None, None),
        (-(2**63), generate_prose(5, 40)),
    ]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
        )
    )


def read_stored_rows(
    data_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*[column.to_pylist() for column in table.columns]))


def write_corpus(corpus_dir: Path, rows, labels=(), items=()) -> str:
    """Write a corpus and return its path. Documents also get all-null columns and columns with conflicting names."""

    def to_arrow_table(schema: dict, records) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in records], pa.schema(schema)
        )

    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        **dict.fromkeys(CONFLICTING_COLUMNS, pa.string()),
    }
    columns |= {"lang": pa.string(), "source": pa.string(), "n_chars": pa.int64()}
    pq.write_table(
        to_arrow_table(columns, [(*row, *CONFLICTING_COLUMNS) for row in rows]),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        to_arrow_table({"doc_id": pa.int64(), "quality": pa.int32()}, labels),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        to_arrow_table({"item_id": pa.int64(), "text": pa.string()}, items),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_plan_operators(df: DataFrame) -> str:
    return " ".join(re.findall(r"^\(\d+\) (\w+ ?\w*)", physical_plan(df), re.MULTILINE))


def assert_jvm_only(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_plan_operators(df))
