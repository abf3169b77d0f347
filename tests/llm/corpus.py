"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sample_data_dir, frame
from tickloom.sources.schemas import table_path

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row doc_key key block start fold held_out digest holder kept score words fingerprint leaf domain epoch n_tokens "
    "identity origin good log_weight host path rule verdict a.b"
).split()

_SYLLABLES = "ka ri to ne su mi lo da ve pü shé on".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences in which short words recur far more often than long ones."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return ordinary documents mixed with nulls, empty and very long texts, ties, and duplicate ids and rows."""
    shared_text = generate_text(1000, 60)
    return [
        *((doc_id, generate_text(doc_id, 20 + 7 * doc_id)) for doc_id in range(1, 25)),
        (30, None),
        (31, ""),
        (32, " \t\r\n\x0b\x0c"),
        (33, "one"),
        (34, "Two WORDS"),
        (35, "ÉCOLE école \u00a0 日本語のテキスト 🙂 \x00 end"),
        (36, generate_text(36, 40_000)),
        (37, "x" * 30_000),
        (40, shared_text),
        (41, shared_text),
        (42, shared_text.replace(" ", "\n ")),
        (43, f"{generate_text(43, 30)} {shared_text} {generate_text(44, 30)}"),
        (50, generate_text(50, 40)),
        (50, generate_text(50, 40)),
        (50, generate_text(51, 40)),
        (None, generate_text(52, 40)),
        (None, generate_text(3, 41)),
        (None, None),
        (-7, generate_text(53, 40)),
        (2**63 - 1, generate_text(54, 40)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones. Operators must accept them and leave them unchanged."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows and add the conflicting columns."""
    return with_conflicting_columns(
        frame(spark, "doc_id bigint, text string", rows).repartition(partitions)
    )


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    """Read the selected columns of a sample table as row tuples."""
    table = pq.read_table(
        table_path(sample_data_dir(scale), table_name), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
