"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import get_executed_plan

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  leading and\ttrailing \n\n space  ",
    "no\u00a0break\u2003spaces\x1cor\x85other separators",
    "Été \u0130stanbul e\u0301 \U0001f600\U0001f469\u200d\U0001f4bb \u4e2d\u6587 nul\x00byte",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "it's <s> <|endoftext|> </s> 12345 #*$%&|<>",
    "a a a a a a a a a a a a a a a a a a a a",
    "x" * 3000,
]

# Names that collide with the operators' temporary columns, outputs or lambda variables, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"_row _KEY _range _costly _record _digest _count _found _copies _salt _attempt _replacements".split(),
    *"key chunk document found words item state a.b `tick".split(),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 3000) -> str:
    """Generate lines of synthetic words with a skewed frequency distribution."""
    digit_to_letter = str.maketrans("0123456789", "aeinorstlu")
    words = (
        str(int(vocabulary ** rng.random()) + 100).translate(digit_to_letter)
        for _ in range(n_words)
    )
    return "".join(word + rng.choice("\n" + " " * 11) for word in words).rstrip()


def make_edge_case_documents(n_long_words: int = 30_000) -> list[Document]:
    """Return the edge-case texts and a very long document, followed by duplicate rows, IDs and texts, and null IDs."""
    rng = random.Random(0)
    text_a = generate_text(rng, 60)
    text_b = generate_text(rng, 60)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, n_long_words)]
    id_edge_cases = [
        (100, text_a),
        (100, text_a),
        (100, text_b),
        (-5, text_b),
        (2**62, text_a),
        (None, text_a),
        (None, None),
    ]
    return [*enumerate(texts), *id_edge_cases]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns, plus ``source`` if the rows have a third value."""
    rows = list(rows)
    fields = [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())][
        : len(rows[0]) if rows else 3
    ]
    table = pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(fields)
        }
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add mixed-type and conflicting passthrough columns, plus stale ``output_columns``.

    The conflicting and stale columns each hold their own name as the value.
    """
    mixed_type_exprs = (
        "map('k', array(1.5BD)) AS a_map",
        "timestamp_seconds(60) AS a_time",
        "struct(X'00', 1) AS a_struct",
    )
    return docs.selectExpr("*", *mixed_type_exprs).select(
        "*",
        *[
            lit(name).alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, *output_columns]
        ],
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    assert all(
        (row["a_map"], row["a_time"].timestamp()) == ([("k", [1.5])], 60)
        for row in rows
    )


def assert_native_and_shuffle_free(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(df))


def load_rows_by_doc_id(data_dir: str, table: str = "documents") -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def run_reference_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(query))
