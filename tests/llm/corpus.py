"""Small test corpora. All text and personal data here is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """score lang_pred label rank key node row block tuning trains tokens words pii ids
    length piece offset digest n_tokens n_shingles restored_text item_id query_id""".split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "fi": "ka lä ssa mi tu ö jo vi kk uu".split(),
    "ru": "по ст на ов ра ли ка не то ы".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[dict]:
    """Return regular documents plus nulls, blanks, duplicates and one very long document."""
    rows = [
        {
            "doc_id": doc_id,
            "text": generate_text(doc_id, 30 + doc_id, lang),
            "lang": lang,
        }
        for doc_id, lang in enumerate(["en", "fi", "ru"] * 12)
    ]
    return [
        *rows,
        rows[3],
        rows[4] | {"text": generate_text(100, 40, "fi")},
        {"doc_id": 40, "text": None, "lang": "en"},
        {"doc_id": 41, "text": ""},
        {"doc_id": 42, "text": " \t\n\x0b "},
        {"doc_id": 43, "text": "12 34 !!"},
        {"doc_id": 44, "text": " ÉTÉ  The END <|endoftext|> 😀\n\n x  y "},
        {"doc_id": 45, "text": generate_text(45, 30_000), "lang": "en"},
        {"doc_id": None, "text": generate_text(46, 25)},
    ]


def make_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a documents DataFrame with extra columns that test for name collisions."""
    extra_schema = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    return make_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, {extra_schema}",
        [row | {"score": "x"} for row in rows],
    )


def write_input_tables(
    data_dir: Path, rows: list[dict], benchmark_items: list[str | None] = ()
) -> str:
    """Write Parquet input tables for the documents in ``rows`` and return their directory."""
    long_type, string_type = pa.int64(), pa.string()
    document_fields = {
        "doc_id": long_type,
        "text": string_type,
        "lang": string_type,
        "source": string_type,
        "n_chars": long_type,
    }
    pages = [{"page_id": row["doc_id"], "html": row["text"]} for row in rows]
    labels = [
        row | {"toxic": [0, 1, None][i % 3], "quality": [1, 0, 1, None][i % 4]}
        for i, row in enumerate(rows)
    ]
    benchmark = [
        {"item_id": item_id, "text": item}
        for item_id, item in enumerate(benchmark_items)
    ]
    extra_fields = dict.fromkeys(CONFLICTING_COLUMNS, string_type)
    for name, (records, fields) in {
        "documents": (rows, document_fields),
        "pages": (
            pages,
            {
                "page_id": long_type,
                "url": string_type,
                "html": string_type,
                "text": long_type,
            },
        ),
        "labels": (
            labels,
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
    }.items():
        table = pa.Table.from_pylist(records, pa.schema(extra_fields | fields))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
