"""Small test corpora. All texts are synthetic, including the toxic and corrupted ones."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from shiprisk.llm.tables import SCHEMAS
from shiprisk.sources.tables import create_local_df
from tests.support import assert_same_rows, rows

SYLLABLES = "ba ke li mo nu ra se ti vo zu é ña".split()
COMMON_WORDS = "the of and to in is a that".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "  leading and trailing  ",
    "no\u00a0break\u2003em\u0085next\x1cfile\u2028line",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ straße e\u0301 \u0301 ﬁ",
    "日本語のテキスト 🧊🧊 👩‍👩‍👧 \U0010ffff \uffff \ufffd",
    "nul\x00byte \x00 \x7f",
    "<s> </s> <unk> <|endoftext|> x<|startoftext|>y ▁ a▁ b ▁▁c",
    "it's they'RE we'll 'd 1234567 3.14 ½ #*$%&|<>",
    "line\nline\n\n \n \nline\r\nline\r\n",
    "a" * 5000,
    " " * 300 + "x" + " " * 37,
]


def generate_text(seed, num_words):
    """Generate a deterministic synthetic text of ``num_words`` words."""
    rng = random.Random(seed)

    def generate_word():
        return (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )

    return " ".join(generate_word() for _ in range(num_words))


LONG_TEXT = generate_text("long", 200_000)


def documents(spark, records):
    """Create a documents DataFrame with up to three partitions from (doc_id, text) pairs."""
    return create_local_df(spark, records, "doc_id bigint, text string").coalesce(3)


def make_edge_case_records(*extra_texts):
    """Return the edge-case and extra texts with unique IDs, followed by a duplicate row and two rows with null IDs."""
    records = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts], start=-3))
    return [*records, records[5], (None, "a row without an id"), (None, None)]


def add_conflicting_columns(docs, *column_names):
    return docs.withColumns({name: F.lit("clash") for name in column_names})


def assert_matches_corpus_sql(df, data_dir, sql):
    """Assert that ``df`` matches a DuckDB query over the corpus directory, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{Path(data_dir, table_name)}.parquet'"
            )
        result = connection.sql(sql)
        assert_same_rows(rows(df, *result.columns), result.fetchall())


def read_texts_by_id(data_dir):
    return dict(
        duckdb.sql(
            f"SELECT doc_id, coalesce(text, '') FROM '{data_dir}/documents.parquet'"
        ).fetchall()
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
