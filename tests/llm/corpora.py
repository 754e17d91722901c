"""Small synthetic test corpora, including intentionally malformed and very long texts."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "The quick brown fox",
    "The quick brown fox",
    "  two  spaces   and more    ",
    "line\nbreaks\n\n\nand \n tabs\t\tend\n",
    "it's they'll DON'T 's",
    "no break   em  space 　wide \x85next \x1cgroup",
    "ÉCOLE École İstanbul ΟΔΟΣ ΟΔΟΣ. straße é ́mark",
    "日本語のテキスト 한국어 Привет мир",
    "emoji 👩‍👩‍👧 😀😀 \U0010ffff �",
    "nul\x00byte and ▁marks▁ ▁▁ inside",
    "<s> </s> <unk> a  <|endoftext|> b\n\n<|endoftext|>c <|startoftext|>",
    "12345 3.14 !!! ##ing ... |",
    "x" * 5_000,
    "very long text with some words " * 20_000,
]

# Column names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score ids fingerprint rank row key mask lane order kept keep_id text_sha256 component_id offset length "
    "n_tokens rejected count draw start"
).split()


def documents(spark, texts, ids=None, partitions=3, **extra_columns):
    """Build a documents DataFrame with a dummy column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    data = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(["junk"] * len(texts), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(data)).repartition(partitions)


def make_edge_case_rows():
    """Return edge-case texts and their IDs, including a null ID and a duplicate row."""
    return [*EDGE_CASE_TEXTS, "no id", EDGE_CASE_TEXTS[5]], [
        *range(len(EDGE_CASE_TEXTS)),
        None,
        5,
    ]


def generate_random_texts(count, seed=1, vocabulary=40, max_words=30):
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(vocabulary)]
    weights = [1 / (n + 1) for n in range(vocabulary)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, max_words)))
        for _ in range(count)
    ]


def read_parquet_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_row_counts(df, *columns):
    """Collect the DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Return the total row count across shuffle stages. The DataFrame must already have been collected."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)))
