"""Small synthetic corpora for the tests."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba be bo da de du fa fi ga go ka ku ma me mu na no pa pe ra ru sa so ta tu va vo".split()


def generate_text(seed, n_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text: str, seed, n_mutations: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_mutations):
        words[rng.randrange(len(words))] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


# Empty and blank texts, unusual whitespace, combining marks, non-BMP characters, and very long words and texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "ÉCOLE İstanbul ΣΟΦΟΣ STRASSE e\u0301 J\u030c. \u0301a",
    "emoji 😀 and 𝒜 中文没有空格\u00a0no break\x0bvertical\x00null\x1fend",
    "it's  two!.  spaces,, <|endoftext|>. 'S 12.5,",
    "y" * 5000 + " " + "y" * 4999 + "z",
    generate_text("long", 60_000),
]


def documents(spark, texts, ids=None, **extra_columns):
    """Build a documents DataFrame with up to two partitions. `extra_columns` adds constant string columns."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array([value] * len(texts), pa.string())
        for name, value in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def collect_by_id(df) -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def export_folder(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_exported_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{export_folder(scale)}/{name}.parquet").to_pylist()
