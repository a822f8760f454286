"""Small synthetic corpora for testing the text operators."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "\n",
    "one",
    "ONE",
    "two words",
    "  Ação e REAÇÃO 😀 𝒳 no-break separator ▁mark \x00nul \x1cgroup  \r\n\nlast line\n",
    "AÇÃO e reação 😀 𝒳 no-break separator ▁mark \x00nul \x1cgroup",
    "x" * 30_000,
    "again " * 400,
    "again " * 70,
]

_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}


def words(rng, count):
    syllables = [
        "ka",
        "lo",
        "mi",
        "tu",
        "ren",
        "sa",
        "vé",
        "ßo",
        "di",
        "on",
        "ar",
        "pe",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng, num_words):
    return " ".join(words(rng, num_words))


def apply_random_edits(rng, text, num_edits):
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = generate_text(rng, 1) + "z"
    return " ".join(tokens)


def documents(spark, texts):
    """Create a documents DataFrame with list indices as ids and rows shuffled across partitions."""
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def generate_overlapping_texts():
    """Generate exact duplicates, near-duplicates and concatenations of a few passages, mixed with boilerplate lines."""
    rng = random.Random(5)
    passages = [generate_text(rng, length) for length in (49, 50, 51, 80, 130, 200)]
    shared_lines = [
        "nine char",
        "ten chars.",
        " Ten CHARS.\t",
        "ééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        generate_text(rng, 30),
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for _ in range(60):
        parts = [generate_text(rng, rng.randrange(40)), *rng.choices(shared_lines, k=3)]
        parts += [
            apply_random_edits(rng, passage, rng.choice([0, 0, 1, 2]))
            for passage in rng.sample(passages, 2)
        ]
        texts.append(rng.choice(["\n", "\n", " "]).join(rng.sample(parts, len(parts))))
    texts += [
        apply_random_edits(rng, passages[-1], rng.randrange(9)) for _ in range(40)
    ]
    rng.shuffle(texts)
    return texts


def write_corpus(folder, texts=(), **tables):
    """Write a corpus folder. Omitted tables are empty, and omitted columns are null."""
    tables["documents"] = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
    ]
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
        )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_column(df, column):
    """Collect one column as a list, ordered by ``doc_id``."""
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]
