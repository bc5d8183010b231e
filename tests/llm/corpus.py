"""Small test corpora. All texts, addresses and numbers in them are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfmark.llm import queries
from tests.helpers import assert_same_rows

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Added to every table to catch name collisions with the operators' internal and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_no",
    "size",
    "count",
    "digest",
    "kept",
    "score",
    "label",
    "host",
    "length",
    "offset",
    "identity",
    "fingerprint",
    "spans",
    "vector",
    "payload",
    "variant",
    "odd.name",
)


def write_corpus(folder: Path, **tables) -> str:
    """Write the given tables to a data folder, with all other tables empty, and return its path."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        for extra_column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                extra_column, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_stored_rows(data_dir: str, name: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(SCHEMAS[name]))
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    result = getattr(queries, name)(spark, data_dir)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.load_query_sql(name))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with common stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta vé ro shi dun el ob".split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "in", "a"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    return " ".join(
        generate_word() + "." * (rng.random() < 0.1) for _ in range(num_words)
    )


def generate_junk_text(seed: int, num_words: int) -> str:
    words = generate_prose(seed, num_words).split()
    styles = ([f"{word.upper()}!!" for word in words], [f"{word}###" for word in words])
    return " ".join([*styles, ["".join(words[:3])] * num_words][seed % 3])


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, empty and very long texts, ties, and duplicate texts and rows."""
    long_text = generate_prose(1, 40_000)
    passage = generate_prose(2, 60)
    original = generate_prose(3, 900)
    documents = [
        *(
            (n, generate_prose(n, 30 + n % 7 * 40), f"s{n % 3}")
            for n in range(100, 160)
        ),
        *((n, generate_junk_text(n, 80), "s0") for n in range(200, 230)),
        *(
            (n, f"{generate_prose(n, 20)} {passage} {generate_prose(-n - 50, 20)}", "É")
            for n in range(300, 306)
        ),
        (1, None, "s0"),
        (2, "", None),
        (3, " \t\r\n\v\f", "blank"),
        (4, long_text, "s1"),
        (5, "x" * 70_000, "s2"),
        (6, original, "s0"),
        (7, original, "s1"),
        (8, original.replace(" ", "  ", 5), None),
        (9, f"{original} omega", "s2"),
        (-10, "Two WORDS\u00a0😀", ""),
        (11, generate_prose(11, 70), "s0"),
        (11, generate_prose(11, 70), "s0"),
        (11, generate_prose(12, 70), "s0"),
        (None, generate_prose(13, 70), "s1"),
        (None, generate_prose(100, 30 + 100 % 7 * 40), None),
        (
            14,
            "mail kalo.7@mail.example.com or +1 (202) 555-0147 from 203.0.113.9",
            "s2",
        ),
    ]
    labels = [
        *((n, 1) for n in range(100, 150)),
        *((n, 0) for n in range(200, 224)),
        *[
            (4, 1),
            (11, 1),
            (11, 1),
            (6, None),
            (7, 0),
            (7, 1),
            (None, 0),
            (999, 1),
            (8, 5),
        ],
    ]
    pages = [
        (1, "https://WWW.Example.NET/en/a?x=/de/", "<p>same</p>"),
        (2, "http://example.net/EN/", "<p>same</p>"),
        (3, "http://notexample.com/de/", "<p>same</p>"),
        (3, "http://notexample.com/de/", "<p>same</p>"),
        (None, "http://a.b.example.com/de/#top", "<p>same</p>"),
        (4, None, None),
        (5, "example.net/en/", ""),
        (6, "ftp://net", "é😀\r\n\r\nWARC/1.1\r\n"),
        (7, "http://É.org/fr/ x\r\ny", long_text),
        (8, "http://example.net:80/", "\0"),
        (9, "a?b://net/://org/fr/", "nine"),
        (0, "http://" + "a." * 5_000 + "org/fr/" + "b/" * 5_000, "zero"),
        (-1, "", "zero"),
        (None, "://", "unnamed"),
    ]
    rng = random.Random(5)
    embeddings = [
        *((n, [rng.randint(-3, 3) / 2 for _ in range(3)] + [1.0]) for n in range(70)),
        *((n, [2.0, 2.0, 2.0, 2.0]) for n in range(75, 105)),
        *[(120, None), (121, []), (140, [0.0] * 4), (141, [1.0, None, 1.0, 1.0])],
        *[
            (160, [float("nan")] * 4),
            (161, [float("inf"), 1.0, 1.0, 1.0]),
            (None, [9.0] * 4),
        ],
        *[(180, [1.0, 2.0]), (181, [3.0, 4.0]), (181, [3.0, 4.0]), (182, [-1.0, 0.0])],
        *[(200, [1e-30, 0.0, 0.0, 0.0]), (201, [-3e38, 0.0, 3e38, 0.0])],
    ]
    return {
        "documents": documents,
        "labels": labels,
        "pages": pages,
        "embeddings": embeddings,
    }
