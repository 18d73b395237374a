"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "digest",
    "row",
    "key",
    "node",
    "size",
    "count",
    "offset",
    "content",
    "document",
    "copy",
    "start",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ΟΔΟΣ 你好 😀 a\xa0b c\x1cd “quoted” \x00",
    "J̌ ́a don't...stop!? x1;22 <|endoftext|> <|ENDOFTEXT|>",
    "same line\nsame line\n\n \n \nsame line\r\nother",
    "x" * 3000,
    "ab " * 700,
]


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(word(int(vocabulary ** rng.random())) for _ in range(num_words))


def word(word_id: int) -> str:
    return "".join(
        ("ka", "lo", "mi", "ré", "su", "tan", "ve", "ör", "pi", "du")[int(digit)]
        for digit in str(word_id)
    )


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark, rows, clashing: bool = False):
    """Build a documents DataFrame from texts (assigned ids from 0) or tuples of the leading column values."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = spark.createDataFrame(
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)
    return (
        df.selectExpr(
            "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
        )
        if clashing
        else df
    )


def reference_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    component_ids = {}
    for root in sorted(nodes):
        stack = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids |= dict.fromkeys(neighbors, root)
            stack += neighbors
    return component_ids


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def fetch_sql_rows(input_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{input_dir}/documents.parquet").create_view(
            "documents"
        )
        return sort_rows(connection.sql(sql).fetchall())
