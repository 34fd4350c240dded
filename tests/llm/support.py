"""Small test corpora and sequential reference implementations for the operators. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "first",
    "Kept",
    "removed",
    "file",
    "position",
    "count",
    "score",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng, n_words, vocabulary=5000):
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def numbered(texts):
    return [(doc_id, text, f"s{doc_id % 3}") for doc_id, text in enumerate(texts)]


def make_edge_case_rows():
    """Return rows covering nulls in every column; empty, blank and very long texts; and duplicate rows and IDs."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 80)
    return [
        (-5, None, "s0"),
        (1, "", None),
        (2, " \t\r\n\x0b\x0c", "s1"),
        (3, duplicate_text, "s1"),
        (3, duplicate_text, "s1"),
        (3, random_text(rng, 30), "s2"),
        (None, duplicate_text, None),
        (None, random_text(rng, 40), "s0"),
        (None, None, None),
        (2**62, "\n".join(random_text(rng, 3000) for _ in range(8)), "s0"),
        (7, "Ünï cödé \U0001f600 <|endoftext|> <s> ▁ a\x00b  \n ", "é"),
        (8, "z" * 5000, "S"),
    ]


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def make_documents_table(rows, clashing=False):
    """Build an Arrow table from (doc_id, text, source) rows.

    If ``clashing`` is true, add columns whose names collide with those used by the operators.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return table


def documents(spark, rows, clashing=False):
    return spark.createDataFrame(make_documents_table(rows, clashing)).coalesce(2)


def read_stored_documents(data_dir):
    return table_to_tuples(
        pq.read_table(f"{data_dir}/documents.parquet", columns=DOCUMENT_SCHEMA.names)
    )


def table_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_tuples(df, *columns):
    return table_to_tuples(df.select(*columns or "*").toArrow())


def find_component_roots(n_nodes, edges):
    """Return the smallest node ID in each node's connected component. Nodes are numbered from 0."""
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return [find_root(node) for node in range(n_nodes)]
