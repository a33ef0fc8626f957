"""Small test corpora. All texts, credentials and addresses are synthetic."""

import html
import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "whole_row",
    "text_hash",
    "size",
    "label",
    "count",
    "shard",
    "slot",
    "kept",
    "rate",
    "copies",
    "matches",
    "fingerprint",
    "n_words",
    "words",
    "score",
    "toxic",
    "spans",
    "host",
    "path",
    "_salt",
    "_copy",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "İ K ſ É\u00a0no\u2003break \x1cunit\x85 😀😀 e\u0301 漢字 \x00nul",
    "a b c a b c a b\nline\nline\n \n \nline\r\nline",
    "CC-BY cc_by cc  by, acc by; ccby. General\nPublic License! ALL RIGHTS RESERVEDé all rights reserved",
    "it's <|endoftext|> they'll  <|endoftext|><|endoftext|>\n\n  x <|endo",
    "😀 Token: 'abcdefgh' password=short paſſword=abcdefghi AKIA0123456789AB AKIA01 API_KEY = "
    + "0f" * 16,
)


def prose(seed: object, n_words: int = 120) -> str:
    """Generate deterministic sentences of synthetic words with occasional line breaks."""
    rng = random.Random(str(seed))
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 1, 1])[0] for word in words
    ).strip()


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in (
        name for name in CONFLICTING_COLUMNS if name not in table.column_names
    ):
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def make_documents_df(
    spark: SparkSession, rows: Iterable[str | None | Mapping]
) -> DataFrame:
    """Build a documents DataFrame from texts or partial rows, defaulting to ids from 0, lang "en" and source "web"."""
    records = [
        {"doc_id": n, "lang": "en", "source": "web"}
        | (row if isinstance(row, Mapping) else {"text": row})
        for n, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def build_edge_case_tables() -> dict[str, pa.Table]:
    """Build tables with null non-id values, empty, very long and duplicate texts, source skew and name collisions."""
    leaked = prose("item", 30)
    texts = [
        *EDGE_CASE_TEXTS,
        prose("long", 20_000),
        *map(prose, range(90)),
        *[prose("copied")] * 40,
    ]
    texts += [f"{prose('host')} {leaked}", prose("junk").replace(" ", "### ")]
    sources = ["hot", "hot", "hot", "Zed", "é", None, "𝒜", "hot", "\uffee"]
    rows = [
        {
            "doc_id": n - 3,
            "text": text,
            "lang": None if n % 7 == 0 else "en",
            "source": sources[n % len(sources)],
        }
        for n, text in enumerate(texts)
    ]
    rows += [
        {"doc_id": 2**62, "source": "wordless"},
        {"doc_id": 999, "text": prose("small", 60), "source": "small"},
    ]
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "HTTP://A.Example.ORG/es/x?y#z",
        "http://example.org/ES/",
        "http://badexample.org/es/",
        "http://example.org/en/12",
        "http://example.org/en/",
        "http://a.com?/de/",
        "http://a.com:80/de/",
        "x://a.com/de/://b.org/",
        "http://a.com/fr/\n",
        "http://.com/de/é",
        "http://" + "a." * 5_000 + "com/de/" + "b" * 50_000,
    ]
    html_pages = [
        text and f"<nav>Home</nav><article>{html.escape(text)}</article>"
        for text in texts[: len(urls)]
    ]
    labels = {
        "doc_id": [*range(60), 5_000],
        "toxic": [None, 2, *(int(n % 5 == 0) for n in range(59))],
    }
    return {
        "documents": with_conflicting_columns(
            pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
        ),
        "pages": with_conflicting_columns(
            pa.table({"page_id": range(len(urls)), "url": urls, "html": html_pages})
        ),
        "labels": with_conflicting_columns(pa.table(labels)),
        "benchmark": with_conflicting_columns(
            pa.table(
                {"item_id": [1, 2, None, 4, 5], "text": [leaked, leaked, "?", None, ""]}
            )
        ),
    }
