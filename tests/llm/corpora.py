"""Small test corpora. All texts, languages, URLs and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.samples import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
SYLLABLES = {
    "north": "sk vo rå ull fj en",
    "south": "ma ci ón la pe qu",
    "east": "ж да ко ли на сть",
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "12 34",
    "\x00",
    "É",
    "a\u00a0b\u2028c\x1cd\x85e",
    "🍞 İ ß",
    "one",
    "One",
)
EDGE_CASE_URLS = (
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "http://ORG/",
    "http://EXAMPLE.org/ES/",
    "http://notexample.org/es/",
    "http://a.b.example.org/en/12?x#y",
    "http://example.org:80/es/",
    "http://a.net/?to=http://b.com/de/",
    "http://a.net#.com/de/",
    "http://É.com/de/\n",
    "x?y://.com/fr/",
    "http://free-bets.example.com/fr/",
    "http://ADS.example.net/Setup.EXE",
    "http://adsl.example.net/cart?a&add=1",
)


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    syllables = SYLLABLES[lang].split()
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 5)))
            for _ in range(num_words)
        )
        + "."
    )


def create_text_df(
    spark: SparkSession, texts: Iterable[str | None], id_column: str = "doc_id"
) -> DataFrame:
    return create_df(spark, enumerate(texts), f"{id_column} bigint, text string")


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def awkward_corpus() -> dict[str, list[tuple]]:
    """Build a corpus with nulls, unusual and very long texts, duplicates, ties, and min/max bigint ids."""
    rng = random.Random(2)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(60)]
    texts = [generate_text(rng, rng.randint(1, 80), lang) for lang in langs]
    items = [
        generate_text(rng, 25),
        " ".join(texts[3].split()[:3]),
        "ONE",
        "",
        None,
        "... !",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *texts[:5],
        *[texts[0]] * 9,
        f"{generate_text(rng, 30_000)} {items[0].upper()} token=made-up",
    ]
    ids = [-(2**63), 2**63 - 1, *range(len(texts) - 2)]
    sources = [rng.choice(["web", "web", "Books", "é", "", None]) for _ in texts]
    return {
        "documents": list(
            zip(
                ids, texts, [*langs, *[None] * len(texts)], sources, [None] * len(texts)
            )
        ),
        "benchmark": [
            *zip([10, 9, 100, 4, 5, 6], items),
            (9, items[0]),
            (10, items[0]),
            (None, texts[7]),
        ],
        "labels": [
            (doc_id, rng.choice([0, 1, 1, None]), None) for doc_id in [*ids[::2], 9999]
        ],
        "pages": [
            (page_id, url, rng.choice([None, "", "<p>é</p>"]))
            for page_id, url in enumerate(EDGE_CASE_URLS * 2)
        ],
    }
