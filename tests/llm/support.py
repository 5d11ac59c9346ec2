"""Synthetic documents and pure Python reference implementations shared by the LLM tests."""

import re
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from smeltery.llm.corpus import CORPUS_SCHEMAS
from tests.support import make_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row label score key lot node digest kept rejected n_items epoch size weight match hex window
    component_id groups training family features _salt a.b
""".split()

SYLLABLES = {
    "xa": ["ka", "ti", "mo", "ru", "ne", "shi", "yo"],
    "xb": ["sch", "ung", "ber", "ö", "ein", "cht", "pf"],
    "xc": ["ло", "ва", "ски", "ж", "ну", "пре", "да"],
}


def generate_words(word_count: int, seed: int, language: str = "xa") -> list[str]:
    rng, syllables = Random(seed), SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_text(word_count: int, seed: int, language: str = "xa") -> str:
    return " ".join(generate_words(word_count, seed, language))


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from (id, text) tuples with an optional language and source."""
    return make_df(
        spark,
        CORPUS_SCHEMAS["documents"],
        [(*row, None, None, None)[:5] for row in rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
