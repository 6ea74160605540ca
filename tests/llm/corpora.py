"""Small synthetic test corpora and pure-Python reference implementations of shared steps."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two WORDS  ",
    "the same four words the same four words the same four words",
    "the same four words the same four words the same four words",
    "ÄRGER Straße İstanbul ΟΔΟΣ. e\u0301 \u0301x 漢字かな 🙂🙂",
    "no\u00a0break \u00a0 \u2003 wide\u3000 gap \x85 \x1c\x1f sep \x00 nul",
    "it's we'll they'RE 'S ''s 12,345.67 a.b,c;d!?e ... \n\nNew \n line  \t tab   end ",
    "<|endoftext|> and <|startoftext|>.",
    "12345 !!! ---",
]


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return frame(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ba be ko ku la li mo mu na ne ro ri sa so ta ti",
) -> str:
    """Generate ``num_words`` random words of one to three syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[bytes]:
    """Split ``text`` on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
