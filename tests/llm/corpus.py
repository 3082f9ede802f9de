"""Small synthetic corpora for the tests."""

import random
import re
from itertools import combinations

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "É x\x1cy 日本語 \U0001f600 A\x00b",
    "a" * 3000,
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]

_SYLLABLES = "ka lo mi nu pe ra si to vü ze an ol ét".split()


def vocabulary(size, seed=0):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)}
    )


WORDS = vocabulary(1500)


def generate_text(rng, num_words):
    """Generate text with skewed word frequencies and occasional capitals and punctuation."""
    words = (WORDS[int(len(WORDS) * rng.random() ** 3)] for _ in range(num_words))
    formatters = [str] * 8 + [str.capitalize, "{},".format, "{}.".format]
    return " ".join(rng.choice(formatters)(word) for word in words)


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text[, source]) rows, coalesced to three partitions."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    names = "score place variant node row document size rank shard bucket count lines block spans"
    return df.selectExpr(
        "*", *(f"'own' AS {name}" for name in names.split()), "1 AS `a.b`"
    )


def reference_connected_components(ids, is_linked):
    """Return each row's connected component and that component's minimum id, by brute force."""
    components = list(range(len(ids)))
    for i, j in combinations(range(len(ids)), 2):
        if components[i] != components[j] and is_linked(i, j):
            components = [
                components[i] if label == components[j] else label
                for label in components
            ]
    sorted_pairs = sorted(
        (row_id, label) for row_id, label in zip(ids, components) if row_id is not None
    )
    min_ids = {label: row_id for row_id, label in reversed(sorted_pairs)}
    return components, [min_ids.get(label) for label in components]
