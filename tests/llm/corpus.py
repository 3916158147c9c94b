"""Synthetic test corpora and brute-force reference implementations of the similarity joins."""

import random
import re
from fractions import Fraction
from itertools import combinations

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = [
    *(
        "id",
        "node",
        "row",
        "doc",
        "digest",
        "rank",
        "place",
        "label",
        "count",
        "length",
        "a.b",
    ),
    *(
        "_derived",
        "_caught",
        "_place",
        "_word",
        "_bits",
        "_lane",
        "_survives",
        "_unwanted",
    ),
    *("draw", "tie", "_draw"),
    *(
        "shard",
        "slot",
        "ids",
        "score",
        "lang_pred",
        "secrets",
        "n_tokens",
        "kept",
        "component_id",
    ),
]

_FRAGMENTS = [
    *"abe rvlts'.,!\n\t\r 019éÉİΣßあ漢😀́  　\x1c\x85\x00²",
    *("'s", "'re", "'ll", "'RE", "aaaa", "the", "ing", "  ", "\n\n", "</w>"),
    *("<|endoftext|>", "<|startoftext|>"),
]


def generate_edge_case_texts(count=400, seed=0):
    """Generate null, empty, blank and very long texts, and random mixes of tokenizer edge cases."""
    rng = random.Random(seed)
    random_texts = [
        "".join(rng.choices(_FRAGMENTS, k=rng.randint(1, 80))) for _ in range(count)
    ]
    return [
        None,
        "",
        " \n",
        "x " + "a" * 20_001,
        "Long prose, goes on. " * 110_000,
        *random_texts,
    ]


def generate_text(
    rng, n_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo")
):
    """Generate a text of ``n_words`` synthetic words built from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_near_duplicate(rng, text, n_edits):
    """Return a near-duplicate of ``text`` with random words replaced, deleted or inserted."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def documents(spark, texts):
    """Create a multi-partition DataFrame of texts with sequential document IDs."""
    return create_df(spark, enumerate(texts), "doc_id bigint, text string").repartition(
        3
    )


def with_conflicting_columns(df):
    """Add a string column for each conflicting column name not already in ``df``."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def brute_force_components(items, is_similar):
    """Map each ID in ``items`` to the minimum ID in its connected component and its degree."""
    neighbours = {key: [] for key in items}
    for a, b in combinations(items, 2):
        if is_similar(items[a], items[b]):
            neighbours[a].append(b)
            neighbours[b].append(a)
    component_ids = {}
    for start in sorted(items):
        stack = [start]
        while stack:
            if (key := stack.pop()) not in component_ids:
                component_ids[key] = start
                stack += neighbours[key]
    return {key: (component_ids[key], len(neighbours[key])) for key in items}


def extract_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard(texts, width, threshold):
    """Return ``(id, n_shingles, component_id, n_links)`` rows for a dict of texts keyed by ID."""
    shingles = {key: extract_shingles(text, width) for key, text in texts.items()}
    exact_threshold = Fraction(str(threshold))
    components = brute_force_components(
        shingles, lambda a, b: a & b and len(a & b) >= exact_threshold * len(a | b)
    )
    return [(key, len(shingles[key]), *components[key]) for key in shingles]
