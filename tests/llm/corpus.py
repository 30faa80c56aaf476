"""Synthetic test data and pure Python reference implementations for the corpus tests."""

import random
import re
import string

import pyarrow as pa

SYLLABLES = "an be co di el fa gu hi in jo ka le mo nu or pa ri so tu ve é ß".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "  two\twords ",
    "Ünïcödé 日本語のテキスト 😀\u00a0no-break \x00 nul",
    "x" * 30_000,
    "again " * 20_000,
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng, num_words):
    """Generate sentences of random words, separated by spaces or newlines."""
    words = random_words(rng, num_words)
    sentences = []
    while words:
        length = rng.randint(4, 14)
        sentences.append(
            " ".join(words[:length]).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        words = words[length:]
    return "".join(sentences).strip()


def replace_random_words(rng, text, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts, ids=None, **columns):
    ids = range(len(texts)) if ids is None else ids
    data = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **columns,
    }
    return spark.createDataFrame(pa.table(data))


def evaluate_on_texts(spark, texts, expression):
    """Evaluate a column expression on each text and return the values in input order."""
    result_df = documents(spark, texts).select("doc_id", expression.alias("value"))
    return result_df.toArrow().sort_by("doc_id")["value"].to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text):
    words = split_words((text or "").translate(_TO_LOWER))
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 0.0


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_rng(seed=0):
    return random.Random(seed)
