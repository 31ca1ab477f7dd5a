"""Small synthetic corpora for tests."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import lit

from tillworks.llm.tokenizer import DEFAULT_TOKENIZER

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "node group label count row_key text_hash kept component_id n_words verdict limits stratum signals plan draw "
    "copies copy rate size weight secrets ids n_tokens start row chunk score segments turns digest code odd.name"
).split()


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def split_words(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text,
    )


def generate_text(seed, n_words, vocabulary=5000):
    """Generate deterministic text from synthetic words, with ten words per sentence."""
    rng = random.Random(seed)
    syllables = "an be co di el fu ga hi jo ku".split()
    words = (
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (index % 10 == 9) for index, word in enumerate(words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "oNE"),
    (
        6,
        "Ünï\u00a0çode İß 😀 e\u0301 漢字 \x00 \x01 \x1c a\u2028b \u0085 it's <|endoftext|>x",
    ),
    (7, generate_text(7, 60)),
    (7, generate_text(7, 60)),
    (8, generate_text(8, 60)),
    (8, generate_text(9, 60)),
    (None, generate_text(8, 60)),
    (None, generate_text(10, 40)),
    (None, None),
    (-9, generate_text(11, 30_000)),
    (2**62, "x" * 70_001),
]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(
    spark, texts, n_partitions=3, lang=lambda doc_id: "en", source=lambda doc_id: "web"
):
    """Create a documents DataFrame from (doc_id, text) tuples."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in texts], pa.int64()),
        "text": pa.array([text for _, text in texts], pa.string()),
        "lang": pa.array([lang(doc_id) for doc_id, _ in texts], pa.string()),
        "source": pa.array([source(doc_id) for doc_id, _ in texts], pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def create_edge_case_documents_df(spark, extra_texts=()):
    """Create documents with nulls in every column, duplicate rows and ids, very long texts and conflicting columns."""
    texts = [*EDGE_CASE_TEXTS, *extra_texts]
    return with_conflicting_columns(
        create_documents_df(
            spark,
            texts,
            lang=lambda doc_id: doc_id and "en",
            source=lambda doc_id: doc_id and "web",
        )
    )
