"""Synthetic documents for the tests."""

import random
from itertools import accumulate, product

from shelfwise.llm.lookups import BROADCAST_BYTES_CONF
from tests.helpers import create_df

NO_BROADCAST = {
    BROADCAST_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "kept",
        "score",
        "spans",
        "count",
        "key",
        "node",
        "host",
        "start",
        "offset",
        "leaks",
    ),
    *("id_key", "text_key", "document", "metadata", "n_tokens", "runs", "_salt"),
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ner",
    "sto",
    "ví",
    "pra",
    "zu",
    "ße",
    "tion",
    "qua",
    "ed",
    "rim",
)
_VOCABULARY = [
    "the",
    "of",
    "and",
    "to",
    "in",
    "is",
    *map("".join, product(_SYLLABLES, repeat=3)),
]
_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / rank for rank in range(2, len(_VOCABULARY) + 2))
)


def generate_words(seed, count):
    """Generate synthetic words with a Zipf-like frequency distribution."""
    return random.Random(seed).choices(
        _VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=count
    )


def generate_prose(seed, count=80):
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    words = generate_words(seed, count)
    sentences = [
        " ".join(words[n : n + 10]).capitalize() + "." for n in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 3]) for n in range(0, len(sentences), 3)
    )


def replace_random_words(text, seed, num_edits):
    """Replace randomly chosen words with words that occur nowhere else."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two Words",
    "two words",
    "  leading and   trailing  \n",
    "tabs\tand\vfeeds\fand\r\nreturns\rhere",
    "no\u00a0break\u00a0 and\u2003 wide\u3000 spaces\u0085 next\u2028 line ▁ ▁sign",
    "ÉCOLE Ünïcode İstanbul ΟΔΥΣΣΕΥΣ. e\u0301 \u0301x ﬁn 漢字、仮名。 😀 👩\u200d👩\u200d👧 \ufeffmark",
    "special <|endoftext|> and<|startoftext|>x <s> </s> <unk> isn't it's U.S.A., 3.14,x...",
    "nul\0inside \x1c \x7f",
    "a" * 3000,
    "ab " * 700,
    "same line\nsame line\n\n\nother | line # 5%\nsame line",
    "x" * 23 + " " + "x" * 22 + " " + "x" * 23 + " " + "x" * 24 + " " + "x" * 23 + "y",
)


def make_edge_case_rows():
    """Return (doc_id, text) rows with unusual and very long texts, extreme and null IDs, and duplicates."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *[(100 + seed, generate_prose(seed)) for seed in range(8)],
        (200, generate_prose("long", 100_000)),
        (-5, generate_prose("negative")),
        (2**63 - 1, generate_prose("largest")),
        (None, generate_prose("nameless")),
        (None, None),
        (300, generate_prose("twice")),
        (300, generate_prose("twice")),
        (301, generate_prose("first version")),
        (301, generate_prose("second version")),
        (302, generate_prose(0)),
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame from texts or (doc_id, text[, source]) tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        (row[0], row[1], None, (*row, None)[2], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, records).repartition(3)
