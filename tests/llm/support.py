"""Small corpora. All their texts are made up for the tests."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import tokenizers

WORD = re.compile(r"[^\x20\x09-\x0d]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "  Leading and   trailing \n\n space \n",
    "It's they'RE we've I'm 12345 3.14 a-b_c ... !!! aaaaaaa",
    "Café CAFÉ İstanbul ΟΔΟΣ straße ǅ ﬁn 한글 한",
    "no break   em space 　 wide line \x85next \x1cfile\x1f unit",
    "日本語のテキスト、句読点。 🙂👩‍👩‍👧 \U0001fae8 ́accent \x00nul\x7f",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext| <|endoftext|>",
    "Привет, мир! Это проверка.\r\nمرحبا بالعالم",
]


def make_corpus(spark, texts, ids=None, **columns):
    """Build a documents DataFrame from ``texts``, numbered from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    table = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    table |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(table))


def make_conflicting_columns(texts, *names):
    """Build placeholder columns with these names, as keyword arguments for :func:`make_corpus`."""
    return {name: [name] * len(texts) for name in names}


def rows(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_id(df):
    """Collect a DataFrame's rows into a dictionary keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in rows(df)}


def words(
    n_words,
    seed,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "vor", "bel", "dri", "pan"),
):
    """Generate synthetic words from random syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def prose(n_sentences, seed):
    """Generate synthetic sentences that resemble natural text."""
    templates = (
        "The {} of {} is {} and {}.",
        "A {} was {} {} in the {}.",
        "It {} to {}, as {} {}.",
    )
    fillers = iter(words(4 * n_sentences, seed))
    sentences = (
        templates[n % 3].format(*(next(fillers) for _ in range(4)))
        for n in range(n_sentences)
    )
    return " ".join(sentences)


def load_reference_tokenizer(name):
    """Load a reference tokenizer using the ``tokenizers`` library."""
    return tokenizers.Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def get_physical_plan(df, capsys):
    """Return a DataFrame's physical plan as a string."""
    df.explain()
    return capsys.readouterr().out


def uses_python_worker(plan):
    """Return whether a plan contains an operator that requires a Python worker."""
    return bool(re.search("Python|InArrow|InPandas", plan))
