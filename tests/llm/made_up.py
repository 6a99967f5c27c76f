"""Small test corpora. All words, insults and junk text are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pulsegrid.sources.tables import create_local_dataframe

SYLLABLES = {
    "kor": "ka ko ru mi ta shi no ze".split(),
    "vel": "vel bré lou dan ier çon fi eux".split(),
    "zum": "zum krä pfl och ung dro wü ßt".split(),
}
INSULTS = ["grobnik", "snarvel", "blurgish", "fewmet"]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "score count size label toxic component component_id sequence_id offset length shard position "
    "virtual_slot digest payload record site tree n row part asks _salt _key text_hash item_id"
).split()


def prose(chance: random.Random, n_words: int, lang: str = "kor") -> str:
    syllables = SYLLABLES[lang]
    words = [
        "".join(chance.choices(syllables, k=chance.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (chance.random() < 0.1) for word in words)


def apply_random_edits(
    chance: random.Random, text: str, n_edits: int, vocabulary: list[str] | None = None
) -> str:
    words = text.split()
    for index in chance.sample(range(len(words)), n_edits):
        words[index] = chance.choice(vocabulary) if vocabulary else prose(chance, 1)
    return " ".join(words)


def junk(chance: random.Random, n_words: int) -> str:
    words = prose(chance, n_words).split()
    variants = (
        [f"{w}$$$" for w in words],
        [words[0]] * n_words,
        [f"{w.upper()}!!" for w in words],
    )
    return " ".join(chance.choice(variants))


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that may collide with an operator's."""
    names = StructType.fromDDL(schema).names
    df = create_local_dataframe(
        spark, [dict(zip(names, row)) for row in rows], schema
    ).coalesce(2)
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in names}
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")
