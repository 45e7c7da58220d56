"""Prepare a training corpus: filter, de-duplicate, decontaminate, mix and tokenize documents.

Each stage takes all documents that the one before it kept. Null texts count as empty; of repeated
rows one passes the near-duplicate stage. Extra columns are carried along as far as the mix. ``run`` writes every stage's
result to the shared workspace and reads it again, so a lost executor never repeats
an earlier stage.
"""

import os

from tripforge.llm import decontaminate, mixing, simhash, token_planes, toxicity
from tripforge.llm.queries import TOKENIZER, table
from tripforge.llm.shared import new_folder, saved

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXT_ROWS = 1000        # texts that a Python worker holds at once; Spark's default of 10,000 rows suits short ones
KNOWN_WORDS = 50_000    # encoded words that a Python worker remembers; it shares its memory with the other stages
PORTION = 250           # texts that are encoded at once; all their words are remembered, so many texts exceed KNOWN_WORDS


def hold_few_texts(spark):
    """Bound the memory of the session's Python workers, which stay alive between stages."""
    spark.conf.set(BATCH_ROWS, TEXT_ROWS)


def drop_toxic(spark, docs, sf_dir):
    """Leave out documents that score as toxic."""
    hold_few_texts(spark)
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark, docs, sf_dir):
    """Keep one document of each near-duplicate group."""
    hold_few_texts(spark)
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark, docs, sf_dir):
    """Leave out documents that hold a benchmark item."""
    hold_few_texts(spark)
    return decontaminate.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark, docs, sf_dir):
    """Take documents so that sources reach their target weights; some enter more than once, some not at all."""
    return mixing.apply_mix(docs)


def write_token_files(spark, docs, sf_dir):
    """Write the corpus as token files; the result is each document's place and checksum."""
    hold_few_texts(spark)
    path = new_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_planes.write_tokens(docs, path, tokenizer, known_words=KNOWN_WORDS, portion=PORTION)
    return token_planes.token_summary(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_token_files),
]


def run(spark, sf_dir):
    """Apply all stages to the ``documents`` table below ``sf_dir``; returns the last one's result."""
    docs, before = table(spark, sf_dir, "documents"), spark.conf.get(BATCH_ROWS)
    try:
        for name, stage in STAGES:
            docs = saved(stage(spark, docs, sf_dir), name)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return docs
