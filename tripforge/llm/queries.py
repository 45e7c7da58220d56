"""The corpus jobs over a folder of parquet tables: one ``(spark, data_dir)`` function each."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm import (decontaminate, exact_dedup, html_text, line_templates, mixing, repeated_text, simhash,
                           token_planes, toxicity)
from tripforge.llm.shared import new_folder

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark, data_dir):
    """Toxicity of every document, learned from the labelled ones outside the held-out quarter."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_leaks(spark, data_dir):
    """Every benchmark item that a document holds, copied or edited, with its score and place."""
    return decontaminate.leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def source_mix(spark, data_dir):
    """How many words a mix to target weights takes from every document."""
    return mixing.mixed_words(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark, data_dir):
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def token_files(spark, data_dir):
    """Encode all documents to token files, read them back, and give each document's place and checksum."""
    path = new_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_planes.write_tokens(table(spark, data_dir, "documents"), path, tokenizer)
    return token_planes.token_summary(spark, path)


def repeated_passages(spark, data_dir):
    """How much of every document repeats earlier text, and a digest of what is left."""
    return repeated_text.remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark, data_dir):
    """The main text of every web page."""
    return html_text.page_texts(table(spark, data_dir, "pages"))


def lines_without_boilerplate(spark, data_dir):
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(table(spark, data_dir, "documents"))


def exact_duplicates(spark, data_dir):
    """For every document, which one stands for all with its text."""
    return exact_dedup.deduplicate_once(table(spark, data_dir, "documents"))
