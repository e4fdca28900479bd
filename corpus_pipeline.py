"""A training corpus from raw documents, stage by stage.

Each stage takes all documents that the one before it kept. Its result is
written as Parquet and read again, so that a lost executor costs one stage at
most and no stage repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm.exact_dedup import without_copies
from lodestar.llm.language import with_known_language
from lodestar.llm.lexicon import reencoded
from lodestar.llm.mixing import mixed
from lodestar.llm.near_duplicates import without_near_copies
from lodestar.sources.storage import stored
from lodestar.sources.tables import load_table

STAGES = [
    ("language ID", with_known_language),
    ("exact dedup", without_copies),
    ("near-duplicate join", without_near_copies),
    ("source mixing", mixed),
    ("BPE encoding", reencoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
