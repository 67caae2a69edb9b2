"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes a Spark session, the previous stage's output and the data directory. Results are
materialized between stages to avoid recomputation and to survive executor loss.

Every stage processes texts of any length without truncation, returns empty output for empty input, and passes
other columns through regardless of name. Only the last stage adds columns, overwriting any with the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.llm.corpus import read_table
from gatelens.llm.decontamination import Decontaminator
from gatelens.llm.near_duplicates import JaccardJoin
from gatelens.llm.queries import CLEAN, quality_model, target_mixture
from gatelens.llm.repeats import RepeatRemover
from gatelens.sources.scratch import release, scratch_scope

# Shorter than fifty words of prose, but longer than a line of boilerplate.
MIN_REPEAT_BYTES = 200


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model trained on the labels rates as more likely clean than junk or toxic.

    Ties are kept. Null and blank texts are dropped, and duplicate rows are kept or dropped together.
    """
    return quality_model(spark, docs, sf_dir).select(docs, min_grade=CLEAN)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near-duplicates.

    Documents match when their Jaccard similarity over 5-word shingles is at least 0.8. Texts without words
    never match, rows without an id are dropped, and duplicate rows are reduced to one.
    """
    return JaccardJoin(words=5, threshold=0.8).keep_one_of_each(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents that become blank as a result.

    The first occurrence, in the document with the smallest id, is kept. Duplicate rows are edited identically,
    and null and short texts are unchanged.
    """
    remover = RepeatRemover(min_bytes=MIN_REPEAT_BYTES, keep_first=True)
    deduped = remover.remove(docs.select("doc_id", "text", F.struct("*").alias("row")))
    deduped = deduped.filter(
        (F.size("removed_spans") == 0) | F.col("kept_text").rlike(r"\S")
    )
    row = (
        F.col("row")
        .withField("text", F.col("kept_text"))
        .withField("n_chars", F.length("kept_text").cast("long"))
    )
    return deduped.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return Decontaminator(window=10).clean(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mixture, returning one row per document for each epoch in which it is sampled.

    Texts without words are never sampled. A null language or source forms its own node in the mixture tree,
    and rows with the same id and leaf are sampled together. Only the first ``tokens_taken`` words of each
    leaf's last document count toward the mixture.
    """
    return target_mixture().draw(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        with scratch_scope() as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs
