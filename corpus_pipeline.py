"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, PII replacement, mixing.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py ARCHIVE OUTPUT

Each stage takes a SparkSession, the previous stage's output, and the input directory containing the `labels` and
`benchmark` tables. All stages except the last preserve the input columns. The three filtering stages treat rows
with the same ID, including null IDs, as one group. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.corpus import filter_by_ids, exclude_ids
from tierflow.llm.decontamination import find_leaked_items
from tierflow.llm.mixing import extract_spans
from tierflow.llm.near_duplicates import jaccard_components
from tierflow.llm.quality import select_documents
from tierflow.llm.queries import (
    quality_examples,
    read_table,
    get_surrogate_key,
    weighted_mix,
)
from tierflow.llm.surrogates import replace_personal_data
from tierflow.session import build_session, temporary_settings
from tierflow.sources.scratch import materialize, create_scratch_folder, scratch_scope

# Limit Arrow batch size: executors retain off-heap buffers for their largest batches, and later stages need that memory.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not selected by importance resampling: low-quality text, toxic text and text with no words."""
    with temporary_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return exclude_ids(
            docs,
            select_documents(docs, quality_examples(spark, sf_dir)).where(
                "NOT selected"
            ),
        )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of near-duplicates.

    Clusters are connected components at a Jaccard similarity threshold of 0.8 over five-word shingles.
    Documents with no words are never treated as near-duplicates. For duplicate IDs, keep the row with the longest text.
    """
    with temporary_settings(spark, _SMALL_ARROW_BATCH_CONF):
        components = jaccard_components(docs, width=5, threshold=0.8).selectExpr(
            "*", "doc_id <=> component_id AS is_first"
        )
    duplicate_ids = materialize(
        components.where("NOT is_first OR n_rows > 1"), "surplus"
    )
    unique_docs = exclude_ids(docs, duplicate_ids)
    multi_row_ids = duplicate_ids.where("is_first")
    if multi_row_ids.isEmpty():
        return unique_docs
    longest_row = F.expr(
        "max_by(struct(*), struct(length(text), text, to_json(struct(*)))) AS longest"
    )
    return unique_docs.union(
        filter_by_ids(docs, multi_row_ids)
        .groupBy("doc_id")
        .agg(longest_row)
        .select("longest.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item's five-word shingles."""
    with temporary_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return exclude_ids(
            docs,
            find_leaked_items(
                docs, read_table(spark, sf_dir, "benchmark"), width=5, threshold=0.8
            ),
        )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values, preserving all rows and recomputing `n_chars` if present."""
    pseudonymized_docs = replace_personal_data(docs, get_surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized_docs
    return pseudonymized_docs.withColumn(
        "n_chars", F.expr("coalesce(length(text), n_chars)")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix: one row per document span assigned to a block, with its `shard`, `seat` and text."""
    return extract_spans(docs, weighted_mix(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next.

    Once a stage's output is written, its temporary files and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        output_folder = create_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(f"{output_folder.path}/rows")
        previous_folder = output_folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "archive",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    mix = run(build_session(), arguments.archive)
    mix.repartitionByRange("shard").sortWithinPartitions(
        "seat", "doc_id"
    ).write.parquet(arguments.output)
