"""Queries that run the corpus operators on archived tables with their production settings."""

from pyspark.sql import DataFrame, SparkSession

from tierflow.frames import small_frame
from tierflow.llm.decontamination import flag_contamination, find_leaked_items
from tierflow.llm.extraction import extract_main_text
from tierflow.llm.licenses import scan_licenses
from tierflow.llm.mixing import mix_sources, assign_cyclic_weights
from tierflow.llm.near_duplicates import jaccard_components
from tierflow.llm.neighbours import nearest_neighbours
from tierflow.llm.quality import select_documents
from tierflow.llm.surrogates import replace_personal_data
from tierflow.llm.url_filter import classify_urls
from tierflow.operators.skew import repartition_if_small

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2

NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Anyone with the key can run a dictionary attack on the surrogates. The default is public: override it for real data.
SURROGATE_KEY_SETTING = "spark.tierflow.surrogateSecret"
_DEFAULT_SURROGATE_KEY = "tierflow-trial"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archived Parquet table, repartitioning it if it has too few files to use all cores."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def quality_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled document ids, flagging high-quality, non-toxic documents as `wanted`."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.selectExpr(
        "doc_id", "quality = 1 AND toxic IS DISTINCT FROM 1 AS wanted"
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEFAULT_SURROGATE_KEY).encode()


def weighted_mix(docs: DataFrame) -> DataFrame:
    """Build a mix targeting 1.5x the corpus size, with cyclic source weights of 3, 1, 2 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MIX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard count in the weighted mix."""
    return weighted_mix(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "size(array_distinct(spans.shard)) AS n_shards",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find its 20 nearest neighbours among all other embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(f"vec_id % {QUERY_ID_STEP} = 0"), NUM_NEIGHBOURS
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with the replacement count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(
        docs, get_surrogate_key(spark), count_into="n_replaced"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on the URL rules and on aliases of blocked URLs."""
    rules = small_frame(spark, URL_RULES, "host string, path string, verdict string")
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the `wanted` examples and whether resampling selects it."""
    return select_documents(
        read_table(spark, data_dir, "documents"), quality_examples(spark, data_dir)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contamination(
        docs, find_leaked_items(docs, read_table(spark, data_dir, "benchmark"))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's license phrase matches, phrase and template labels, and highest containment score."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "*", "filter(findings, found -> found.is_phrase) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(findings.label)), ',') AS labels",
        "coalesce(array_max(findings.containment), 0) AS score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and degree, using a 0.9 Jaccard threshold on 3-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).drop("n_rows")
