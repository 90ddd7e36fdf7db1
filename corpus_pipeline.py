"""Corpus preprocessing pipeline: filter toxic, duplicate and contaminated documents, redact PII, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve the input columns. Handling of nulls, empty texts and duplicate rows is
documented on each operator. No stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from railgauge.llm import bpe, toxicity
from railgauge.llm.decontamination import drop_contaminated
from railgauge.llm.near_duplicates import drop_near_duplicates
from railgauge.llm.pii import redact_pii
from railgauge.llm.queries import read_table, round_trip_columns, toxicity_lexicon
from railgauge.llm.shards import stored


def _pack_document_struct(docs: DataFrame) -> DataFrame:
    """Nest all input columns in a struct to avoid name collisions with an operator's output columns."""
    return docs.select("text", struct("*").alias("document"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold, using a lexicon built from the labelled documents in ``sf_dir``."""
    scored_df = toxicity.score_toxicity(
        _pack_document_struct(docs), toxicity_lexicon(spark, sf_dir)
    )
    return scored_df.filter(col("toxicity") < toxicity.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the redacted texts."""
    document = col("document").withField("text", col("text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        n_chars = when(size("pii") > 0, length("text").cast(n_chars_type)).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return (
        redact_pii(_pack_document_struct(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``text`` and ``token_ids``, with digests of the ids and of the decoded text."""
    decoded_df = bpe.encode_and_decode(
        docs.select("doc_id", "text"), bpe.Vocabulary.load()
    )
    return decoded_df.select("doc_id", *round_trip_columns(), "text", "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
