"""Predefined corpus queries. Each takes a SparkSession and a data directory, and processes every document in full.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text). The queries report counts and
SHA-256 digests, so two runs can be compared without comparing the texts themselves.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from railgauge.llm import bpe, language_model, pii, secret_scan, toxicity
from railgauge.llm.decontamination import find_contamination
from railgauge.llm.digests import digest_ids
from railgauge.llm.language_id import identify_language, fit_language_profiles
from railgauge.llm.licenses import find_licenses
from railgauge.llm.near_duplicates import near_duplicate_classes
from railgauge.llm.prefix_trie import Trie, build_trie
from railgauge.llm.repeats import remove_repeats
from railgauge.llm.token_alignment import align_corpus
from railgauge.llm.tokenizer_pair import TokenizerPair


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold_index: int, folds: int) -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string")) % folds == fold_index, lit(False)
    )


def _span_report_columns(
    spans_col: str, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return columns for the per-kind counts and digest of ``base_spans``, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_kind, kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]


def round_trip_columns() -> list[Column]:
    """Return columns for the length and digest of ``token_ids`` and the digest of ``decoded``."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with the default BPE vocabulary."""
    return bpe.encode_and_decode(
        read_texts(spark, data_dir), bpe.Vocabulary.load()
    ).select("doc_id", *round_trip_columns())


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: email addresses, IP addresses, card and phone numbers, and other kinds."""
    base_spans = F.filter("pii", lambda span: span.kind.isin(*pii.BASE_KINDS))
    return pii.find_pii(read_texts(spark, data_dir)).select(
        "doc_id", *_span_report_columns("pii", base_spans, pii.BASE_KINDS)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_texts(spark, data_dir))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    contamination_df = find_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        col("n_items").cast("long"),
        "items_sha256",
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0))
        .cast("long")
        .alias("longest_match"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials. Counts cover plaintext secrets only; ``spans`` includes encoded ones."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_spans = F.filter(
        "secrets", lambda span: span.kind.isin(kinds) & (size(span.layers) == 0)
    )
    return secret_scan.find_secrets(read_texts(spark, data_dir)).select(
        "doc_id", *_span_report_columns("secrets", base_spans, kinds)
    )


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Learn a toxicity lexicon from the labelled documents, holding out one third."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, folds=3))
    return toxicity.learn_lexicon(read_texts(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    scored_df = toxicity.score_toxicity(
        read_texts(spark, data_dir), toxicity_lexicon(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        _in_fold(1, folds=3).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing passages that occur earlier in the corpus."""
    return remove_repeats(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out one seventh."""
    docs = read_texts(spark, data_dir)
    is_held_out = _in_fold(2, folds=7)
    model = language_model.train(docs.filter(~is_held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses found in each document, with every match formatted as ``license:start:end``."""
    spans = transform(
        "licenses", lambda match: concat_ws(":", match.license, match.start, match.end)
    )
    return find_licenses(read_texts(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("licenses.license")), ",").alias(
            "license_ids"
        ),
        coalesce(array_max("licenses.coverage"), lit(0.0)).alias("best_coverage"),
        array_join(spans, ",").alias("spans"),
    )


def trie_report(trie: Trie) -> DataFrame:
    """Report each node's statistics (one token per byte) and a digest of the conversations that end at it."""
    join_keys = ["conv_id", "depth"]
    return trie.nodes.join(
        digest_ids(trie.ends, join_keys, "member", "ends_sha256"), join_keys, "left"
    ).select(
        *join_keys,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        col("saved_bytes").alias("saved_tokens"),
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every distinct prefix of the conversations as stored, and the tokens saved by sharing it."""
    return trie_report(build_trie(read_table(spark, data_dir, "conversations")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from profiles fitted on the corpus, holding out one third."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, folds=3)
    return identify_language(
        docs.select("doc_id", "text"), fit_language_profiles(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
        col("language_margin").alias("margin"),
        "is_rejected",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two default tokenizers on each document and report the corpus frequency of its alignment links."""
    report_df = align_corpus(read_texts(spark, data_dir), TokenizerPair.load()).report()
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return report_df.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest
    )
