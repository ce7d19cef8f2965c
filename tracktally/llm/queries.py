"""Queries that run each operator on a folder's ``documents`` and return a compact audit result.

Texts, spans and token ids are reported as counts and digests. Classifiers train on one split of the
labelled documents and flag the other as ``held_out``, so that their accuracy can be measured.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tracktally.llm import spans
from tracktally.llm.corpus import in_fold, read_table, sanitised_text
from tracktally.llm.credentials import RULES, find_secrets
from tracktally.llm.decontamination import mark_contamination
from tracktally.llm.encoding import tokenizer_file
from tracktally.llm.exact_duplicates import exact_duplicates, without_white_space
from tracktally.llm.language import fit_languages, identify_languages
from tracktally.llm.near_duplicates import near_duplicates
from tracktally.llm.packing import pack_best_fit, tokenize_into_pieces
from tracktally.llm.quality import fit_quality, score_quality
from tracktally.llm.repeats import find_repeated_spans
from tracktally.llm.token_counts import count_tokens
from tracktally.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SEQUENCE_LENGTH = 4096
END_ID = 1


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity ``score``; ``predicted`` is 1 if >= `TOXICITY_THRESHOLD`."""
    scored = score_toxicity(_read_texts(spark, folder), toxicity_model(spark, folder))
    return _predictions(scored, _held_out_for_toxicity(), TOXICITY_THRESHOLD)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the folder's ``labels``, holding out a third of them."""
    labels = read_table(spark, folder, "labels").where(~_held_out_for_toxicity())
    return fit_toxicity(_read_texts(spark, folder), labels)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality ``score``; ``predicted`` is 1 if >= `QUALITY_THRESHOLD`."""
    docs = _read_texts(spark, folder)
    held_out = in_fold(0, 5)
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return _predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main language, its share, and the number of language switches."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    labelled = identify_languages(docs, fit_languages(docs.where(~held_out)))
    switches = greatest(_array_size(col("runs")) - 1, lit(0)).alias("n_switches")
    return labelled.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", switches
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity on three-word shingles."""
    groups = near_duplicates(
        _read_texts(spark, folder), shingle_words=3, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and by verdict.

    Each document is treated as a repository, with its source as the owner. ``base_sha256`` covers
    the kinds that are always reported; ``spans`` also includes secrets classified as live only from
    corpus-wide evidence. An assignment's span runs from its name to the end of its value.
    """
    always_reported_kinds = [rule.kind for rule in RULES if rule.certain]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        formatted = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_table(spark, folder, "documents")
    return find_secrets(
        docs, repository="doc_id", owner="source", with_names=True
    ).select(
        "doc_id",
        *(
            _array_size(filter_secrets("kind", kind)).alias(f"n_{kind}")
            for kind in always_reported_kinds
        ),
        sha2(format_spans(filter_secrets("kind", *always_reported_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        _array_size(filter_secrets("verdict", "live")).alias("n_live"),
        _array_size(filter_secrets("verdict", "example")).alias("n_example"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    docs = _read_texts(spark, folder).withColumn(
        "n_bytes", octet_length(sanitised_text()).cast("long")
    )
    return count_tokens(docs, tokenizer_file(TOKENIZER)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing 50-byte substrings found in earlier documents."""
    return find_repeated_spans(_read_texts(spark, folder), min_bytes=50).select(
        "doc_id",
        octet_length(sanitised_text()).cast("long").alias("n_bytes"),
        spans.total_span_length(col("repeats")).alias("n_removed"),
        _array_size(col("repeats")).alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document piece a position in sequences of `SEQUENCE_LENGTH` tokens."""
    return pack_best_fit(
        encoded_pieces(_read_texts(spark, folder)).drop("ids"), SEQUENCE_LENGTH
    )


def encoded_pieces(docs: DataFrame) -> DataFrame:
    """Return the input pieces for `packing`, with their token ``ids`` and a checksum of the ids."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(TOKENIZER), SEQUENCE_LENGTH, END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    digest = sha2(without_white_space(sanitised_text()), 256)
    groups = exact_duplicates(
        _read_texts(spark, folder).withColumn("text_sha256", digest)
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-grams shared with ``benchmark``, and the items matched."""
    marked = mark_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    items = sort_array(col("item_ids").cast("array<string>"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(items).alias("n_items"),
        sha2(array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _held_out_for_toxicity() -> Column:
    return in_fold(1, 3)


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _array_size(array: Column) -> Column:
    return size(array).cast("long")
