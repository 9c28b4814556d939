"""Named queries that run the corpus operators over a directory of Parquet tables."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from spokeline.execution import new_scratch_path, repartition_across_cores
from spokeline.llm.blocks import BLOCK_BYTES
from spokeline.llm.decontamination import find_benchmark_copies
from spokeline.llm.jaccard_join import JaccardJoin
from spokeline.llm.language_id import LanguageIdentifier
from spokeline.llm.neighbours import BitCodeIndex
from spokeline.llm.packing import pack_documents
from spokeline.llm.personal_data import SEED_KINDS, with_personal_data
from spokeline.llm.quality import QualityClassifier
from spokeline.llm.secret_scan import PLAIN_KINDS, with_secrets
from spokeline.llm.token_counts import UnigramVocabulary, with_token_counts
from spokeline.llm.warc import read_archives, write_archives

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def configure_text_batching(docs: DataFrame) -> DataFrame:
    """Limit Arrow batches to about one block for the rest of the session and repartition ``docs`` across all cores.

    With long texts, Spark's default batches are so large that their off-heap copies dominate executor memory
    overhead. The setting does not affect results.
    """
    docs.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", BLOCK_BYTES * 7 // 8
    )
    return repartition_across_cores(docs)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize personal data per document: counts and a digest of the validated spans, plus all detected spans."""
    scanned = with_personal_data(read_table(spark, data_dir, "documents"))
    return _summarize_spans(
        scanned.selectExpr("doc_id", "personal_data AS found"),
        SEED_KINDS,
        "span.is_seed",
    )


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a verbatim or edited copy of a benchmark item, with the item and the alignment."""
    return find_benchmark_copies(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at 80% Jaccard similarity."""
    return JaccardJoin(_read_documents(spark, data_dir)).components()


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's pre-token and token counts, and the log-probability of its best segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return with_token_counts(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id", "token_counts.*"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize credentials per document: counts and a digest of the plain-pattern spans, plus all detected spans."""
    scanned = with_secrets(_read_documents(spark, data_dir)).selectExpr(
        "doc_id", "secrets AS found"
    )
    return _summarize_spans(scanned, PLAIN_KINDS, "span.kind != 'literal'")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _assign_fold(5) == 0)
    predicted = LanguageIdentifier.fit(docs.filter("NOT held_out")).with_language(docs)
    return predicted.selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.share",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to dictionary-compressed WARC archives and read back each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir, keep_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    classifier = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = classifier.with_quality(docs).withColumn("held_out", is_held_out)
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "quality_score AS score",
        "int(quality_score >= 0.5) AS predicted",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document, or each piece of a long one, in 2,048-token training sequences."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        _read_documents(spark, data_dir), tokenizer_path, keep_ids=False
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return BitCodeIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return configure_text_batching(read_table(spark, data_dir, "documents"))


def _assign_fold(num_folds: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {num_folds}")


def _summarize_spans(
    docs: DataFrame, kinds: Sequence[str], is_base_sql: str
) -> DataFrame:
    """Summarize each ``found`` array. Only a ``span`` that satisfies ``is_base_sql`` is counted and hashed."""
    kind_order = f"array_position(array{tuple(kinds)}, span.kind)"
    label = "concat_ws(':', span.kind, span.start, span.`end`)"
    span_struct = f"struct(span.start, {kind_order} AS kind, {label} AS label, {is_base_sql} AS base)"
    sorted_spans = docs.selectExpr(
        "doc_id", f"sort_array(transform(found, span -> {span_struct})) AS found"
    )
    counts = (
        f"bigint(cardinality(filter(found, span -> span.base AND span.kind = {position}))) AS n_{kind}"
        for position, kind in enumerate(kinds, 1)
    )
    digest = "sha2(array_join(filter(found, span -> span.base).label, ','), 256) AS base_sha256"
    return sorted_spans.selectExpr(
        "doc_id", *counts, digest, "array_join(found.label, ',') AS spans"
    )
