"""Queries that run each corpus operator on a full input table, read from ``<data_dir>/<name>.parquet``."""

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.llm import (
    bpe,
    clustering,
    decontamination,
    divergence,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    secret_scan,
    token_shards,
    top_k,
    toxicity,
    warc,
)
from heedwise.llm.batches import apply_batch_udf
from heedwise.llm.tables import read_table
from heedwise.llm.tokenizer_files import LibraryTokenizer
from heedwise.operators.joins import prepare_lookup
from heedwise.workspace import new_temp_path, spill

TRAINING_ORDER_KEY = "epoch-0"
VECTOR_SCALE = 256
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5
TOXICITY_THRESHOLD = 0.7
DIMENSIONS = 64
NUM_CLUSTERS = 40
CLUSTER_ITERATIONS = 5
CLUSTER_SEED = 2
PACKING_CONFIG = packing.PackingConfig(end_of_document=1, window=2048)

NEAREST_VECTORS_SQL = f"""
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor({VECTOR_SCALE} * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % {QUERY_ID_STEP} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= {NUM_NEIGHBOURS}
"""

ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= {warc.MIN_REVISIT_BYTES}
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""

SOURCE_DIVERGENCES_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^{divergence.SEPARATORS}]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS everywhere FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), counts AS (
    SELECT lang, source, term, everywhere, coalesce(own, 0) AS own
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*)::HUGEINT AS own FROM words GROUP BY ALL) USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, own,
           1 + 1000000000 * (own + 5) // sum(own + 5) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000 * (everywhere + 5) // sum(everywhere + 5) OVER (PARTITION BY lang, source) AS q
    FROM counts
    UNION ALL
    SELECT DISTINCT lang, source, '', 0, 0, 0 FROM docs
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.p - b.p))::BIGINT AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE own > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 50
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark and which passage it matches."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = decontamination.find_overlaps(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs, overlaps)


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, bpe.Tokenizer.from_file(rank_file)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        apply_batch_udf(_hash_token_ids, "string", "token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank_file: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token shards and return an index of each slot's contents and location."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = bpe.Tokenizer.from_file(rank_file)
    shard_dir = output_dir or new_temp_path(spark, "shards")
    return token_shards.write_training_order(
        docs, tokenizer, shard_dir, TRAINING_ORDER_KEY
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes and flag every document except each class's representative."""
    classes = near_duplicates.find_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )
    return classes.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, their spans and any differences from the reference text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    differences = F.transform(
        F.flatten("found.differences"),
        lambda diff: F.concat(diff["expected"], F.lit(" -> "), diff["found"]),
    )
    return license_scan.scan(docs, output="found").select(
        "doc_id",
        F.size("found").cast("long").alias("n_findings"),
        F.array_join(F.sort_array(F.array_distinct("found.license")), ",").alias(
            "licenses"
        ),
        _format_findings(F.col("found"), "license").alias("spans"),
        F.array_max("found.saved_bytes").alias("max_saved_bytes"),
        F.array_min("found.similarity").alias("min_similarity"),
        F.array_join(differences, "; ").alias("differences"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4, 2)
    )
    model = language_id.fit(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base finding counts and digest, all finding spans and its linked credential count."""
    scanned = secret_scan.scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        F.sha2(
            _format_findings(filter_by_kind(*secret_scan.BASE_KINDS), "kind"), 256
        ).alias("base_sha256"),
        _format_findings(F.col("secrets"), "kind").alias("spans"),
        F.coalesce(F.array_max("secrets.credential"), F.lit(0))
        .cast("long")
        .alias("n_credentials"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantized inner product for each vector whose id is a multiple of 50."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"), VECTOR_SCALE)
    return top_k.top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, NUM_NEIGHBOURS
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC archives and return their record metadata. Corrupt ranges are quarantined."""
    archive_dir = output_dir or new_temp_path(spark, "archives")
    catalog = warc.build_catalog(
        warc.read_archives(
            warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
        )
    )
    warc.get_quarantined_ranges(catalog).write.parquet(f"{archive_dir}/quarantine")
    return warc.resolve_revisits(catalog)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(3, 1)
    )
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(3, 1))
    train_labels = spill(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model = toxicity.fit(docs.join(prepare_lookup(train_labels), "doc_id"))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(docs, model).select("doc_id", "held_out", "score", predicted)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with 40 clusters and return each vector's cluster, centroid distance and inertia metrics."""
    vectors = clustering.quantize_vectors(
        read_table(spark, data_dir, "embeddings"), DIMENSIONS, VECTOR_SCALE
    )
    assignments, clusters = clustering.k_means(
        vectors, NUM_CLUSTERS, CLUSTER_ITERATIONS, CLUSTER_SEED
    )
    digest = F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    stats = clusters.select("cluster", "cluster_inertia", "inertia", digest)
    return assignments.join(F.broadcast(stats), "cluster").select(
        *assignments.columns, *stats.columns[1:]
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each segment's metadata and position."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = LibraryTokenizer.from_file(tokenizer_file)
    return packing.pack(docs, tokenizer, PACKING_CONFIG).drop("token_ids")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise term distribution distances and overrepresented terms for the sources in each language."""
    return divergence.source_divergences(read_table(spark, data_dir, "documents"))


def _is_held_out(num_parts: int, part: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_parts)
        .eqNullSafe(part)
        .alias("held_out")
    )


def _format_findings(findings: Column, name: str) -> Column:
    spans = F.transform(
        findings,
        lambda finding: F.concat_ws(
            ":", finding[name], finding["start"], finding["end"]
        ),
    )
    return F.array_join(spans, ",")


def _hash_token_ids(id_lists: pa.Array) -> pa.Array:
    digests = [
        hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
        for ids in id_lists
    ]
    return pa.array(digests, pa.string())
