"""Queries that run each corpus operator on a full table from a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm import (
    bpe,
    decontamination,
    extraction,
    language_id,
    language_model,
    near_duplicates,
    sharding,
    token_counts,
    top_k,
    toxicity,
)
from tarnhouse.llm.corpus import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_BPE_FILE,
    read_table,
    tokenizer_file,
)
from tarnhouse.plans.scratch import new_scratch_folder


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row is in the fold held out from training. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode(
        docs, tokenizer_file(WORD_BPE_FILE), ["n_tokens", "packed_ids", "decoded"]
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose three-word shingles have Jaccard similarity >= 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(docs, shingle_words=3, threshold=0.85)


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 1) + 1),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(F.col("embedding")).alias("vector")
    )
    return top_k.search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(3, 1)
    )
    predictions = language_id.identify(
        docs, language_id.fit(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, token_counts.read_pieces(tokenizer_file(SENTENCEPIECE_MODEL_FILE))
    )
    return counts.select("doc_id", "n_pre_tokens", "n_tokens", "log_probability")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(7, 2)
    model = language_model.fit(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity classifier trained on four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(5, 0)
    classifier = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score(docs, classifier)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "margin"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 64 MiB of text, and return the shard assignments."""
    sharded = sharding.write_shards(
        read_table(spark, data_dir, "documents"), new_scratch_folder(spark)
    )
    return sharded.select("doc_id", "n_bytes", "shard", "shard_depth", "shard_bytes")
