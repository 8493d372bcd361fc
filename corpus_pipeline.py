"""Filter raw documents by language and toxicity, then deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir) and returns the retained documents with all their columns;
the final stage returns their tokens. `sf_dir` is the corpus directory, which contains the labelled
training data for the classifiers and the benchmark used for decontamination.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm import bpe, decontamination, language_id, near_duplicates, toxicity
from tarnhouse.llm.corpus import WORD_BPE_FILE, read_table, tokenizer_file
from tarnhouse.plans.scratch import ScratchSpace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that match no corpus language, including nulls and texts without letters."""
    model = language_id.fit(read_table(spark, sf_dir, "documents"))
    return (
        language_id.identify(_nest_input_columns(docs), model)
        .filter("NOT rejected")
        .select("document.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    scored_df = toxicity.score(_nest_input_columns(docs), toxicity.fit(*training_dfs))
    return scored_df.filter("predicted = 0").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    Null and blank texts never match other documents, but identical rows are still deduplicated.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids (none for null text) and the SHA-256 of the decoded text."""
    encoded_df = bpe.encode(
        docs, tokenizer_file(WORD_BPE_FILE), ["n_tokens", "token_ids", "decoded"]
    )
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", "token_ids", digest)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so classifier output columns can't overwrite them."""
    return docs.select(F.struct("*").alias("document"), "text")
