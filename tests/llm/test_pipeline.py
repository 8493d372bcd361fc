"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from tarnhouse.llm.corpus import SCHEMAS, WORD_BPE_FILE, tokenizer_file
from tests.llm.support import (
    collect_column_by_key,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)


def test_filters_bad_documents_and_encodes_all_clean_documents(spark, frame, tmp_path):
    rng = random.Random(1)
    benchmark_item = generate_text(rng, 20)
    clean = {doc_id: generate_text(rng, rng.randint(80, 200)) for doc_id in range(150)}
    clean[150] = generate_text(rng, 50_000)
    # "grolk" is an insult made up for the test.
    toxic = {
        doc_id: " grolk ".join(generate_text(rng, 25) for _ in range(4))
        for doc_id in range(200, 240)
    }
    bad_texts = [
        None,
        "",
        "1 2 3",
        "完全不同的语言",
        clean[0],
        replace_random_words(rng, clean[150], 20),
    ]
    bad_texts.append(
        f"{generate_text(rng, 50)} {benchmark_item.upper()}, {generate_text(rng, 50)}"
    )
    docs = [
        (doc_id, text, "aa", None, None) for doc_id, text in (clean | toxic).items()
    ]
    docs += [
        (300 + i, text, None, None, None) for i, text in enumerate(bad_texts)
    ] + docs[:2]
    labels = [
        (doc_id, None, int(doc_id in toxic)) for doc_id in clean | toxic if doc_id % 4
    ]
    for name, rows in {
        "documents": docs,
        "labels": labels,
        "benchmark": [(1, benchmark_item)],
    }.items():
        frame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))

    reference_tokenizer = Tokenizer.from_file(tokenizer_file(WORD_BPE_FILE))
    encoded = collect_column_by_key(
        corpus_pipeline.run(spark, str(tmp_path)), "token_ids"
    )
    assert encoded.keys() == clean.keys()
    assert encoded == {
        doc_id: reference_tokenizer.encode(text).ids for doc_id, text in clean.items()
    }


def test_stages_handle_empty_input_and_filters_preserve_schema(spark, frame, data_dir):
    docs = with_conflicting_columns(
        frame([], SCHEMAS["documents"]), "score", "rejected", "document"
    )
    *filter_stages, (_, encode_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result = stage(spark, docs, data_dir)
        assert (result.dtypes, result.collect()) == (docs.dtypes, [])
    assert encode_stage(spark, docs, data_dir).collect() == []
