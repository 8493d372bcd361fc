"""Test language identification on held-out texts."""

import random

import pytest

from tarnhouse.llm import language_id, queries
from tarnhouse.llm.corpus import read_table
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    collect_column_by_key,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang STRING, text STRING"
# Synthetic languages. The second is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ka mi to ru ne"),
    ("bb", "str ög ung sch el"),
    ("bb", "да ни ко ст ва"),
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, rng.randint(3, 200), syllables))
        for lang, syllables in LANGUAGE_SYLLABLES * 60
    ]
    rows += [(None, "no label"), ("cc", None), ("cc", "123"), *[rows[0]] * 90]
    return language_id.fit(
        spark.createDataFrame(rows, LABELLED_SCHEMA), sample_per_language=50
    )


def test_identifies_languages_across_scripts(frame, model):
    rng = random.Random(2)
    rows = [
        (lang, generate_text(rng, n, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES
        for n in (3, 100, 100_000)
    ]
    rows.append(("aa", "kami toru " * 500))
    assert set(model.languages) == {"aa", "bb"}
    for row in language_id.identify(frame(rows, LABELLED_SCHEMA), model).collect():
        assert (row.lang_pred, row.rejected) == (row.lang, False)
        assert (0.85 if len(set(row.text.split())) > 20 else 0) < row.score <= 1


def test_rejects_unknown_languages_and_marks_non_alphabetic_texts_undetermined(
    frame, model
):
    unknown_lang_texts = [
        "中文的句子没有空格",
        generate_text(random.Random(3), 50, "qx wy zf jv ph"),
    ]
    non_alpha_texts = [None, "", " \n", "12 + 3 📦", None]
    docs = with_conflicting_columns(
        frame([(None, t) for t in unknown_lang_texts + non_alpha_texts], DOCS_SCHEMA),
        "score",
    )
    for row in language_id.identify(docs, model).collect():
        assert row.rejected
        assert row.lang_pred in (
            ["aa", "bb"] if row.text in unknown_lang_texts else ["und"]
        )
        assert row.score < 0.1
        assert [
            row[name] for name in CONFLICTING_COLUMN_NAMES
        ] == CONFLICTING_COLUMN_NAMES


def test_fit_and_identify_handle_empty_input(frame, model):
    empty_model = language_id.fit(frame([], LABELLED_SCHEMA))
    result = language_id.identify(
        frame([(1, "text"), (2, "")], DOCS_SCHEMA), empty_model
    )
    assert result.select("lang_pred", "rejected").collect() == [
        ("und", False),
        ("und", True),
    ]
    assert language_id.identify(frame([], DOCS_SCHEMA), model).collect() == []


def test_fit_raises_when_model_is_too_large_to_broadcast(frame):
    with pytest.raises(ValueError, match="2 languages need more"):
        language_id.fit(frame(LANGUAGE_SYLLABLES, LABELLED_SCHEMA), max_centroids=7)


def test_query_accuracy_on_held_out_documents(spark, data_dir):
    labels = collect_column_by_key(read_table(spark, data_dir, "documents"), "lang")
    rows = queries.document_languages(spark, data_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels)
    assert sum(is_correct) >= 0.95 * len(is_correct) > len(rows) / 5
