import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs, ppm
from tallyhouse.llm.language import MAX_NODES, identify_language, train_language_model
from tallyhouse.llm.tasks import iter_text_chunks
from tallyhouse.sources.extracts import read_extract_with_inferred_schema
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import data_dir, rows

# Two synthetic languages.
SYLLABLES = {"aa": ("ka", "lo", "mi", "ne"), "bb": ("sch", "ü", "tz", "ne")}
TRAINING = [
    (n, generate_text(n, 30, SYLLABLES[lang]), lang)
    for n in range(12)
    for lang in SYLLABLES
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the PPM code length in bits, byte by byte, with escape method C and exclusions."""
    context_counts = defaultdict(Counter)
    for example in map(str.encode, training_texts):
        for pos, byte in enumerate(example):
            for length in range(min(order, pos) + 1):
                context_counts[example[pos - length : pos]][byte] += 1
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            symbol_counts = context_counts[data[pos - length : pos]]
            counts = {
                symbol: count
                for symbol, count in symbol_counts.items()
                if symbol not in excluded
            }
            if counts:
                total = sum(counts.values()) + len(counts)
                bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module", params=[MAX_NODES, 1])
def model(spark, request):
    invalid_rows = [(None, None, "aa"), (1, "", "cc"), (2, "unlabelled", None)]
    docs_df = with_clashing_columns(documents(spark, TRAINING + invalid_rows))
    return train_language_model(docs_df, max_nodes=request.param)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, order):
    training_texts = [*(text for _, text, _ in TRAINING), "k", "ka", "ka"]
    docs_df = documents(spark, enumerate(training_texts))
    tree = train_language_model(docs_df, order).trees["en"]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(50),
        "k",
        "",
        training_texts[0],
    ]
    monkeypatch.setattr(ppm, "WINDOW_BYTES", 97)
    [chunk] = iter_text_chunks(pa.array(texts))
    assert ppm.code_lengths(chunk, [tree], order)[0] == pytest.approx(
        [reference_code_length(training_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize("max_nodes", [10**6, 80, 1])
def test_probabilities_sum_to_one_for_any_broadcast_limit(spark, max_nodes):
    model = train_language_model(documents(spark, TRAINING), max_nodes=max_nodes)
    assert sum(map(len, model.trees.values())) <= max_nodes
    contexts = (b"", b"k", b"kal", b"xne", b"\xff\xff\xff")
    ngrams = np.concatenate(
        [(int.from_bytes(b"\x01" + c) << 8) + np.arange(256) for c in contexts]
    )
    if model.trees:
        bits = model.trees["aa"].bits(ngrams)
    else:
        joined_df = model.joined_bits(spark.createDataFrame(pa.table({"gram": ngrams})))
        bits_by_ngram = dict(
            joined_df.filter("lang = 'aa'").select("gram", "bits").collect()
        )
        bits = np.array([bits_by_ngram[ngram] for ngram in ngrams], float)
    assert np.exp2(-bits).reshape(-1, 256).sum(axis=1) == pytest.approx(
        [1] * len(contexts)
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_model_too_large_to_broadcast_scores_with_unpruned_counts(spark, order):
    model = train_language_model(documents(spark, TRAINING), order, max_nodes=10)
    texts = [
        "ne",
        "ne ne",
        "nene q",
        "k",
        "ü",
        "katz",
        "schlo ne",
        "東京",
        "ne ne ne mi tz",
    ]
    predictions_df = identify_language(documents(spark, enumerate(texts)), model)
    examples = {
        lang: [text for _, text, label in TRAINING if label == lang]
        for lang in SYLLABLES
    }
    results = predictions_df.select("text", "lang_pred", "lang_score").collect()
    assert len(results) == len(texts)
    for text, predicted, score in results:
        bits = {
            lang: reference_code_length(examples[lang], text, order)
            for lang in SYLLABLES
        }
        assert predicted == min(bits, key=bits.get)
        normalizer = sum(
            2 ** (bits[predicted] - lang_bits) for lang_bits in bits.values()
        )
        assert score == pytest.approx(1 / normalizer, rel=1e-9)


def test_edge_case_rows_are_classified_or_marked_undetermined(spark, model):
    long_text = "kalo " * 50 + generate_text(3, 300_000, SYLLABLES["bb"])
    records = [
        (1, None),
        (2, ""),
        (3, "12 + 34!"),
        (4, "mika"),
        (4, "mika"),
        (None, long_text),
    ]
    predictions_df = identify_language(
        with_clashing_columns(documents(spark, records)), model
    )
    assert rows(
        predictions_df.select("doc_id", "lang_pred", F.round("lang_score", 3))
    ) == [
        *[(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)],
        *[(4, "aa", 1.0), (4, "aa", 1.0), (None, "bb", 1.0)],
    ]
    assert_clashing_columns_intact(predictions_df)
    assert identify_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("max_nodes", [MAX_NODES, 1])
def test_language_ties_are_broken_alphabetically(spark, max_nodes):
    docs_df = documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    predictions_df = identify_language(
        docs_df, train_language_model(docs_df, max_nodes=max_nodes)
    )
    assert rows(predictions_df, "lang_pred", "lang_score") == [("yy", 0.5)] * 2


def test_empty_model_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    predictions_df = identify_language(documents(spark, [(1, "words")]), empty_model)
    assert rows(predictions_df, "lang_pred", "lang_score") == [("und", 0.0)]


def test_held_out_accuracy_meets_threshold(spark):
    labels_df = read_extract_with_inferred_schema(
        spark, data_dir("sf0.01"), "documents"
    )
    predictions_df = jobs.predicted_languages(spark, data_dir("sf0.01")).filter(
        "held_out"
    )
    results = rows(predictions_df.join(labels_df, "doc_id"), "lang", "lang_pred")
    assert 200 < len(results) < 300
    assert np.mean([lang == predicted for lang, predicted in results]) >= 0.97
