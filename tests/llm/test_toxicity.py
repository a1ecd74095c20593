"""Toxicity filter tests. All insults and their obfuscated spellings are synthetic test data."""

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.lexicon_learning import learn_lexicon
from tallyhouse.llm.toxicity import Lexicon, drop_toxic, normalise_text, score_toxicity
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources.extracts import read_extract_with_inferred_schema
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_by_key, data_dir, rows

LEXICON = Lexicon(
    {"Trash": 2, "loser": 3, "idiot*": 1, "idiots": 4, "get lost": 5},
    exceptions=["trash can", "take out the trash"],
    prior_words=10,
)


def make_labels_df(spark, records):
    return create_literal_df(spark, records, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You  1D10T!!", "you idiot"),
        ("$tup!d tr@sh, l0s3r$$$", "stupid trash loser"),
        ("m\N{CYRILLIC SMALL LETTER O}r\N{GREEK CAPITAL LETTER OMICRON}n", "moron"),
        ("\N{FULLWIDTH LATIN CAPITAL LETTER S}c\N{ZERO WIDTH SPACE}um", "scum"),
        ("455 or $5 in 2010", "455 or 5 in 2010"),
        ("Re\N{COMBINING ACUTE ACCENT}sumé_2\nहिन्दी", "résumé 2 हिन्दी"),
        ("?!", ""),
    ],
)
def test_normalise_text_deobfuscates_and_preserves_numbers_and_accents(text, folded):
    assert normalise_text(text) == folded == normalise_text(folded)


def test_density_is_term_weight_per_word_excluding_exceptions(spark):
    expected = {
        "trash trash": 4 / 12,
        "trashy closer": 0.0,
        "idiotic idiots": 5 / 12,
        "GET... 1ost, 1o5er": 8 / 13,
        "the trash can": 0.0,
        "Take out the trash, you trash": 2 / 16,
        "loser " + "word " * 199_989: 3 / 200_000,
    }
    docs = documents(spark, enumerate(expected))
    densities = collect_by_key(
        docs.withColumn("density", LEXICON.density("text")), "text", "density"
    )
    assert densities == pytest.approx(expected)


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "you loser", None, None),
        *[(50, "trash")] * 2,
    ]
    docs = with_clashing_columns(documents(spark, records))
    scored = score_toxicity(docs, LEXICON)
    assert all(0 <= score <= 1 for (score,) in rows(scored, "toxicity"))
    assert rows(scored.filter("is_toxic"), "doc_id") == [(50,), (50,), (None,)]
    assert_clashing_columns_intact(scored)
    assert rows(drop_toxic(docs, LEXICON)) == rows(docs.filter("doc_id < 50"))


def test_learns_terms_and_exceptions_without_bias_from_duplicates(spark):
    toxic = [
        f"{generate_text(n, 20)} zork {generate_text(-n, 20)} blarg {generate_text(n + 99, 9)}"
        for n in range(1, 40)
    ]
    near_duplicates = [f"quiet harmless vocabulary {toxic[0]} {n}" for n in range(60)]
    clean = [
        generate_text(n, 120) + " zork museum" * (n % 60 == 0) for n in range(200, 440)
    ]
    texts = [*toxic, *near_duplicates, *clean]
    labels = [(doc_id, int(text not in clean)) for doc_id, text in enumerate(texts)]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (900, None), (None, "zork")])
    )
    lexicon = learn_lexicon(
        docs, make_labels_df(spark, [*labels * 2, (900, 0), (1, None), (None, 1)])
    )

    assert set(lexicon.weights) == {"zork", "zork*", "blarg", "blar*", "blarg*"}
    assert "zork museum" in lexicon.exceptions
    unseen = [
        f"Z0RK {generate_text(7000, 40)} bl@rgs",
        f"zork museum {generate_text(7001, 40)} zork museum",
    ]
    assert rows(drop_toxic(documents(spark, enumerate(unseen)), lexicon), "doc_id") == [
        (1,)
    ]


@pytest.mark.parametrize("verdicts", [[], [(1, 1), (2, 1)], [(1, 1), (2, 0)]])
def test_lexicon_learned_from_too_few_examples_drops_no_documents(spark, verdicts):
    docs = documents(spark, [(1, "zork"), (2, "")])
    lexicon = learn_lexicon(docs, make_labels_df(spark, verdicts))
    assert drop_toxic(docs, lexicon).count() == 2
    assert score_toxicity(documents(spark, []), lexicon).collect() == []


def test_held_out_precision_and_recall_meet_thresholds(spark):
    scores = jobs.toxicity_scores(spark, data_dir("sf0.1"))
    labels = read_extract_with_inferred_schema(spark, data_dir("sf0.1"), "labels")
    outcomes = rows(
        scores.filter("held_out").join(labels, "doc_id"), "predicted", "toxic"
    )
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.93
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9
