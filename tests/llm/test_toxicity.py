"""Tests for the toxic span tagger: CRF inference against brute force, and held-out accuracy."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from packyard.llm import queries
from packyard.llm.crf import ChainCrf, fit_crf, forward_backward
from packyard.llm.texts import Texts
from packyard.llm.token_labels import fit_from_document_labels
from packyard.llm.toxicity import fit_span_tagger, score_toxicity
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    make_labels_df,
    sort_rows,
    generate_text,
)
from tests.support import get_query_plan, get_sample_dir

# Synthetic toxic words, and benign words that share a prefix with them.
TOXIC_WORDS = ["grubnax", "zölch", "wibbleforth", "yarx"]
BENIGN_LOOKALIKES = ["grubs", "wibbly"]

PASSAGE_SCHEMA = "text string, spans array<struct<start: long, end: long>>"


def generate_text_with_words(seed, extra_words):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for word in rng.choices(extra_words, k=2):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (n, generate_text_with_words(n, BENIGN_LOOKALIKES if n % 6 else TOXIC_WORDS))
        for n in range(400)
    ]
    near_duplicates = [
        (6000 + 6 * n, f"{rows[0][1]} bystander {n}") for n in range(200)
    ]
    labels_df = make_labels_df(
        spark, [(n, int(n % 6 == 0)) for n, _ in rows + near_duplicates]
    )
    return fit_from_document_labels(
        make_documents_df(spark, rows + near_duplicates), labels_df
    )


@pytest.mark.parametrize("lengths", [[1], [2], [7], [1, 1, 1], [3, 8, 1, 5]])
def test_forward_backward_matches_brute_force(lengths):
    rng = np.random.default_rng(sum(lengths))
    transitions = rng.normal(0, 2, (2, 2))
    sequences = [rng.normal(0, 3, n) for n in lengths]
    marginals, log_partition = [], 0
    for log_odds in sequences:
        tag_sequences = np.array(list(product([0, 1], repeat=len(log_odds))))
        prev_tags = np.pad(tag_sequences, [(0, 0), (1, 0)])[:, :-1]
        weights = np.exp(
            tag_sequences @ log_odds + transitions[prev_tags, tag_sequences].sum(axis=1)
        )
        marginals.extend(weights @ tag_sequences / weights.sum())
        log_partition += np.log(weights.sum())

    log_odds = np.concatenate(sequences)
    is_first = np.concatenate([np.arange(n) == 0 for n in lengths])
    crf = ChainCrf(np.empty(0), 0, transitions)
    assert crf.marginals(log_odds, is_first) == pytest.approx(marginals)
    assert forward_backward(log_odds, is_first, transitions)[1] == pytest.approx(
        log_partition
    )


def test_transitions_extend_span_across_ambiguous_word():
    tags = np.tile([0, 0, 0, 1, 1, 1, 0, 0], 50)
    features = np.tile([1, 3, 1, 2, 3, 2, 1, 1], 50)[:, None]
    crf = fit_crf(features, tags, np.arange(400) % 8 == 0, np.full(4, 0.1))
    marginals = crf.marginals(crf.weights[[2, 3, 2, 1, 3, 1]], np.arange(6) % 3 == 0)
    assert marginals[1] > 0.9 and marginals[4] < 0.1


def test_spans_use_character_offsets_and_exclude_benign_lookalikes(spark, tagger):
    text = "Née 🙂 “ZÖLCH” ka lo, grubs mi—Yarx!"
    rows = [(1, text), (2, "ka grubs lo wibbly bystander")]
    scored_df = score_toxicity(make_documents_df(spark, rows), tagger, 0.7)
    toxic_row, clean_row = sorted(scored_df.collect())
    assert [text[span.start : span.end] for span in toxic_row.spans] == [
        "ZÖLCH",
        "Yarx",
    ]
    assert toxic_row.predicted == 1 and toxic_row.toxic_words == pytest.approx(
        2, abs=0.2
    )
    assert (clean_row.predicted, clean_row.spans) == (
        0,
        [],
    ) and "Exchange" not in get_query_plan(scored_df)


def test_score_is_robust_to_document_length(tagger):
    long_text = generate_text(5, 300_000)
    scores, *_, spans = tagger.tag(Texts.of([long_text, f"{long_text} grubnax"]))
    assert scores[0] < 0.1 and scores[1] > 0.9 and spans[1][0][0] == len(long_text) + 1


def test_edge_case_rows_are_predicted_non_toxic(spark, tagger):
    rows = make_edge_case_rows()
    scored_rows = score_toxicity(make_documents_df(spark, rows), tagger, 0.7).collect()
    assert sort_rows((row.doc_id, row.predicted) for row in scored_rows) == sort_rows(
        (doc_id, 0) for doc_id, _ in rows
    )
    assert tagger.tag(Texts.of([None, "", "?"]))[0].tolist() == [0, 0, 0]
    assert score_toxicity(make_documents_df(spark, []), tagger, 0.7).collect() == []


def test_learns_context_from_span_labels(spark):
    rows = [(f"{n:02} you yarx", [(7, 11)]) for n in range(50)]
    rows += [(f"{n:02} fresh yarx", None) for n in range(50)] + [(None, [])]
    tagger = fit_span_tagger(spark.createDataFrame(rows, PASSAGE_SCHEMA))
    toxic_words = tagger.tag(Texts.of(["so you yarx", "some fresh yarx"]))[2]
    assert toxic_words[0] > 0.8 and toxic_words[1] < 0.2


def test_tagger_fitted_without_labels_predicts_non_toxic(spark):
    tagger = fit_from_document_labels(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    (score,), _, (toxic_words,), _ = tagger.tag(Texts.of(["you yarx"]))
    assert score < 0.05 and toxic_words == 0


def test_query_is_accurate_on_held_out_documents(spark):
    source_dir = get_sample_dir("sf0.1")
    labels_df = queries.read_table(spark, source_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, source_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    clean_rows, toxic_rows = (
        [row for row in rows if row.held_out and row.toxic == label] for label in (0, 1)
    )
    assert np.mean([row.predicted for row in clean_rows]) < 0.005
    # Some low-quality documents are labelled toxic even though they no longer contain a toxic word.
    assert np.mean([row.predicted for row in toxic_rows if row.quality]) > 0.99
    assert np.mean([row.predicted for row in toxic_rows]) > 0.9
