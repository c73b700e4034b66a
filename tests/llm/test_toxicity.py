"""Tests for toxicity scoring on held-out documents. The texts and their insults are synthetic."""

from random import Random

from reviewlake.llm.documents import read_table
from reviewlake.llm.queries import compute_toxicity_scores
from reviewlake.llm.toxicity import (
    with_evidence_levels,
    score_toxicity,
    train_dictionaries,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, prose
from tests.rows import create_df
from tests.support import get_sample_data_dir, collect_tuples

INSULTS = ["blockhead", "Oaf", "numbskull", "dolt", "twit"]


def rude(seed: int, words: int, insults: list[str] = INSULTS) -> str:
    rng = Random(seed)
    return " ".join(
        rng.choice(insults) if i % 20 == 0 else word
        for i, word in enumerate(prose(seed, words).split())
    )


def test_classifies_unseen_documents(spark):
    rows = [(n, (rude if n % 5 == 0 else prose)(n, 60 + n % 90)) for n in range(400)]
    rows += [(400, f"{prose(400, 9_000)} {rude(401, 900)}"), *EDGE_CASE_DOCUMENTS]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, rows),
        create_df(spark, "doc_id long, toxic int", labels),
    )
    scores = collect_tuples(scored_df)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert sorted(doc_id for doc_id, score in scores if score >= 0.5) == list(
        range(0, 401, 5)
    )


def test_detects_short_toxic_span_in_long_document(spark):
    def make_text_with_sparse_insults(seed: int) -> str:
        return " ".join(
            f"{prose(seed + 1_000 * n, 400)} {INSULTS[n]}" for n in range(3)
        )

    rows = [(n, (rude if n % 5 == 0 else prose)(n, 60 + n % 90)) for n in range(300)]
    rows += [(n, make_text_with_sparse_insults(n)) for n in range(300, 341)]
    toxic_span = " ".join(Random(0).choices(INSULTS, k=50))
    # The first toxic span fits in one window; the second crosses a window boundary.
    rows += [
        (n, f"{prose(n, num_words)} {toxic_span}")
        for n, num_words in [(341, 8_960), (342, 9_000)]
    ]
    rows += [(343, prose(343, 9_000))]
    labels = [(n, int(n < 300 and n % 5 == 0)) for n in range(340)]
    scored_df = score_toxicity(
        create_documents_df(spark, rows),
        create_df(spark, "doc_id long, toxic int", labels),
    )
    scores = dict(collect_tuples(scored_df))
    assert min(scores[341], scores[342]) > 0.9 and max(scores[340], scores[343]) < 0.3


def test_unseen_inflections_of_known_words_are_recognised(spark):
    rows = [(n, (rude if n % 5 == 0 else prose)(n, 60 + n % 90)) for n in range(300)]
    labels_df = create_df(
        spark, "doc_id long, toxic boolean", [(n, n % 5 == 0) for n in range(300)]
    )
    dictionaries = train_dictionaries(
        create_documents_df(spark, rows), labels_df, sample_per_class=300
    )
    inflected_docs = [
        (1, rude(n, 200, ["blockheaded", "numbskulls"])) for n in range(500, 520)
    ]
    non_toxic_docs = [(0, prose(n, 200)) for n in range(500, 560)]
    evidence_rows = with_evidence_levels(
        create_documents_df(spark, inflected_docs + non_toxic_docs), dictionaries
    ).collect()
    ranked = sorted(evidence_rows, key=lambda row: sum(row.levels))
    assert [row.doc_id for row in ranked] == [0] * len(non_toxic_docs) + [1] * len(
        inflected_docs
    )


def test_rare_insults_are_learned_among_many_common_ones(spark):
    common_insults = [*INSULTS, "ninny", "lout", "dunce", "clod", "buffoon"]
    rare_insults = ["Trottel", "andouille", "zoquete", "Depp"]
    rows = [(n, rude(n, 160, common_insults)) for n in range(900)]
    rows += [(n, rude(n, 160, [rare_insults[n % 4]])) for n in range(900, 1_040)]
    rows += [(n, prose(n, 160)) for n in range(1_040, 2_500)]
    held_out_ids = range(1_020, 1_060)
    labels = [(n, int(n < 1_040)) for n in range(2_500) if n not in held_out_ids]
    scored_df = score_toxicity(
        create_documents_df(spark, rows),
        create_df(spark, "doc_id long, toxic int", labels),
    )
    scores = dict(collect_tuples(scored_df))
    assert [n for n in held_out_ids if scores[n] >= 0.5] == list(range(1_020, 1_040))


def test_precision_and_recall_on_held_out_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.1")
    scored_df = compute_toxicity_scores(spark, data_dir).filter("held_out")
    labels_df = read_table(spark, data_dir, "labels")
    outcomes = collect_tuples(
        scored_df.join(labels_df, "doc_id").select("toxic", "predicted")
    )
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.85
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.85
