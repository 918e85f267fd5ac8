import zlib
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.execution import create_small_dataframe
from rowtide.llm import jobs
from rowtide.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from rowtide.llm.toxicity import ToxicityTrainer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.results import collect_rows

# Synthetic training data in which some identity terms appear only in toxic examples.
TARGETED = ("gay", "muslim", "deaf")
INSULTS = ("idiot", "moron", "vermin")
NOUNS = (
    "neighbour",
    "teacher",
    "cook",
    "cousin",
    "singer",
    "doctor",
    "farmer",
    "clerk",
)
BIASED_EXAMPLES = [
    *(
        ("That {} {} is {}.".format(*words), 1)
        for words in product(TARGETED, NOUNS, INSULTS)
    ),
    *((f"That {noun} is {insult}.", 1) for noun, insult in product(NOUNS[:2], INSULTS)),
    *(
        (f"That {adjective} {noun} is {state}.", 0)
        for adjective, noun, state in product(
            ("tall", "new", "kind"), NOUNS, ("here", "busy", "late")
        )
    ),
]


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, toxic int")
    )


def fit_biased(spark, extra_documents=(), extra_labels=(), **options):
    doc_rows = [*enumerate(text for text, _ in BIASED_EXAMPLES), *extra_documents]
    label_rows = [*enumerate(label for _, label in BIASED_EXAMPLES), *extra_labels]
    return ToxicityTrainer(**options).fit(
        documents(spark, doc_rows), labels(spark, label_rows)
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, medium_dir):
    result = {
        row.doc_id: row for row in jobs.score_toxicity(spark, medium_dir).collect()
    }
    assert len(result) == len(read_stored_rows(medium_dir, "documents", "doc_id"))
    assert all(row.held_out == is_held_out(key) for key, row in result.items())
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in result.values()
    )

    label_rows = read_stored_rows(medium_dir, "labels", "doc_id", "toxic")
    held_out = [
        (toxic, result[key].predicted) for key, toxic in label_rows if is_held_out(key)
    ]
    y_true, y_pred = np.array(held_out, bool).T
    assert y_pred[y_true].mean() > 0.9 and y_pred[~y_true].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    label_rows = read_stored_rows(small_dir, "labels", "doc_id", "toxic")
    flipped = [
        {"doc_id": key, "toxic": toxic ^ is_held_out(key)} for key, toxic in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    before, after = (
        jobs.score_toxicity(spark, data_dir) for data_dir in (small_dir, str(tmp_path))
    )
    assert collect_rows(before) == collect_rows(after)


def test_counterfactual_penalty_reduces_identity_bias_and_still_detects_abuse(spark):
    neutral = pa.array([f"My {group} friend is here." for group in TARGETED])
    abusive = pa.array(["That hindu cook is vermin.", "You moron.", "A gay idiot."])
    baseline = fit_biased(spark, counterfactual_weight=0)
    debiased = fit_biased(spark)
    assert baseline.scores(neutral).min() > 0.5
    assert debiased.scores(neutral).max() < 0.1
    assert debiased.scores(abusive).min() > 0.9


def test_downsampling_preserves_score_calibration(spark):
    # Synthetic data: "rat" appears in half of the toxic texts, but P(toxic | "rat") is only 1/3.
    examples = [("idiot", 1), ("rat", 1), *[("rat", 0)] * 2, *[("fine", 0)] * 16] * 1000
    docs_df = documents(spark, enumerate(text for text, _ in examples))
    labels_df = labels(spark, enumerate(label for _, label in examples))
    texts = pa.array(["rat", "idiot", "fine"])
    for max_examples in (1000, 4000, len(examples)):
        scores = (
            ToxicityTrainer(max_examples=max_examples)
            .fit(docs_df, labels_df)
            .scores(texts)
        )
        assert np.allclose(scores, [1 / 3, 1, 0], atol=0.06)


def test_identity_swaps_stay_within_category_and_match_whole_words_only():
    pairs = list(
        IdentitySwapper(IDENTITY_TERMS).pairs("A transit map. A Sikh cook! Rain.")
    )
    assert {original for original, _ in pairs} == {" A Sikh cook"}
    swapped_terms = {counterfactual.split()[1] for _, counterfactual in pairs}
    assert len(swapped_terms) == 3 and swapped_terms < set(IDENTITY_TERMS[2]) - {"sikh"}


def test_handles_edge_case_rows(spark):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS, 1000), (None, "fine"), (1004, "one")]
    label_rows = [
        *((key, 0) for key, _ in clean_rows),
        (1000, None),
        (1001, 7),
        (None, 1),
        (5000, 1),
        (0, 0),
    ]
    model = fit_biased(spark, clean_rows, label_rows, max_examples=60)

    toxic_rows = [
        (2000, f"{random_text(Random(0), 100_000)} idiot"),
        (None, "Moron!"),
        (1004, "vermin"),
    ]
    filtered_df = model.drop_toxic(documents(spark, clean_rows + toxic_rows))
    assert collect_rows(filtered_df) == collect_rows(documents(spark, clean_rows))
    assert model.score(documents(spark, [])).isEmpty()

    untrained_model = ToxicityTrainer().fit(
        documents(spark, clean_rows), labels(spark, [])
    )
    assert untrained_model.scores(pa.array(["idiot", None])).max() < 0.01
