import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import queries
from shoptrail.llm.subwords import GAIN, PADDING, HashedSubwords
from shoptrail.llm.toxicity import drop_toxic, toxicity_score, train_toxicity
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    make_unique_text,
    with_clashing_columns,
)

# Mild insults used as placeholders for toxic words in the synthetic texts.
INSULTS = ["nincompoop", "blockhead", "scoundrel"]


def labels(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{make_unique_text(n, 40)} {INSULTS[n % 3] * (n % 4 == 0)}")
        for n in range(240)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(240)]
    label_rows += [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
        *[(n, 0) for n in range(1000, 1010)],
    ]
    return train_toxicity(
        make_documents_df(spark, rows + edge_case_rows()), labels(spark, label_rows)
    )


def test_drops_unseen_misspellings_and_keeps_edge_case_rows(spark, model):
    misspellings = ["NINCOMPOOOPS!", "blockheadd", "scounddrel scoundrl"]
    docs_df = make_documents_df(
        spark,
        [(1, f"{make_unique_text(999, 15)} {word}") for word in misspellings]
        + edge_case_rows(),
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row[:2] for row in filtered_df.collect()] == edge_case_rows()


def test_score_is_softmax_of_mean_embedding(model):
    texts = pa.array([f"{make_unique_text(7, 200)} blockhead", ""])
    embeddings = dict(zip(model.vocabulary, model.embeddings))
    for text, score in zip(
        texts.to_pylist(), model.scores(texts, model.margin_table())
    ):
        buckets = [
            n for word in text.split() for n in HashedSubwords(pa.array([word])).buckets
        ]
        embedding_sum = sum(
            (embeddings[n] for n in buckets if n in embeddings),
            np.zeros(len(model.output)),
        )
        exp_logits = np.exp(
            GAIN * embedding_sum / (len(buckets) + PADDING) @ model.output + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-5)


def test_word_in_every_document_is_scored_by_term_frequency(spark):
    def make_text(seed, is_toxic):
        return f"{make_unique_text(seed, 60)}{' rascal' * (9 if is_toxic else 1)}"

    label_rows = [(n, int(n % 4 == 0)) for n in range(120)]
    train_df = make_documents_df(
        spark, [(n, make_text(n, is_toxic)) for n, is_toxic in label_rows]
    )
    model = train_toxicity(train_df, labels(spark, label_rows))
    held_out_df = make_documents_df(
        spark, [(n, make_text(n, n % 2)) for n in range(500, 510)]
    )
    non_toxic_ids = {row.doc_id for row in drop_toxic(held_out_df, model).collect()}
    assert non_toxic_ids == set(range(500, 510, 2))


def train_model(spark, toxic_texts, **options):
    """Train a model on 240 synthetic texts (every fourth contains an insult) plus `toxic_texts`."""
    texts = [
        f"{make_unique_text(n, 40)} {INSULTS[n % 3] * (n % 4 == 0)}" for n in range(240)
    ] + toxic_texts
    label_rows = [(n, int(n % 4 == 0 or n >= 240)) for n in range(len(texts))]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    return train_toxicity(docs_df, labels(spark, label_rows), **options)


def test_training_deduplicates_toxic_texts(spark):
    toxic_text = f"{make_unique_text(5000, 150)} blockhead"
    baseline_model, duplicates_model = (
        train_model(spark, [toxic_text] * copies, max_rows=300) for copies in (1, 3000)
    )
    held_out_rows = [
        (n, f"{make_unique_text(n, 40)} {INSULTS[n % 3] * (n % 2)}")
        for n in range(500, 530)
    ]
    non_toxic_ids = {
        row.doc_id
        for row in drop_toxic(
            make_documents_df(spark, held_out_rows), duplicates_model
        ).collect()
    }
    assert non_toxic_ids == set(range(500, 530, 2))
    assert np.array_equal(
        duplicates_model.margin_table(), baseline_model.margin_table()
    )


def test_every_discriminative_subword_has_an_embedding(spark):
    toxic_text = make_unique_text(5000, 200)
    model = train_model(
        spark, [f"{toxic_text} {make_unique_text(n, 1)}" for n in range(12)]
    )
    toxic_buckets, _ = HashedSubwords(pa.array([toxic_text, *INSULTS])).counts()
    non_toxic_buckets, _ = HashedSubwords(
        pa.array([make_unique_text(n, 40) for n in range(240)])
    ).counts()
    toxic_only_buckets = np.setdiff1d(toxic_buckets, non_toxic_buckets)
    assert len(toxic_only_buckets) > 2048
    assert model.margin_table()[toxic_only_buckets].all()


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity(make_documents_df(spark, []), labels(spark, []))
    scores = (
        make_documents_df(spark, edge_case_rows())
        .select(toxicity_score(model))
        .collect()
    )
    assert len(set(scores)) == 1 and 0 < scores[0][0] < 0.5
    assert drop_toxic(make_documents_df(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scored_df = queries.toxicity(spark, data_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01
