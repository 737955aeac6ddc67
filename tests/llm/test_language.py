import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import jobs
from matinee.llm.convnet import ByteConvNet, softmax
from matinee.llm.corpus import read_table
from matinee.llm.language import LanguageModel, fit_language_model, identify_language
from matinee.runtime.arrays import create_small_dataframe
from tests.llm.made_up import SYLLABLES, documents, prose

LABELLED_SCHEMA = "text string, lang string"


def test_gradients_match_finite_differences_of_forward_pass():
    rng = np.random.default_rng(0)
    network = ByteConvNet.untrained(3, 2, rng)
    windows = rng.permutation(256).astype(np.uint8)[:60].reshape(5, 12)
    classes = np.array([0, 1, 2, 1, 0])
    parameters = [network.filters * 10, network.weights * 3, network.biases]
    for param_index, gradient in enumerate(
        ByteConvNet(*parameters).gradients(windows, classes)
    ):
        losses = []
        for step in (1e-3, -1e-3):
            perturbed = [
                param + step * np.sign(gradient) if i == param_index else param
                for i, param in enumerate(parameters)
            ]
            losses.append(
                -np.log(
                    softmax(ByteConvNet(*perturbed).logits(windows))[
                        np.arange(5), classes
                    ]
                ).mean()
            )
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            np.abs(gradient).sum(), rel=0.02
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs_df = read_table(spark, medium_dir, "documents")
    masked_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    docs_df.selectExpr("doc_id", "text", masked_label_expr).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = jobs.language_id(spark, tmp_path).toPandas().merge(docs_df.toPandas())
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97
    assert (
        "wrong" not in set(predictions.lang_pred)
        and predictions.score.between(0, 1).all()
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    rng = Random(0)
    examples = [(prose(rng, 30, lang), lang) for lang in SYLLABLES for _ in range(20)]
    train_df = create_small_dataframe(
        spark, [*examples, (None, "dd"), ("42", "dd"), ("kalo", None)], LABELLED_SCHEMA
    )
    model = fit_language_model(train_df, n_steps=100)
    texts = [
        f"{prose(rng, 2000)} {prose(rng, 9000, 'bb')}",
        "мако",
        "kalo mi",
        None,
        "",
        "12 + ½ → 🎬",
    ]
    predictions = sorted(identify_language(documents(spark, texts), model).collect())
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in predictions] == [
        "bb",
        "cc",
        "aa",
        "und",
        "und",
        "und",
    ]
    assert [row.score > 0.5 for row in predictions] == [True] * 3 + [False] * 3


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0)), ([("kalo", "aa")], ("aa", 1))]
)
def test_handles_fewer_than_two_languages(spark, examples, expected):
    model = fit_language_model(create_small_dataframe(spark, examples, LABELLED_SCHEMA))
    assert identify_language(documents(spark, ["word"]), model).collect() == [
        (0, *expected)
    ]


def test_duplicate_texts_do_not_affect_training(spark):
    rng = Random(1)
    train_df = create_small_dataframe(
        spark,
        [(prose(rng, 20, lang), lang) for lang in SYLLABLES for _ in range(8)],
        LABELLED_SCHEMA,
    )
    duplicates_df = spark.range(200_000).selectExpr(
        "'мако лину' AS text", "'cc' AS lang"
    )
    model = fit_language_model(
        train_df.union(duplicates_df), max_examples=12, n_steps=60
    )
    baseline_model = fit_language_model(
        train_df.union(duplicates_df.limit(1)), max_examples=12, n_steps=60
    )
    assert model.languages == ("aa", "bb", "cc") and np.array_equal(
        model.network.filters, baseline_model.network.filters
    )


def test_training_covers_all_segments_of_long_text(spark):
    alphabets = {"aa": ["abc", "def", "ghi", "jkl"], "bb": ["mno", "pqr", "stu", "vwx"]}
    segments = {
        lang: [
            "".join(Random(2).choices(alphabet, k=4000)) for alphabet in alphabets[lang]
        ]
        for lang in alphabets
    }
    train_df = create_small_dataframe(
        spark, [(" ".join(segments[lang]), lang) for lang in segments], LABELLED_SCHEMA
    )
    model = fit_language_model(train_df, n_steps=60)
    assert (
        model.probabilities(pa.array(segments["aa"] + segments["bb"]))[
            range(8), [0] * 4 + [1] * 4
        ]
        > 0.9
    ).all()


def test_scores_match_reference_convolution_and_ties_resolve_to_first_language(spark):
    network = ByteConvNet.untrained(2, 3, np.random.default_rng(3))
    text = prose(Random(3), 50, "bb").encode()
    logit_sum = n_letters = 0
    for start in range(0, len(text), 61):
        window = text[start : start + 64].ljust(64, b"\xff")
        activations = [
            sum(
                network.filters[offset, window[position + offset]]
                for offset in range(4)
            )
            for position in range(61)
        ]
        weight = len(window.translate(None, b" \xff"))
        logit_sum = (
            logit_sum + weight * np.max(activations, axis=0).clip(0) @ network.weights
        )
        n_letters = n_letters + weight
    probabilities = LanguageModel(("aa", "bb"), network).probabilities(pa.array([text]))
    assert probabilities == pytest.approx(
        softmax(logit_sum[None] / n_letters), abs=1e-5
    )
    tied_model = LanguageModel(
        ("aa", "bb"), ByteConvNet(network.filters, 0 * network.weights, network.biases)
    )
    assert identify_language(documents(spark, ["word"]), tied_model).collect() == [
        (0, "aa", 0.5)
    ]
