import random

import numpy as np
import pytest

from airshed.llm.quality_rules import evaluate_quality
from airshed.llm.robust import chi_square_quantile, fit_mcd
from tests.comparing import sort_rows, get_query_plan, rows
from tests.llm import brute_force
from tests.llm.made_up import make_edge_case_documents, documents, junk, prose

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_edge_cases_have_exact_counts_and_use_only_base_rules(spark):
    rng = random.Random(1)
    docs = [
        *make_edge_case_documents(),
        *((20 + n, "".join(rng.choices("ab#  \n", k=6 * n))) for n in range(20)),
        *((50 + n, prose(n, n)) for n in (2, 3, 4, 49, 50)),
    ]
    expected = []
    for doc_id, text in docs:
        counts = brute_force.compute_text_statistics(text)
        failed = counts[0] < 50 or 2 * counts[-1] > counts[0]
        expected.append((doc_id, *counts, failed, not failed, None))
    quality_df = evaluate_quality(documents(spark, docs))
    assert rows(
        quality_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    ) == sort_rows(expected)
    assert not any(
        operator in get_query_plan(quality_df)
        for operator in ("NestedLoop", "Cartesian", "Python")
    )


def test_outlier_detection_is_per_cohort_and_robust_to_duplicates(spark):
    inliers = [
        *((prose(n, 60 + n), "en", "web") for n in range(150)),
        *((junk(3 * n + 1, 60), "en", "tables") for n in range(60)),
        *((prose(n, 90), None, None) for n in range(3)),
    ]
    outliers = [
        *((junk(3 * n + 1, 70), "en", "web") for n in range(20)),
        *[(junk(0, 80), "en", "web")] * 500,
        (prose(1, 200), "en", "tables"),
        (junk(3, 80), None, None),
    ]
    docs = [(n, *doc) for n, doc in enumerate(inliers + outliers)]
    actual = rows(evaluate_quality(documents(spark, docs)), "doc_id", "kept")
    assert actual == [(n, n < len(inliers)) for n in range(len(docs))]


def test_mcd_is_robust_to_one_third_clustered_outliers(spark, scattered):
    rng = np.random.default_rng(1)
    mean = [1.0, -2.0, 0.5]
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.2], [0, 0.2, 2]])
    inliers = rng.multivariate_normal(mean, covariance, 4000)
    points = [
        (1, x)
        for x in np.vstack([inliers, rng.normal([6, -8, 0], 0.3, (2000, 3))]).tolist()
    ]
    points += [(2, [3.0, 3.0, 3.0])] * 20 + [(3, [0.0, 0.0, 0.0])] * 19
    fits_df = fit_mcd(
        spark.createDataFrame(points, "cohort INT, x ARRAY<DOUBLE>"), [0.01] * 3, 20
    )
    contaminated_fit, constant_fit = rows(fits_df, "cohort", "centre", "precision")
    assert contaminated_fit[1] == pytest.approx(mean, abs=0.1)
    assert np.linalg.inv(np.reshape(contaminated_fit[2], (3, 3))) == pytest.approx(
        covariance, abs=0.2
    )
    assert np.reshape(constant_fit[2], (3, 3)) == pytest.approx(
        np.eye(3) / 0.01**2, abs=1e-3
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.999, 4) == pytest.approx(18.467, abs=1e-3)
    assert chi_square_quantile(0.5, 3) == pytest.approx(2.366, abs=1e-3)
