"""Tests for secret scanning. All keys and passwords are synthetic test data."""

from __future__ import annotations

import random
import string

import pytest

from tellerlake.llm.corpus import read_table
from tellerlake.llm.secret_scan import (
    RandomnessModel,
    scan_secrets,
    weakly_labelled_samples,
)
from tests.llm.support import documents, odd_rows, records, with_clashing_columns
from tests.support import create_df, shared_data_dir


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        weakly_labelled_samples(
            read_table(spark, shared_data_dir("sf0.01"), "documents")
        )
    )


def detect_secrets(spark, model, *texts):
    rows = records(
        scan_secrets(
            documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), model
        ).orderBy("doc_id")
    )
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["secrets"]
        ]
        for row in rows
    ]


def test_patterns_enforce_minimum_lengths(spark, model):
    hex_key = "0123456789abcdef01234567"
    access_key = "AKIA" + "MADEUP00" * 2
    assert detect_secrets(
        spark,
        model,
        f'😀 é "API_Key" : "{hex_key}"',
        "password=short token = sixsix paſsword=longenough",
        f"{access_key} {access_key[:-1]}.",
        "a" * 23,
    ) == [
        [("assign", hex_key), ("hex", hex_key)],
        [("assign", "sixsix")],
        [("access", access_key)],
        [],
    ]


def test_model_detects_held_out_random_strings(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets
        for _ in range(50)
    ]
    results = detect_secrets(spark, model, *(f"use {key} here" for key in keys))
    assert sum(
        spans == [("random", key)] for spans, key in zip(results, keys)
    ) >= 0.97 * len(keys)


def test_model_does_not_flag_held_out_identifiers(spark, model):
    identifiers = """
        AbstractSingletonProxyFactoryBean getElementsByClassName maximum_number_of_retries DEFAULT_CONNECTION_TIMEOUT
        internationalization org/apache/commons/collections how-to-bake-sourdough-bread onRequestPermissionsResult
        Donaudampfschifffahrtsgesellschaft 123456789012345678901 ------------------------------
    """
    assert detect_secrets(spark, model, identifiers) == [[]]


def test_scan_preserves_edge_case_rows(spark, model):
    rows = [*odd_rows(), (1, "word " * 200_000 + "secret=atTheVeryEnd", None)]
    result = records(scan_secrets(with_clashing_columns(documents(spark, rows)), model))
    assert len(result) == len(rows)
    assert [
        (row["doc_id"], row["secrets"]) for row in result if row["secrets"] != []
    ] == [(1, [{"kind": "assign", "start": 1_000_007, "end": 1_000_019}])]


def test_scan_with_untrained_model_reports_only_pattern_matches(spark):
    empty_df = documents(spark, [])
    untrained = RandomnessModel.fit(weakly_labelled_samples(empty_df))
    assert scan_secrets(empty_df, untrained).count() == 0
    assert detect_secrets(spark, untrained, "token:abcdef Zk3Qv9XbT7mWp2Lr8NcYh5") == [
        [("assign", "abcdef")]
    ]


def test_fit_handles_nulls_and_non_ascii_characters(spark):
    samples = [("né^x", False), (None, True), ("abc", None), ("Zk3Q", True)]
    fitted = RandomnessModel.fit(
        create_df(spark, "sample string, is_random boolean", samples)
    )
    assert fitted.log_likelihood_ratio("Zk3Q") > 0 > fitted.log_likelihood_ratio("nx")
