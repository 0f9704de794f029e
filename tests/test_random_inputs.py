"""Fuzz tests comparing the optimised parsers and scans with reference implementations."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, isnotnull

from lakeworks.functions.numbers import exact_sum
from lakeworks.functions.times import parse_timestamp
from lakeworks.operators.nested import with_json_object
from lakeworks.operators.sessions import sessionize
from lakeworks.plans import privacy
from tests.support import assert_matches_sql, assert_rows, table


def mutate_text(rng, text, alphabet):
    """Return the text with up to two characters randomly inserted, replaced or removed."""
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(
    "fields", [None, "a: string, b: array<struct<c: double>>, d: variant"]
)
def test_json_validation_matches_json_loads(spark, fields):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = Random(1)
    valid_json = '{"a":"x\\n","b":[{"c":-1.5e1},null],"d":true,"e":{"f":["",0]}}'
    texts = {
        mutate_text(rng, valid_json, "{}[]\",:\\\n\f\0 0.e-+/'") for _ in range(20_000)
    }
    parsed = with_json_object(
        table(spark, "payload string", [(text,) for text in texts]), fields
    )
    expected = [(text, is_json_object(text)) for text in texts]
    assert_rows(parsed.select("payload", isnotnull("document")), expected)


def test_parse_timestamp_matches_strict_strptime(spark):
    formats = [
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%m/%d/%Y %H:%M",
        "%d-%b-%Y %H:%M",
    ]

    def parse_strict(text):
        for fmt in formats:
            try:
                parsed = datetime.strptime(text, fmt)
            except ValueError:
                continue
            if parsed.strftime(fmt.replace("%Y", f"{parsed.year:04d}")) == text:
                return parsed
        return None

    rng = Random(2)
    valid_texts = [f"{datetime(2024, 2, 29, 23, 50, 50):{fmt}}" for fmt in formats]
    texts = {
        mutate_text(rng, rng.choice(valid_texts), "0123469 -:/TZ+.")
        for _ in range(20_000)
    }
    df = table(spark, "text string", [(text,) for text in texts])
    expected = [(text, parse_strict(text)) for text in texts]
    assert_rows(df.select("text", parse_timestamp(df.text)), expected)


def test_sensitive_data_redaction_and_detection_match_sql(spark, data_with):
    rng = Random(3)
    tokens = [
        "a",
        "é",
        "_",
        "@",
        ".",
        "-",
        " ",
        "1",
        "123",
        "b.cd",
        "@x.org",
        "1.2.",
        "-45-6789",
    ]
    tokens += ["12345678", "Token", "=", '"', "+1 (555) 010-"]
    texts = ["".join(rng.choices(tokens, k=12)) for _ in range(20_000)]
    data_dir = data_with(documents=list(enumerate(texts)))
    redacted = privacy.redact_documents(spark, data_dir)
    assert_matches_sql(redacted, privacy.REDACT_DOCUMENTS_SQL, data_dir)
    findings = privacy.detect_sensitive_data(spark, data_dir)
    assert_matches_sql(findings, privacy.DETECT_SENSITIVE_DATA_SQL, data_dir)


@pytest.mark.parametrize("seconds", [1, 2.5, 1800])
def test_sessionize_matches_python_reference(spark, seconds):
    rng = Random(4)
    gap = timedelta(seconds=seconds)
    tick = timedelta(microseconds=1)
    events, expected = [], []
    for user in range(20):
        ts, sessions = datetime(1969, 12, 31, 23, 59) + gap * rng.random(), []
        for step in rng.choices([tick * 0, gap / 3, gap, gap + tick, gap * 9], k=150):
            ts += step
            events.append((user, ts))
            if step > gap or not sessions:
                sessions.append([])
            sessions[-1].append(ts)
        expected += [(user, n, s[0], s[-1], len(s)) for n, s in enumerate(sessions, 1)]
    df = table(spark, "user int, at timestamp_ntz", rng.sample(events, len(events)))
    assert_rows(sessionize(df, ["user"], "at", gap), expected)


def test_exact_sum_matches_decimal_arithmetic(spark):
    rng = Random(5)

    def random_amount():
        return Decimal(rng.randrange(-(10**14), 10**14) // 10 ** rng.randrange(14))

    groups = [
        [random_amount().scaleb(-rng.randrange(13)) for _ in range(9)]
        for _ in range(500)
    ]
    values = [
        (key, float(value)) for key, group in enumerate(groups) for value in group
    ]
    totals = (
        table(spark, "g int, x double", values).groupBy("g").agg(exact_sum(col("x")))
    )
    assert dict(totals.collect()) == {
        key: float(sum(g)) for key, g in enumerate(groups)
    }
