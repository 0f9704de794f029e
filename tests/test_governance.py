"""Governance tests. All personal data, card numbers and secrets are synthetic."""

import hmac
import time

import pytest
from pyspark.sql.functions import lit, nullif

from lakeworks.governance.access import tag_columns, build_tag_based_view
from lakeworks.governance.masking import hmac_token
from lakeworks.governance.sensitive import redact, scan_and_quarantine
from lakeworks.plans import privacy
from lakeworks.plans.customers import CURRENT_CUSTOMERS_SQL
from lakeworks.sources.tables import SCHEMAS
from tests.support import assert_rows, rows, run_sql, table

SECRET = "made-up-secret"


def token(value, secret=SECRET):
    if value is None:
        return None
    return hmac.digest(secret.encode(), f"{value}".encode(), "sha256").hex()


def test_redact_replaces_and_counts_sensitive_values(spark):
    cases = {
        'Token = "a@example.com" b@example.com': ("[SECRET] [EMAIL]", 2),
        "a@b.com1c@d.org": ("[EMAIL][EMAIL]", 2),
        "é900-12-3456 x900-12-3456": ("é[SSN] x900-12-3456", 1),
        "+1 (555) 010-0199,0000111122223333,192.0.2.1": ("[PHONE],[CARD],[IPV4]", 3),
        None: (None, 0),
    }
    df = table(spark, "text string", [(text,) for text in cases])
    assert rows(redact(df, "text")) == list(cases.values())


def test_redact_does_not_hang_on_very_long_word(spark):
    df = table(spark, "text string", [("a" * 1_000_000 + " b@example.com",)])
    start_time = time.monotonic()
    assert redact(df, "text").first().text.endswith("a [EMAIL]")
    assert time.monotonic() - start_time < 30


def test_scan_quarantines_records_and_omits_matched_values_from_findings(spark, folder):
    records = [(1, 'secret="a@example.com"'), (2, "harmless"), (3, None)]
    df = table(spark, "id int, text string", records)
    findings_df = scan_and_quarantine(df, ["id"], "text", folder)
    assert_rows(findings_df, [(1, "secret", 1), (1, "email", 1)])
    assert_rows(
        spark.read.parquet(f"{folder}/records").select("id", "outcome"),
        [(1, "quarantined"), (2, "accepted"), (3, "accepted")],
    )


@pytest.mark.parametrize("secret", [SECRET, "long " * 20])
def test_tokens_match_standard_hmac_and_query_plans_do_not_leak_key(spark, secret):
    tokens_df = spark.range(2).select(hmac_token(spark, nullif("id", lit(0)), secret))
    assert rows(tokens_df) == [(None,), (token(1, secret),)]
    query_plans = tokens_df._jdf.queryExecution().toString().lower()
    assert (
        secret not in query_plans
        and bytes(b ^ 0x36 for b in secret.encode()).hex() not in query_plans
    )


def test_masked_tables_remain_joinable(spark, data_dir, folder):
    sql = f"""
        SELECT change_id, customer_id, email, ssn, sales_region,
            (SELECT count(*) FROM orders_raw o WHERE o.customer_id = c.customer_id)
        FROM ({CURRENT_CUSTOMERS_SQL}) c
    """

    def mask_row(change_id, customer_id, email, ssn, *rest):
        masked_ssn = ssn and (ssn[-4:] if len(ssn) > 4 else "").rjust(len(ssn), "*")
        return change_id, token(customer_id), token(email), masked_ssn, *rest

    expected = [mask_row(*row) for row in run_sql(sql, data_dir)[1]]
    assert_rows(privacy.mask_customers(spark, data_dir, folder, SECRET), expected)
    for table_name in ("customers", "orders"):
        columns = spark.read.parquet(f"{folder}/{table_name}").columns
        assert not {"customer_id", "full_name", "email", "ssn", "notes"} & set(columns)


def test_masking_has_no_default_secret(spark, sample_data, monkeypatch):
    monkeypatch.delenv(privacy.SECRET_VARIABLE, raising=False)
    with pytest.raises(ValueError, match=privacy.SECRET_VARIABLE):
        privacy.mask_customers(spark, sample_data)


def test_view_enforces_persisted_tags_and_hides_untagged_columns(spark, folder):
    df = table(
        spark, "id int, city string, ssn string, notes string", [(1, "c", "s", "n")]
    )
    tag_columns(df, {"city": "public", "ssn": "pii"}).write.parquet(f"{folder}/t")
    grants = [
        ("clerk", "tag", "public"),
        ("clerk", "tag", "PII"),
        ("guest", "zone", "public"),
    ]
    grants_df = table(spark, SCHEMAS["access_grants"], grants)
    view_df = build_tag_based_view(spark.read.parquet(f"{folder}/t"), grants_df, ["id"])
    assert rows(view_df) == [("clerk", 1, "c", None)]
