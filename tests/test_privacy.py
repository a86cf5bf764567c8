import hashlib
import json

import pytest
from pyspark.sql import functions as F

from fathom.plans import clickstream as C
from fathom.plans import privacy as P
from tests.compare import assert_matches_sql, duck

CASES = [
    (P.development_sample, P.DEVELOPMENT_SAMPLE_SQL, ["event_id"]),
    (P.mask_columns, P.MASK_COLUMNS_SQL, ["opportunity_id"]),
    (P.classify_sensitive_columns, P.CLASSIFY_SENSITIVE_COLUMNS_SQL, ["table_name", "column_name"]),
    (P.suppress_small_groups, P.SUPPRESS_SMALL_GROUPS_SQL, ["experiment_name", "experiment_variant"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    assert assert_matches_sql(job(spark, sf001), sql, sf001, keys) > 0


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, keys):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, keys)


def test_sample_is_stable_and_keeps_copies_together(spark, sf001):
    a = P.development_sample(spark, sf001, 10)
    b = P.development_sample(spark, sf001, 10)
    assert a.exceptAll(b).count() == 0
    raw = C._raw(spark, sf001)
    kept = a.select("event_id").distinct()
    copies = raw.join(kept, "event_id").count()
    assert copies == a.count()
    assert a.filter(F.col("user_ipaddress").isNotNull() | F.col("useragent").isNotNull()).count() == 0
    share = a.count() / raw.count()
    assert 0.05 < share < 0.15


def test_mask_with_role_passes_rows(spark, sf001):
    got = P.mask_columns(spark, sf001, has_role=True)
    src = C.read_table(spark, sf001, "opportunities").select(*got.columns)
    assert got.exceptAll(src).count() == 0


def _redact_brute(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    inner = obj.get("data", {}).get("data", {})
    if isinstance(inner, dict) and isinstance(inner.get("elements"), list):
        for e in inner["elements"]:
            e["value"] = P.REDACTED
    return obj


def test_redaction_matches_brute_force(spark, odd_dir, sf001):
    for base in (sf001, odd_dir):
        got = P.redact_aged_form_data(spark, base).toPandas().set_index("event_id")
        clean = C.clean_events(C._raw(spark, base)).select("event_id", "event_at", "unstruct_event").toPandas()
        cutoff = __import__("pandas").Timestamp(P.REDACT_AS_OF) - __import__("pandas").Timedelta(days=60)
        assert len(got) == len(clean)
        redacted = 0
        for r in clean.itertuples():
            out = got.loc[r.event_id, "unstruct_event"]
            if r.event_at < cutoff:
                want = _redact_brute(r.unstruct_event)
                if want is None:
                    assert out is None
                else:
                    assert json.loads(out) == want
                    redacted += "elements" in (out or "")
            else:
                assert out == r.unstruct_event
        if base == sf001:
            assert redacted > 0


def test_erasure_by_brute_force(spark):
    # Made-up form events for the test; the emails are invented.
    def form(*vals):
        els = ",".join(json.dumps({"name": "email", "value": v}) for v in vals)
        return ('{"schema":"s","data":{"schema":"iglu:x/submit_form/jsonschema/1-0-0",'
                '"data":{"formId":"f","elements":[' + els + ']}}}')
    rows = [("1", "submit_form", form("A@x.test")), ("1", "submit_form", form("A@x.test")),
            ("2", "submit_form", form("b@x.test", " a@X.test ")), ("3", "submit_form", form("c@x.test")),
            ("4", "link_click", None), ("5", "submit_form", '{"trunc')]
    events = spark.createDataFrame(rows, "event_id string, event_name string, unstruct_event string")
    h = hashlib.sha256(b"a@x.test").hexdigest()
    requests = spark.createDataFrame([(h,), (hashlib.sha256(b"z@x.test").hexdigest(),)], "email_hash string")
    remaining, report = P.erase_by_email_hash(events, requests)
    assert sorted(r.event_id for r in remaining.collect()) == ["3", "4", "5"]
    counts = {r.email_hash: r.erased_rows for r in report.collect()}
    assert counts[h] == 3 and sum(counts.values()) == 3


def test_suppression_hides_whole_experiment(spark):
    rows = [("e1", "a", 10, 20), ("e1", "b", 2, 4), ("e2", "a", 5, 5), ("e2", "b", 3, 3)]
    report = spark.createDataFrame(rows, "experiment_name string, experiment_variant string, users long, events long")
    out = {(r.experiment_name, r.experiment_variant): r for r in
           P.suppress_small(report, ["experiment_name"], "users", ["users", "events"], 3).collect()}
    assert out[("e1", "a")].suppressed and out[("e1", "a")].users is None
    assert not out[("e2", "b")].suppressed and out[("e2", "b")].users == 3
