import random

import pytest
from fathom.plans import access, accounts
from fathom.sources.tables import read_table


def test_applying_a_load_again_changes_no_territory(spark, sf001):
    loads = read_table(spark, sf001, "crm_account_loads")
    last = loads.selectExpr("max_by(_task_instance, _uploaded_at)").first()[0]
    once, twice = accounts.territory_history(loads), accounts.territory_history(loads.union(loads.filter(loads._task_instance == last)))
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0


def test_members_are_counted_once_for_an_account_match(spark):
    """Members are read once; the scores are made from their counts."""
    people = spark.createDataFrame([(1, 10, 50, True), (1, 11, 30, True), (1, 12, 30, True)], "namespace_id long, user_id long, access_level int, is_billable boolean")
    current = spark.createDataFrame([(1, 10)], "namespace_id long, owner_user_id long")
    users = spark.createDataFrame([(10, "001000000000001AAA"), (11, "001000000000002AAA"), (12, "001000000000001AAA")], "user_id long, account_id string")
    found = access.match_accounts(people, current, users)
    assert "access_level" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.namespace_id, r.account_id, r.users) for r in found.collect()] == [(1, "001000000000001AAA", 2)]
