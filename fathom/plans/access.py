"""Access: who can reach each top-level group, which customer owns it, and which regions a report viewer may see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.columns import crm_id_18, ntz_micros
from fathom.operators.graph import walk_pointers
from fathom.operators.history import latest_per_key
from fathom.plans.accounts import crm_id_18_sql, write_table
from fathom.session import new_scratch_dir
from fathom.sources.tables import read_table

OWNER_LEVEL, GUEST_LEVEL = 50, 10
#: Scores closer than this are equal.
SCORE_STEP = 1e-9


def current_namespaces(versions: DataFrame) -> DataFrame:
    """The open version of each namespace that has one: the latest, then the one with the smallest parent and plan."""
    live = versions.filter(F.col("valid_to").isNull())
    return latest_per_key(live, ["namespace_id"], [-ntz_micros("valid_from"), "parent_id", "plan_name"], largest=False)


def namespace_lines(current: DataFrame) -> DataFrame:
    """Each current namespace with its ancestors (``line``, itself first) and its ``top``.

    The top is the last current namespace above it, or the smallest id of the cycle that its line ends in.
    """
    walks = walk_pointers(current, "namespace_id", "parent_id")
    ends = current.select(F.col("namespace_id").alias("end_id"), F.col("parent_id").alias("_back_to"))
    cycle = F.expr("slice(path, greatest(array_position(path, _back_to), 1), size(path))")
    return walks.join(ends, "end_id").select(
        F.col("start_id").alias("namespace_id"), F.col("path").alias("line"),
        F.when(F.col("outcome") == "cycle", F.array_min(cycle)).otherwise(F.col("end_id")).alias("top"))


def memberships(versions: DataFrame, members: DataFrame, users: DataFrame) -> DataFrame:
    """Users with access to any namespace below each top, their highest level, and whether they are billable.

    Access comes from membership, from owning a user namespace, and from groups invited to a namespace, whose own and
    inherited members get the lower of both levels. Invitations are first reduced to one row per top and source group,
    so a large group's members are joined once per top, not once per invitation.
    """
    current = current_namespaces(versions).checkpoint()
    lines = namespace_lines(current).checkpoint()
    tops = lines.select("namespace_id", "top")
    invitations = members.filter(F.col("invited_namespace_id").isNotNull()).groupBy("namespace_id", "invited_namespace_id").agg(
        F.max("access_level").alias("cap"))
    invited = (invitations.join(tops, "namespace_id").drop("namespace_id")
               .join(lines.select(F.col("namespace_id").alias("invited_namespace_id"), "line"), "invited_namespace_id")
               .select("top", F.explode("line").alias("namespace_id"), "cap"))
    sources = tops.select("top", "namespace_id", F.lit(OWNER_LEVEL).alias("cap")).unionByName(invited).groupBy("top", "namespace_id").agg(
        F.max("cap").alias("cap"))

    accepted = F.when(F.col("requested_at").isNull(), F.col("access_level"))
    joined = (members.filter(F.col("invited_namespace_id").isNull() & F.col("user_id").isNotNull())
              .groupBy("namespace_id", "user_id").agg(F.max("access_level").alias("level"), F.max(accepted).alias("accepted")))
    granted = joined.join(sources, "namespace_id").select("top", "user_id", F.least("level", "cap").alias("level"),
                                                          F.when(F.col("accepted").isNotNull(), F.least("accepted", "cap")).alias("accepted"))
    owned = current.filter(F.col("namespace_type") == "User").join(tops, "namespace_id").select(
        "top", F.col("owner_user_id").alias("user_id"), F.lit(OWNER_LEVEL).alias("level"), F.lit(OWNER_LEVEL).alias("accepted"))
    best = granted.unionByName(owned).groupBy("top", "user_id").agg(F.max("level").alias("access_level"), F.max("accepted").alias("accepted"))

    plans = current.select(F.col("namespace_id").alias("top"), (F.lower(F.trim("plan_name")) == "ultimate").alias("free_guests"))
    person = (F.col("state") == "active") & ~F.col("user_type").eqNullSafe("Project Bot")
    paid = F.col("accepted").isNotNull() & (~F.coalesce("free_guests", F.lit(False)) | (F.col("accepted") > GUEST_LEVEL))
    return (best.join(users.select("user_id", person.alias("person")), "user_id").join(plans, "top")
            .select(F.col("top").alias("namespace_id"), "user_id", "access_level", F.coalesce(F.col("person") & paid, F.lit(False)).alias("is_billable")))


def match_accounts(access: DataFrame, current: DataFrame, users: DataFrame) -> DataFrame:
    """The account that most likely owns each top-level group, by the companies of its billable users.

    Half of the score is the account's share of all users; the other half is the mean of its shares of the creators, the
    owners and the plain users.
    """
    creators = current.select("namespace_id", "owner_user_id")
    people = (access.filter("is_billable").join(creators, "namespace_id").join(users.select("user_id", crm_id_18("account_id").alias("account_id")), "user_id")
              .withColumn("role", F.when(F.col("user_id") == F.col("owner_user_id"), "creator")
                          .when(F.col("access_level") == OWNER_LEVEL, "owner").otherwise("user")))
    roles = ["creator", "owner", "user"]
    counts = people.groupBy("namespace_id", "account_id").agg(F.count("*").alias("users"), *[F.count_if(F.col("role") == r).alias(r) for r in roles])
    # Written once: the steps below read a few rows per group instead of finding its members anew, all within one task.
    counts = write_table(counts, new_scratch_dir(access.sparkSession, "account-counts"))
    totals = counts.groupBy("namespace_id").agg(*[F.sum(c).alias(f"all_{c}") for c in ("users", *roles)])

    def share(c: str) -> Column:
        return F.when(F.col(f"all_{c}") > 0, F.col(c) / F.col(f"all_{c}")).otherwise(0.0)

    score = 100 * (share("users") + (share("creator") + share("owner") + share("user")) / 3) / 2
    scored = counts.filter(F.col("account_id").isNotNull()).join(totals, "namespace_id").select("namespace_id", "account_id", "users", score.alias("score"))
    best = scored.groupBy("namespace_id").agg(F.max("score").alias("best"))
    return (scored.join(best, "namespace_id").filter(F.col("score") > F.col("best") - SCORE_STEP)
            .groupBy("namespace_id").agg(F.min(F.struct("account_id", "score", "users")).alias("pick")).select("namespace_id", "pick.*"))


GEOS = ["AMER", "EMEA", "APJ", "APAC", "JAPAN", "PUBSEC", "SMB", "CHANNEL"]
GLOBAL_ROLES = ["Executive", "Director CSM"]
PROGRAM_ROLES = ["Marketing Program Manager", "ABM Manager"]


def viewer_geos(viewers: DataFrame) -> DataFrame:
    """The sales regions that each report viewer may see, with the basis of each grant.

    ``viewers``: user_id, is_crm_user, crm_geo, crm_role, has_restricted_access. CRM users see their own region, or, with
    restricted access but no region, those that CRM users work in; program roles don't see the public sector. All CRM
    users see the channel. Others need restricted access, and then see everything.
    """
    viewers = viewers.withColumn("_used", viewers.filter("is_crm_user").select(F.collect_set("crm_geo")).scalar())
    grant = lambda geos, basis: F.transform(geos, lambda g: F.struct(g.alias("geo"), F.lit(basis).alias("basis")))
    every, channel = F.array(*map(F.lit, GEOS)), F.array(F.lit("CHANNEL"))
    none = F.array().cast("array<struct<geo:string,basis:string>>")
    own = (F.when(F.col("crm_geo").isNotNull(), grant(F.array("crm_geo"), "own_geo"))
           .when(F.col("has_restricted_access") & F.col("crm_role").isin(GLOBAL_ROLES), grant("_used", "global_role"))
           .when(F.col("has_restricted_access") & F.col("crm_role").isin(PROGRAM_ROLES),
                 grant(F.array_remove("_used", "PUBSEC"), "global_role_less_pubsec")).otherwise(none))
    grants = (F.when(F.col("is_crm_user"), F.concat(own, grant(channel, "all_crm_users")))
              .when(F.col("has_restricted_access"), grant(every, "restricted_access")))
    return viewers.select("user_id", F.explode(grants).alias("grant")).select("user_id", "grant.*")


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables


def _access_tables(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, t) for t in ("namespace_versions", "namespace_members", "product_users")]


def effective_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who has access to each top-level group, at which level, and who counts as billable."""
    return memberships(*_access_tables(spark, base_dir))


def namespace_account_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CRM account that most likely owns each top-level group."""
    versions, members, users = _access_tables(spark, base_dir)
    return match_accounts(memberships(versions, members, users), current_namespaces(versions), users)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

MEMBERSHIPS_SQL = """
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY namespace_id ORDER BY valid_from DESC, parent_id NULLS FIRST,
          plan_name NULLS FIRST) AS rn FROM namespace_versions WHERE valid_to IS NULL) WHERE rn = 1),
walk(id, path) AS (SELECT namespace_id, [namespace_id] FROM cur
  UNION ALL SELECT w.id, list_append(path, p.namespace_id) FROM walk w JOIN cur c ON c.namespace_id = w.path[-1]
    JOIN cur p ON p.namespace_id = c.parent_id WHERE NOT list_contains(path, p.namespace_id)),
line AS (SELECT id, arg_max(path, len(path)) AS path FROM walk GROUP BY id),
tops AS (SELECT id, path, CASE WHEN list_contains(path, c.parent_id)
           THEN list_min(path[list_position(path, c.parent_id):]) ELSE path[-1] END AS top
         FROM line JOIN cur c ON c.namespace_id = path[-1]),
plain AS (SELECT * FROM namespace_members WHERE invited_namespace_id IS NULL AND user_id IS NOT NULL),
acc AS (
  SELECT namespace_id AS ns, user_id, access_level AS lvl, requested_at FROM plain
  UNION ALL SELECT namespace_id, owner_user_id, 50, NULL FROM cur WHERE namespace_type = 'User'
  UNION ALL SELECT i.namespace_id, m.user_id, least(i.access_level, m.access_level), m.requested_at
    FROM namespace_members i JOIN (SELECT id, unnest(path) AS anc FROM tops) a ON a.id = i.invited_namespace_id
    JOIN plain m ON m.namespace_id = a.anc),
members AS (
  SELECT t.top AS namespace_id, a.user_id, max(lvl)::INTEGER AS access_level,
    coalesce(bool_or(u.state = 'active' AND coalesce(u.user_type, '') <> 'Project Bot' AND a.requested_at IS NULL
      AND (coalesce(lower(trim(p.plan_name)), '') <> 'ultimate' OR lvl > 10)), false) AS is_billable
  FROM acc a JOIN tops t ON t.id = a.ns JOIN product_users u USING (user_id) JOIN cur p ON p.namespace_id = t.top GROUP BY ALL)
"""

EFFECTIVE_MEMBERSHIPS_SQL = "WITH RECURSIVE " + MEMBERSHIPS_SQL + "SELECT * FROM members"

NAMESPACE_ACCOUNT_MATCH_SQL = "WITH RECURSIVE " + MEMBERSHIPS_SQL + f""",
r AS (SELECT m.namespace_id, {crm_id_18_sql("u.account_id")} AS account_id, m.user_id = c.owner_user_id AS creator,
        m.user_id <> c.owner_user_id AND m.access_level = 50 AS owner, m.user_id <> c.owner_user_id AND m.access_level < 50 AS plain
      FROM members m JOIN cur c ON c.namespace_id = m.namespace_id JOIN product_users u ON u.user_id = m.user_id WHERE is_billable),
t AS (SELECT namespace_id, count(*) AS n, nullif(sum(creator::INT), 0) AS c, nullif(sum(owner::INT), 0) AS o, nullif(sum(plain::INT), 0) AS p
      FROM r GROUP BY namespace_id),
s AS (SELECT r.namespace_id, account_id, count(*) AS users, 50 * (count(*) / n + (coalesce(sum(creator::INT) / c, 0)
        + coalesce(sum(owner::INT) / o, 0) + coalesce(sum(plain::INT) / p, 0)) / 3) AS score
      FROM r JOIN t USING (namespace_id) WHERE account_id IS NOT NULL GROUP BY r.namespace_id, account_id, n, c, o, p)
SELECT namespace_id, account_id, score, users FROM s
QUALIFY row_number() OVER (PARTITION BY namespace_id ORDER BY round(score, 8) DESC, account_id) = 1
"""
