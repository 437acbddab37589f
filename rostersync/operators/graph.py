"""The reporting tree: chains of managers, spans of control, loops and depth.

Every account has at most one stored manager, so the tree is a functional graph
that may contain loops. Everything here climbs it by doubling: once the account
2, 4, 8, ... steps up is known for all, the next table follows from one join, so
a chain of a thousand managers takes about ten rounds. Each round is written to
the shared checkpoint folder, so plans stay short and a lost executor recomputes
one round, not the walk.

Only ``org_chart`` lists every account with every ancestor. Counts and sums over
whole organisations are added up on the way instead, one row per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions import utc_instant
from rostersync.sources.store import written


def _edges(mirror: DataFrame) -> DataFrame:
    """Accounts with a stored manager other than themselves: ``username``, ``manager``."""
    return mirror.where(F.col("manager") != F.col("username")).select("username", "manager")


def org_chart(mirror: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every account's chain of managers: (username, ancestor, depth).

    Depth 1 is the stored manager; depth k+1 is the manager of the depth-k
    ancestor's row. A chain stops at an ancestor without a row or a manager, and
    before a username already on its path (the account itself included), so two
    accounts managing each other give exactly two rows. No depth cap applies
    unless ``max_depth`` is given.
    """
    chart = written(_edges(mirror).select("username", F.col("manager").alias("ancestor"), F.lit(1).alias("depth")))
    known = 1
    while max_depth is None or known < max_depth:
        highest = chart.where(F.col("depth") == known).select("username", F.col("ancestor").alias("via"))
        if highest.isEmpty():
            break
        above = chart.select(F.col("username").alias("via"), "ancestor", (F.col("depth") + known).alias("depth"))
        # In a loop an ancestor comes up again and again; the first time counts.
        longer = chart.unionByName(highest.join(above, "via").drop("via").where("username <> ancestor"))
        chart = written(longer.groupBy("username", "ancestor").agg(F.min("depth").alias("depth")))
        known *= 2
    return chart if max_depth is None else chart.where(F.col("depth") <= max_depth)


def _lines(mirror: DataFrame) -> DataFrame:
    """Everyone in the tree once, managers without a row of their own included: ``node``, and
    ``up``, their manager or NULL."""
    stored = mirror.select(F.col("username").alias("node"), F.nullif("manager", "username").alias("up"))
    others = stored.where("up is not null").select(F.col("up").alias("node")).distinct().join(stored, "node", "left_anti")
    return written(stored.unionByName(others.withColumn("up", F.lit(None).cast("string"))))


def _climb(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """``nodes`` (``node``, ``up`` and numbers) with each of ``sums`` added up over everyone below a node.

    In the result ``up`` is NULL for those with a top above them. For those whose chain ends in
    a loop it is an account of that loop, and every account of a loop is such an ``up``; sums
    of accounts in a loop are meaningless.
    """
    before = None
    while True:
        state = nodes.agg(F.count("up"), F.count_distinct("up")).first()
        # Once neither number falls, only chains into loops are left, and all of them have got there.
        if state[0] == 0 or state == before:
            return nodes
        before = state
        below = nodes.where("up is not null").groupBy(F.col("up").alias("below"))
        below = below.agg(*(F.sum(c).alias(f"below_{c}") for c in sums)) if sums else below.agg(F.count("*").alias("n"))
        further = nodes.select(F.col("node").alias("via"), F.col("up").alias("next"))
        # Nodes at the top join with themselves, as NULL keys would all go to one task.
        joined = nodes.join(below, F.col("node") == F.col("below"), "left").join(further, F.coalesce("up", "node") == F.col("via"))
        added = {c: F.col(c) + F.coalesce(f"below_{c}", F.lit(0)) for c in sums}
        nodes = written(joined.withColumns(added | {"up": F.col("next")}).select(*nodes.columns))


def _loops(lines: DataFrame, climbed: DataFrame) -> DataFrame:
    """The accounts in loops: ``node``, ``loop`` (the first username in it) and ``size``."""
    members = climbed.where("up is not null").select(F.col("up").alias("node")).distinct()
    # Again by doubling: the least username among the next 1, 2, 4, ... accounts of the loop.
    around = written(lines.join(members, "node").select("node", "up", F.least("node", "up").alias("loop")))
    while True:
        further = around.select(F.col("node").alias("via"), F.col("up").alias("next"), F.col("loop").alias("next_loop"))
        joined = around.join(further, F.col("up") == F.col("via"))
        least = F.least("loop", "next_loop")
        changed = (least != F.col("loop")).alias("changed")
        joined = written(joined.select("node", F.col("next").alias("up"), least.alias("loop"), changed))
        around = joined.drop("changed")
        if joined.where("changed").isEmpty():
            sizes = around.groupBy("loop").agg(F.count("*").cast("int").alias("size"))
            return around.join(sizes, "loop").select("node", "loop", "size")


def organisation_sums(mirror: DataFrame, values: DataFrame) -> DataFrame:
    """The numbers in ``values`` (``username`` and numeric columns) summed over organisations.

    An organisation is an account and everyone whose chain of managers leads to it. One row per
    ``username`` that has or manages an account. All accounts in a loop have the same organisation.
    """
    lines = _lines(mirror)
    sums = [c for c in values.columns if c != "username"]
    own = [F.coalesce(c, F.lit(0)).alias(f"own_{c}") for c in sums]
    nodes = lines.join(values, F.col("node") == F.col("username"), "left").select("node", "up", *own)
    nodes = written(nodes.withColumns({c: F.col(f"own_{c}") for c in sums}))
    climbed = _climb(nodes, sums)
    loops = written(_loops(lines, climbed))
    members = climbed.join(loops.select(F.col("node").alias("up"), "loop"), "up")
    whole = members.groupBy("loop").agg(*(F.sum(f"own_{c}").alias(f"whole_{c}") for c in sums))
    found = climbed.drop("up").join(loops.join(whole, "loop"), "node", "left")
    return found.select(F.col("node").alias("username"), *(F.coalesce(f"whole_{c}", c).alias(c) for c in sums))


def span_of_control(mirror: DataFrame) -> DataFrame:
    """Per manager: direct reports and everyone below (each account counts once, the manager never)."""
    direct = _edges(mirror).groupBy("manager").agg(F.count("*").alias("direct_reports"))
    accounts = organisation_sums(mirror, mirror.select("username", F.lit(1).cast("long").alias("accounts")))
    own = mirror.select(F.col("username").alias("manager"), F.lit(1).alias("own"))
    totals = direct.join(accounts.withColumnRenamed("username", "manager"), "manager").join(own, "manager", "left")
    return totals.select("manager", "direct_reports", (F.col("accounts") - F.coalesce("own", F.lit(0))).alias("total_reports"))


def workload_by_organisation(jiraissue: DataFrame, mirror: DataFrame, as_of) -> DataFrame:
    """Per manager: open and overdue issues of the manager and everyone below."""
    overdue = F.count_if(F.col("duedate") < utc_instant(as_of)).alias("overdue")
    per_assignee = (
        jiraissue.where(F.col("resolution").isNull() & F.col("assignee").isNotNull())
        .groupBy(F.col("assignee").alias("username"))
        .agg(F.count("*").alias("open_issues"), overdue)
    )
    managers = _edges(mirror).select("manager").distinct()
    sums = organisation_sums(mirror, per_assignee).withColumnRenamed("username", "manager")
    return sums.join(managers, "manager", "left_semi").select("manager", "open_issues", "overdue")


def management_cycles(mirror: DataFrame) -> DataFrame:
    """Accounts on a management loop, with the number of links back to themselves.

    Accounts that only lead into a loop are absent; one that manages itself is a loop of one.
    """
    lines = _lines(mirror)
    loops = _loops(lines, _climb(lines, [])).select(F.col("node").alias("username"), F.col("size").alias("cycle_length"))
    own = mirror.where(F.col("username") == F.col("manager")).select("username", F.lit(1).alias("cycle_length"))
    return loops.unionByName(own)


def reporting_depths(mirror: DataFrame) -> DataFrame:
    """The number of ancestors of everyone in the tree: ``username``, ``depth``."""
    lines = _lines(mirror)
    loops = _loops(lines, _climb(lines, [])).select("node", "size")
    # Without the links inside loops each chain has a top. In a loop, all others in it are above an account.
    cut = lines.join(loops, "node", "left").withColumn("up", F.when(F.col("size").isNull(), F.col("up")))
    steps = F.when(F.col("up").isNotNull(), 1).otherwise(F.coalesce("size", F.lit(1)) - 1)
    nodes = written(cut.select("node", "up", steps.alias("depth")))
    while not nodes.where("up is not null").isEmpty():
        further = nodes.select(F.col("node").alias("via"), F.col("up").alias("next"), F.col("depth").alias("more"))
        depth = F.col("depth") + F.when(F.col("up").isNotNull(), F.col("more")).otherwise(0)
        joined = nodes.join(further, F.coalesce("up", "node") == F.col("via"))
        nodes = written(joined.select("node", F.col("next").alias("up"), depth.alias("depth")))
    return nodes.select(F.col("node").alias("username"), "depth")


def reporting_depth_by_department(mirror: DataFrame) -> DataFrame:
    """Per department of live accounts: rows, greatest and mean depth below the top."""
    live = mirror.where(F.col("is_deleted") == F.lit(False)).select("username", "department")
    return (
        live.join(reporting_depths(mirror), "username")
        .groupBy("department")
        .agg(F.count("*").alias("n"), F.max("depth").cast("int").alias("max_depth"), F.avg("depth").alias("avg_depth"))
    )


# Check SQL for the chain walk; DuckDB's recursive CTE plays the role of the loop.
ORG_CHART_SQL = """
WITH RECURSIVE chain(username, ancestor, depth, path) AS (
  SELECT username, manager, 1, [username, manager]
  FROM account_mirror WHERE manager IS NOT NULL AND manager <> username
  UNION ALL
  SELECT c.username, m.manager, c.depth + 1, list_append(c.path, m.manager)
  FROM chain c JOIN account_mirror m ON m.username = c.ancestor
  WHERE m.manager IS NOT NULL AND NOT list_contains(c.path, m.manager)
)
SELECT username, ancestor, CAST(depth AS INTEGER) AS depth FROM chain
"""

SPAN_OF_CONTROL_SQL = (
    ORG_CHART_SQL.replace("SELECT username, ancestor, CAST(depth AS INTEGER) AS depth FROM chain", "")
    + """
SELECT ancestor AS manager, count(*) FILTER (WHERE depth = 1) AS direct_reports,
       count(*) AS total_reports
FROM chain GROUP BY ancestor
"""
)

MANAGEMENT_CYCLES_SQL = (
    ORG_CHART_SQL.replace("SELECT username, ancestor, CAST(depth AS INTEGER) AS depth FROM chain", "")
    + """
SELECT c.username, CAST(c.depth + 1 AS INTEGER) AS cycle_length
FROM chain c JOIN account_mirror m ON m.username = c.ancestor AND m.manager = c.username
UNION ALL
SELECT username, 1 FROM account_mirror WHERE manager = username
"""
)

REPORTING_DEPTH_BY_DEPARTMENT_SQL = (
    ORG_CHART_SQL.replace("SELECT username, ancestor, CAST(depth AS INTEGER) AS depth FROM chain", "")
    + """
, depths AS (SELECT username, count(*) AS d FROM chain GROUP BY username)
SELECT department, count(*) AS n, CAST(max(coalesce(d, 0)) AS INTEGER) AS max_depth,
       avg(coalesce(d, 0)) AS avg_depth
FROM account_mirror a LEFT JOIN depths USING (username)
WHERE a.is_deleted = false GROUP BY department
"""
)

WORKLOAD_BY_ORGANISATION_SQL = (
    ORG_CHART_SQL.replace("SELECT username, ancestor, CAST(depth AS INTEGER) AS depth FROM chain", "")
    + """
, members AS (SELECT ancestor AS manager, username FROM chain UNION SELECT ancestor, ancestor FROM chain)
SELECT manager, count(i.id) AS open_issues,
       count(*) FILTER (WHERE i.duedate < TIMESTAMP '2026-12-31') AS overdue
FROM members m LEFT JOIN jiraissue i ON i.assignee = m.username AND i.resolution IS NULL
GROUP BY manager
"""
)
