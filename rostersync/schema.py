"""Declared layouts of the directory feed, the account mirror and the stats table.

Nothing here is inferred from data: entries are read with ``ENTRY_SCHEMA`` and
every mirror version is conformed to ``MIRROR_SCHEMA`` before it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 24 directory attributes read from each exported entry, in export order.
ENTRY_ATTRIBUTES = [
    "sAMAccountName",
    "distinguishedName",
    "manager",
    "mail",
    "name",
    "givenName",
    "title",
    "department",
    "company",
    "c",
    "l",
    "st",
    "streetAddress",
    "postalCode",
    "telephoneNumber",
    "mobile",
    "facsimileTelephoneNumber",
    "sAMAccountType",
    "extensionAttribute14",
    "extensionAttribute15",
    "extensionAttribute3",
    "userAccountControl",
    "whenCreated",
    "whenChanged",
]

# Columns that describe the export batch an entry arrived in.
BATCH_COLUMNS = [
    ("entry_key", T.StringType()),
    ("batch_id", T.LongType()),
    ("batch_kind", T.StringType()),
    ("exported_at", T.TimestampType()),
]

ENTRY_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in BATCH_COLUMNS]
    + [T.StructField(a, T.StringType(), True) for a in ENTRY_ATTRIBUTES]
)

# Export layout where the attributes travel as one name -> value map.
MAP_ENTRY_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in BATCH_COLUMNS]
    + [T.StructField("attributes", T.MapType(T.StringType(), T.StringType()), True)]
)

# Directory attribute -> mirror column, for the attributes copied as text.
ATTRIBUTE_COLUMNS = {
    "mail": "mail",
    "title": "title",
    "manager": "managerdn",
    "c": "country",
    "l": "locale",
    "st": "state",
    "distinguishedName": "distinguishedname",
    "postalCode": "postalcode",
    "telephoneNumber": "phone",
    "givenName": "givenname",
    "facsimileTelephoneNumber": "fax",
    "department": "department",
    "company": "company",
    "streetAddress": "streetaddress",
    "sAMAccountType": "samaccounttype",
    "mobile": "mobile",
    "extensionAttribute14": "vp",
    "extensionAttribute15": "region",
    "extensionAttribute3": "office",
    "name": "name",
}

# Directory time attributes -> mirror date columns.
TIME_COLUMNS = {"whenCreated": "created", "whenChanged": "changed"}

# The account mirror, 35 columns in table order.
MIRROR_SCHEMA = T.StructType(
    [
        T.StructField("username", T.StringType(), False),
        T.StructField("mail", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("managerdn", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("distinguishedname", T.StringType()),
        T.StructField("postalcode", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("created", T.DateType()),
        T.StructField("changed", T.DateType()),
        T.StructField("givenname", T.StringType()),
        T.StructField("fax", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("streetaddress", T.StringType()),
        T.StructField("objectguid", T.StringType()),
        T.StructField("samaccounttype", T.StringType()),
        T.StructField("mobile", T.StringType()),
        T.StructField("samaccountname", T.StringType()),
        T.StructField("has_gravatar", T.BooleanType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("gravatar_check_date", T.DateType()),
        T.StructField("info", T.StringType()),
        T.StructField("vp", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("office", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("name", T.StringType()),
        T.StructField("useraccountcontrol", T.LongType()),
        T.StructField("counter", T.LongType(), False),
        T.StructField("guid", T.StringType()),
        T.StructField("deleted", T.DateType()),
    ]
)
MIRROR_COLUMNS = [f.name for f in MIRROR_SCHEMA.fields]

# Defaults the mirror table declares for columns a new row leaves out.
MIRROR_DEFAULTS = {"counter": 0, "is_deleted": False}

# Mirror columns an entry fills: the renamed text attributes, the two dates and the mask.
MAPPED_COLUMNS = [
    c for c in MIRROR_COLUMNS if c in set(ATTRIBUTE_COLUMNS.values()) | set(TIME_COLUMNS.values())
] + ["useraccountcontrol"]

# Tracker metrics that the daily stats job stores unless told otherwise, alphabetical.
STATS_METRICS = [
    "attachments",
    "attachments_gb",
    "issues",
    "issuetypes",
    "projects",
    "statuses",
    "users",
    "users_active",
]


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Select exactly the declared columns, cast to their types, filling absent ones.

    A column missing from ``df`` becomes its default (or NULL); a NULL in a column
    that has a default is left alone, as a stored NULL is a value in its own right.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty_mirror(spark: SparkSession) -> DataFrame:
    """The typed, empty account mirror a first load starts from."""
    return spark.createDataFrame([], MIRROR_SCHEMA)


def key_violations(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Keys that occur more than once or are NULL, with their row counts.

    A check to run before writing a keyed table: an empty result means the key holds.
    """
    keys = [key] if isinstance(key, str) else list(key)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | null_key)
    )


MIRROR_KEY_VIOLATIONS_SQL = """
SELECT username, count(*) AS n FROM account_mirror GROUP BY username HAVING count(*) > 1 OR username IS NULL
"""
