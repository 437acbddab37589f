"""Token totals of a changing corpus.

The totals are sums of signed changes: a document that comes adds its count, one that goes
takes it away, and a revised one does both. Each batch of changes is summed and stored once
under its id, so that committing it again after a failure changes nothing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rostersync.llm.text import documents
from rostersync.llm.tokens import VOCABULARY, encoding, token_ids
from rostersync.sources.store import new_job_dir, read_once, write_once

GROUP = ["source", "lang", "tokenizer"]
#: Documents of so many tokens are long.
LONG_TOKENS = 1_000
_TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def token_count(text: Column, tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY) -> Column:
    """The number of tokens in a text; 0 for NULL."""

    def count(texts: pd.Series) -> pd.Series:
        coder = encoding(tokenizer_dir, vocabulary)
        return pd.Series([len(token_ids(t, coder)) for t in texts], dtype="int64")

    return pandas_udf(count, "long")(text)


def changes(after: DataFrame | None = None, before: DataFrame | None = None) -> DataFrame:
    """The signed changes from one state of some documents to another.

    Both have ``source``, ``lang``, ``tokenizer`` and ``n_tokens``, one row per document. Inserts have no
    state before, deletes none after; for revised documents give both.
    """
    signed = [
        state.select(*GROUP, "n_tokens", F.lit(sign).alias("sign"))
        for state, sign in ((after, 1), (before, -1))
        if state is not None
    ]
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


class TokenTotals:
    """Totals by source, language and tokenizer version, kept in ``folder``.

    A NULL source or language is a group of its own; a NULL count is 0.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.batches = f"{folder.rstrip('/')}/batches"

    def commit(self, batch_id: str, changed: DataFrame) -> bool:
        """Add a batch of ``changes``. False, and no effect, if the id was committed before."""
        tokens = F.coalesce("n_tokens", F.lit(0)) * F.col("sign")
        delta = changed.groupBy(*GROUP).agg(F.sum("sign").alias("n_docs"), F.sum(tokens).alias("n_tokens"))
        return write_once(delta, f"{self.batches}/{batch_id}")

    def read(self) -> DataFrame:
        """The totals after all batches; groups without documents are left out."""
        deltas = read_once(self.spark, self.batches, _TOTALS)
        totals = deltas.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return totals.where((F.col("n_docs") != 0) | (F.col("n_tokens") != 0))


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals over every document of the corpus.

    The documents arrive before their language is known and are then revised. Long ones are
    withdrawn and come back. The totals are those of the table as it stands.
    """
    totals = TokenTotals(spark, new_job_dir(spark, "token-totals"))
    counted = (
        documents(spark, data_dir)
        .select("source", "lang", F.lit(VOCABULARY).alias("tokenizer"), token_count(F.col("text")).alias("n_tokens"))
        .checkpoint()
    )
    arrived = counted.withColumn("lang", F.lit(None).cast("string"))
    long = counted.where(F.col("n_tokens") >= LONG_TOKENS)
    totals.commit("arrivals", changes(after=arrived))
    totals.commit("languages", changes(after=counted, before=arrived))
    totals.commit("withdrawals", changes(before=long))
    totals.commit("returns", changes(after=long))
    return totals.read()
