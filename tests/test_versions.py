"""Versioned folders, and the end-to-end run that goes on from them."""

import pytest
from pyspark.sql import functions as F

from sentimill.operators.corpus import kept_rows
from sentimill.plans.featurize import audit_facts, featurize
from sentimill.sources import tables


def test_run_facts_come_from_the_stored_tokens(spark, sf0001, scratch):
    reviews = tables.reviews(spark, sf0001)
    facts = lambda df: sorted(map(tuple, df.collect()))
    for name, rows in (("some", reviews), ("none_kept", reviews.withColumn("review", F.lit(None).cast("string")))):
        if name == "some":
            stored = featurize(spark, rows, f"{scratch}/{name}", ("hashed_tf",)).audit_path
            assert facts(spark.read.parquet(stored)) == facts(audit_facts(rows))
        else:
            from sentimill.plans.featurize import write_token_table

            assert facts(write_token_table(rows, f"{scratch}/{name}")[1]) == facts(audit_facts(rows))
