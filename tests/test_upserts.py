import pytest

from oracle import assert_same
from sentimill.jobs import upserts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_corpus_upsert(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(upserts.corpus_upsert(spark, data_dir), upserts.CORPUS_UPSERT_SQL, data_dir)


def test_incremental_featurize(spark, sf001):
    assert_same(upserts.incremental_featurize(spark, sf001), upserts.INCREMENTAL_FEATURIZE_SQL, sf001)
