"""Fits that grow together, against MLlib's boosted trees fitted one by one."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from lendscope.operators.boosting import BoostedFit, boost_together, value_ranges


@pytest.mark.parametrize("rows_per_block", [100_000, 700])  # in one block, and summed over several
def test_equals_mllib_on_each_part(spark, rows_per_block):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 12, (2000, 4)).astype(float)
    status = (x[:, 0] * x[:, 1] / 40 + x[:, 2] / 9 + rng.normal(size=len(x)) > 2).astype(int)
    rows = pd.DataFrame(x, columns=list("abcd")).assign(status=status, part=np.arange(len(x)) % 2)
    df = spark.createDataFrame(rows)
    weights = (1.0, 2.5)
    got = boost_together(df, list("abcd"), [BoostedFit(0, weights, 32), BoostedFit(1, weights, 32)], trees=6, depth=3,
                         learning_rate=0.3, rows_per_block=rows_per_block).toPandas()
    assert len(got) == len(x)
    data = VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(
        df.selectExpr("*", "if(status = 1, 2.5, 1.0) as weight"))
    for part in (0, 1):
        model = GBTClassifier(labelCol="status", weightCol="weight", maxIter=6, maxDepth=3, stepSize=0.3).fit(
            data.where(f"part != {part}"))
        want = model.transform(data.where(f"part = {part}")).select(
            (2 * vector_to_array("rawPrediction")[1]).alias("score")).toPandas().score
        assert np.allclose(np.sort(got[got.fit == part].score), np.sort(want), atol=1e-6)


def test_rare_and_frequent_values_have_ranges_of_their_own(spark):
    codes, amounts = np.zeros(3000), np.random.default_rng(2).random(3000)
    codes[:5] = 3  # fewer rows than a range holds
    amounts[1000:2000] = 0.5
    df = spark.createDataFrame(pd.DataFrame({"code": codes, "amount": amounts}))
    ranges = value_ranges(df, ["code", "amount"], 16)
    assert ranges.edges[0].tolist() == [0.0] and len(ranges.edges[1]) < 16
    number = np.searchsorted(ranges.edges[1], amounts)
    assert (number == number[1000]).sum() == 1000
