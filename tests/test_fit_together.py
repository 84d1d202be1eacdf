"""Boosted models of the same rows share their steps and stay the models that they are alone."""

from dataclasses import replace

import numpy as np
import pandas as pd

from lendscope.plans import models


def test_boosted_models_grow_together(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame(rng.integers(0, 9, (600, 3)).astype(float), columns=list("abc"))
    rows["id"], rows["split"] = range(len(rows)), "train"
    rows["status"] = (rows.a + rows.b * rows.c / 4 + rng.normal(size=len(rows)) > 8).astype(int)
    split = spark.createDataFrame(rows)
    prep = models.FeaturePrep(None, None, None, {}, features=list("abc"))
    settings, names = replace(models.DEFAULT_SETTINGS, trees=3, depth=2), ("boost_primary", "boost_balanced")
    alone = {name: models.fit_missing(models.TrainedModels(prep, {}, split), (name,), settings)[name] for name in names}

    calls, grow_trees = [], models.grow_trees
    monkeypatch.setattr(models, "grow_trees", lambda *a, **k: calls.append(a) or grow_trees(*a, **k))
    together = models.fit_missing(models.TrainedModels(prep, {}, split), names, settings)
    assert len(calls) == 1 and list(together) == list(names)
    for name in names:
        for one, other in zip(alone[name].trees, together[name].trees, strict=True):
            assert all(np.array_equal(getattr(one, part), getattr(other, part)) for part in ("feature", "threshold", "value", "cover"))
