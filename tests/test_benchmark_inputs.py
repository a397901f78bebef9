"""What each model of the two-stage benchmark is fitted on, and that every frozen model is compared."""

import datetime as dt

import numpy as np
import pytest

from exceedance.plans import benchmarks as B

VIEWS = "full array<double>, pca array<double>, angular array<double>, quantile_angles array<double>"
MODELS = "station_id long, model_id string, model_family string, feature_group string, angular_scaler string, feature_map string, reps int, entanglement string"
FULL, PCA, RANGED, RANKED = [float(i) for i in range(8)], [1.0, 2.0, 3.0, 4.0], [0.1, 0.2, 0.3, 0.4], [1.1, 1.2, 1.3, 1.4]


def test_every_frozen_model_is_refitted_and_compared(spark, sf001):
    got = B.two_stage_benchmark(spark, sf001, replicates=20).toPandas()
    frozen = {r[0] for r in spark.read.parquet(f"{sf001}/selection_runs.parquet").select("model_id").distinct().collect()}
    assert set(got.model_id) == frozen | {"prior"} and any(m.startswith("fidelity") for m in frozen)
    assert set(got.seeds) == {5} and set(got.train_size) == {200, 500}
    kernel = got[got.model_id.str.startswith("fidelity")]
    assert set(kernel.baseline) == {"prior", "logistic_full"} and kernel.verdict.notna().all()
    assert kernel.ap_mean.between(0, 1).all()
    assert kernel.ap_mean.nunique() >= kernel.model_id.nunique() > 1  # each setting has its own kernel
    # one score for all rows ranks nothing, so its AP is the same for every seed
    prior = got[(got.model_id == "prior") & got.ap_mean.notna()]  # a station without test positives has no AP
    assert len(prior) and (prior.ap_std.abs() < 1e-12).all()
