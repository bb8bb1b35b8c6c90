import numpy as np
import pytest
from tabstat.plans import student_models as sm


def test_grade_models_beat_the_mean(spark, sf01):
    out = sm.student_final_grade_model(spark, sf01).toPandas().set_index("model")
    assert list(out.index) == ["mean", "ridge", "tree"]
    for m in ("ridge", "tree"):
        assert out.cv_rmse[m] < out.cv_rmse["mean"] and out.test_rmse[m] < out.test_rmse["mean"]
    assert (out.test_mae <= out.test_rmse).all() and out.best_params["mean"] is None
    rows = sm.student_rows(spark, sf01).toPandas()
    assert rows.student_id.is_unique and rows.address.notna().all()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    assert (out.n_test == len(test)).all()
    assert out.test_rmse["mean"] == pytest.approx(np.sqrt(((test.G3 - train.G3.mean()) ** 2).mean()))
