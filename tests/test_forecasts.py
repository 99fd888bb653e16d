"""Forecasts one year ahead against NumPy's least squares on the training matrix."""

from __future__ import annotations

import numpy as np
import pytest

from panelspark.plans.forecast_reports import forecast_gdp, forecast_gdp_errors
from panelspark.plans.model_reports import GDP_SPEC, training_feature_table


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_forecasts_equal_least_squares_on_earlier_years(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    table = training_feature_table(spark, data_dir).toPandas()
    rows = {(r.country_id, r.year): r for r in table.itertuples()}
    x = {k: np.array([1.0, *(getattr(r, c) for c in GDP_SPEC.feature_order)]) for k, r in rows.items()}
    latest, want = table.year.max(), {}
    for year in range(latest - 4, latest + 2):
        pairs = [(x[c, t], rows[c, t + 1].gdp) for c, t in rows if t + 1 < year and (c, t + 1) in rows]
        a, y = (np.array(side) for side in zip(*pairs))
        size = np.abs(a).max(0) + (np.abs(a).max(0) == 0)
        weights = np.linalg.lstsq(a / size, y, rcond=None)[0] / size
        for c, t in rows:
            if t == year - 1:
                after = rows.get((c, year))
                want[c, year] = (x[c, t] @ weights, after.gdp if after else None, rows[c, t].gdp)
    found = {(r.country_id, r.year): (r.forecast, r.actual_gdp, r.previous_gdp) for r in forecast_gdp(spark, data_dir).collect()}
    assert found.keys() == want.keys()
    for key, (forecast, *known) in want.items():
        assert found[key][0] == pytest.approx(forecast, rel=1e-6) and list(found[key][1:]) == known

    errors = {r.year: r for r in forecast_gdp_errors(spark, data_dir).collect()}
    assert sorted(errors) == list(range(latest - 4, latest + 1))
    last = np.array([v for (c, t), v in want.items() if t == latest and v[1] is not None])
    assert errors[latest].rmse == pytest.approx(np.sqrt(np.mean((last[:, 0] - last[:, 1]) ** 2)), rel=1e-5)
    assert errors[latest].naive_rmse == pytest.approx(np.sqrt(np.mean((last[:, 2] - last[:, 1]) ** 2)))
