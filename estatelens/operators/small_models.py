"""Least squares for short series, fitted inside one task per segment.

A yearly price series holds at most a few dozen rows. Fitting thousands of
them as separate distributed jobs would be dominated by scheduling, so the
segment fits run inside ``applyInPandas``: Spark shuffles the rows of each
segment to one task, which solves them there.
"""

from __future__ import annotations

import numpy as np

#: 97.5 % quantiles of Student's t for 1, 2, ... 33 degrees of freedom.
T_975 = (12.706204736, 4.302652730, 3.182446305, 2.776445105, 2.570581836, 2.446911851,
         2.364624252, 2.306004135, 2.262157163, 2.228138852, 2.200985160, 2.178812830,
         2.160368656, 2.144786688, 2.131449546, 2.119905299, 2.109815578, 2.100922040,
         2.093024054, 2.085963447, 2.079613845, 2.073873068, 2.068657610, 2.063898562,
         2.059538553, 2.055529439, 2.051830516, 2.048407142, 2.045229642, 2.042272456,
         2.039513446, 2.036933343, 2.034515297)
NORMAL_975 = 1.959963985


def t_975(dof: int) -> float:
    """97.5 % quantile of Student's t. Beyond the table it is interpolated
    towards the normal one, which is right to three digits."""
    if dof <= len(T_975):
        return T_975[dof - 1]
    return NORMAL_975 + (T_975[-1] - NORMAL_975) * len(T_975) / dof


def min_norm_least_squares(x: np.ndarray, y: np.ndarray, rcond: float = 1e-10
                           ) -> tuple[float, np.ndarray, int]:
    """(intercept, raw coefficients, rank) of y ~ 1 + x, without a penalty.
    Collinear designs get the minimum-norm solution on standardised columns,
    expressed back on the raw scale."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    mean = x.mean(axis=0)
    scale = x.std(axis=0)
    live = scale > 0
    z = np.zeros_like(x)
    z[:, live] = (x[:, live] - mean[live]) / scale[live]
    y_mean = y.mean()
    w, _, rank, _ = np.linalg.lstsq(z, y - y_mean, rcond=rcond)
    coef = np.zeros(x.shape[1])
    coef[live] = w[live] / scale[live]
    intercept = y_mean - float(coef @ mean)
    return intercept, coef, int(rank)


class LinearModel:
    def fit(self, x, y):
        self.intercept_, self.coef_, self.rank_ = min_norm_least_squares(x, y)
        return self

    def predict(self, x):
        return self.intercept_ + np.asarray(x, dtype=float) @ self.coef_
