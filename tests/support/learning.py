"""Reference preprocessing and logistic regression in pandas and NumPy, used to validate the Spark versions."""

import statistics

import numpy as np
import pandas as pd


def stage_of(tenure: float) -> str | None:
    if pd.isna(tenure):
        return None
    upper_bounds = {"新用户": 0, "0-6个月": 6, "7-12个月": 12, "13-24个月": 24}
    return next(
        (stage for stage, bound in upper_bounds.items() if 0 <= tenure <= bound),
        "24个月以上",
    )


def read_snapshot(data_dir: str) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{data_dir}/customer_snapshot.parquet")
        .set_index("customer_id")
        .sort_index()
    )


def _build_features(customers: pd.DataFrame) -> pd.DataFrame:
    is_mobile = (customers.preferred_login_device == "Mobile Phone").astype(float)
    return customers.drop(columns="churn").assign(
        tenure_group=customers.tenure.map(stage_of), is_mobile_login=is_mobile
    )


def matrix(customers: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    """Build the feature matrix for `customers`, with imputation, scaling and one-hot encoding fitted on `train`."""
    features = _build_features(customers)
    train_features = _build_features(train)
    columns = {}
    for name in train_features.select_dtypes("number"):
        imputed = train_features[name].fillna(train_features[name].median())
        columns[f"num__{name}"] = (
            features[name].fillna(train_features[name].median()) - imputed.mean()
        ) / (imputed.std(ddof=0) or 1)
    for name in train_features.select_dtypes(exclude="number"):
        # Use plain Python because pandas and NumPy treat NUL as a string terminator.
        values = train_features[name].dropna().tolist()
        mode = min(statistics.multimode(values))
        for category in sorted(set(values)):
            indicators = [
                float((mode if value is None else value) == category)
                for value in features[name]
            ]
            columns[f"cat__{name}_{category}"] = pd.Series(indicators, features.index)
    return pd.DataFrame(columns)


def balanced_weights(labels: pd.Series) -> pd.Series:
    return len(labels) / (2 * labels.map(labels.value_counts()))


def compute_margins(features: pd.DataFrame, coefficients: pd.Series) -> pd.Series:
    return features @ coefficients[features.columns] + coefficients["intercept"]


def objective(
    features: pd.DataFrame, labels: pd.Series, coefficients: pd.Series
) -> float:
    losses = np.logaddexp(0, compute_margins(features, coefficients) * (1 - 2 * labels))
    return (balanced_weights(labels) * losses).sum() + (
        coefficients.drop("intercept") ** 2
    ).sum() / 2


def fit_coefficients(features: pd.DataFrame, labels: pd.Series) -> pd.Series:
    """Find the coefficients that minimize `objective` using Newton's method."""
    design_matrix = features.assign(intercept=1.0)
    weights = balanced_weights(labels).to_numpy()
    x = design_matrix.to_numpy()
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (weights * (p - labels.to_numpy())) + penalty @ beta
        beta -= np.linalg.solve((x.T * (weights * p * (1 - p))) @ x + penalty, gradient)
    return pd.Series(beta, design_matrix.columns)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
