"""Shared training utilities: the holdout split, tokenization, model persistence and evaluation."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame

from hireloom.functions.sql import literal, select_columns
from hireloom.session import materialize

log = logging.getLogger(__name__)

# Hold out about a fifth of the rows, hashing only the id so that the split stays stable as a table grows.
IS_HELD_OUT = "left(sha2(id, 256), 1) IN ('0', '1', '2')"
# Sample weight of a model's prior, which determines predictions only when there are no labelled rows.
PRIOR_WEIGHT = 1e-6


@dataclass(frozen=True)
class TrainingResult:
    """Predictions for all rows, and evaluation metrics on the labelled held-out rows."""

    predictions: DataFrame
    quality: dict[str, float | None]


def words(text: str) -> str:
    """Tokenize text into lowercase words; ``+`` and ``#`` count as letters, as in C++ and C#."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), {literal(r'[\p{L}\p{N}+#]+')}, 0)"


def tokenize_fields(text_column: str, *columns: str) -> str:
    """Return the distinct tokens of ``text_column``, plus those of ``columns`` prefixed with their column name."""
    prefixed_tokens = [
        f"transform(array_distinct({words(column)}), word -> '{column}:' || word)"
        for column in columns
    ]
    return f"concat(array_distinct({words(text_column)}), {', '.join(prefixed_tokens)})"


def save_and_reload[M: Model](model: M, path: str) -> M:
    """Save a model to a new path and reload it, so that predictions come from the persisted model."""
    model.save(path)
    return type(model).load(path)


def evaluate_predictions(
    name: str, predictions: DataFrame, label_column: str, **metric_exprs: str
) -> TrainingResult:
    """Compute ``metric_exprs`` over the labelled held-out predictions and log the results."""
    materialized = materialize(predictions)
    holdout_df = materialized.filter(f"held_out AND {label_column} IS NOT NULL")
    metrics = (
        select_columns(holdout_df, held_out_rows="count(*)", **metric_exprs)
        .first()
        .asDict()
    )
    log.info("%s: %s", name, metrics)
    return TrainingResult(materialized, metrics)
