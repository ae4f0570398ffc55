"""Batch inference with any Python model that returns one prediction per sample."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Takes an array of shape (samples, time steps, features) and returns one prediction per sample.
BatchModel = Callable[[np.ndarray], np.ndarray]
ModelLoader = Callable[[], BatchModel]


def score_batches(
    flat_features: Column,
    load_model: ModelLoader,
    shape: tuple[int, int],
    batch_size: int = 10_000,
) -> Column:
    """Score each row from a column containing its sample as a flattened array.

    ``load_model`` runs once per task, so it can open a large model file on the executor. ``shape``
    is a sample's (time steps, features). The model gets at most ``batch_size`` samples per call.
    """
    return score_batches_multi_model(flat_features, [load_model], shape, batch_size)[0]


def score_batches_multi_model(
    flat_features: Column,
    loaders: Sequence[ModelLoader],
    shape: tuple[int, int],
    batch_size: int = 10_000,
) -> Column:
    """Like :func:`score_batches`, but return an array with one score per model.

    Each sample is transferred to Python only once, and all models in a task share one worker.
    """

    @F.arrow_udf("array<double>")
    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = [load_model() for load_model in loaders]
        for array in arrays:
            samples = (
                array.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(array), *shape)
            )
            scores = np.empty((len(samples), len(models)))
            for start in range(0, len(samples), batch_size):
                batch = slice(start, start + batch_size)
                for model_index, model in enumerate(models):
                    scores[batch, model_index] = np.ravel(model(samples[batch]))
            offsets = len(models) * np.arange(len(samples) + 1, dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, scores.ravel())

    return score(flat_features)


def forecast_recursively(
    df: DataFrame,
    load_model: ModelLoader,
    features: Sequence[str],
    value_col: str,
    entity_col: str,
    order_by: Sequence[str],
    n_in: int = 1,
) -> DataFrame:
    """Fill each null in ``value_col`` with a prediction from the preceding ``n_in`` rows.

    For each of those rows, oldest first, the model receives its ``features`` followed by its value,
    which may itself be a prediction. Shorter histories are padded by repeating the entity's first
    row. A value stays null if there is no previous row or the previous value is still null. The
    feature columns are dropped from the result.

    Ordering the rows takes one shuffle, regardless of the forecast horizon. Rows are then streamed
    in Arrow batches, with each step vectorised across entities. Only the last ``n_in`` rows are
    carried over between batches, so an entity's full history never has to fit in memory.
    """
    if n_in < 1:
        raise ValueError(f"n_in must be at least 1, not {n_in}")
    input_cols = [*features, value_col]

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = load_model()
        history = np.full((n_in, len(input_cols)), np.nan)
        for batch in batches:
            columns = [
                batch[name].to_numpy(zero_copy_only=False) for name in input_cols
            ]
            rows = np.vstack([history, np.column_stack(columns)])
            step_index = batch["_earlier"].to_numpy()
            needs_prediction = np.isnan(rows[n_in:, -1]) & (step_index > 0)
            for step in np.unique(step_index[needs_prediction]):
                target_indices = n_in + np.flatnonzero(
                    needs_prediction & (step_index == step)
                )
                target_indices = target_indices[~np.isnan(rows[target_indices - 1, -1])]
                if target_indices.size:
                    lags = np.minimum(np.arange(n_in, 0, -1), step)
                    rows[target_indices, -1] = np.ravel(
                        model(rows[target_indices[:, None] - lags])
                    )
            history = rows[-n_in:]
            filled_values = pa.array(rows[n_in:, -1], from_pandas=True)
            yield batch.drop_columns([*input_cols, "_earlier"]).append_column(
                value_col, filled_values
            )

    step_index = (
        F.row_number().over(Window.partitionBy(entity_col).orderBy(*order_by)) - 1
    )
    sorted_df = df.withColumn("_earlier", step_index).sortWithinPartitions(
        entity_col, *order_by
    )
    schema = (
        df.drop(*input_cols).withColumn(value_col, F.lit(None).cast("double")).schema
    )
    return sorted_df.mapInArrow(forecast_partition, schema)
