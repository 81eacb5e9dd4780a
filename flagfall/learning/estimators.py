"""Helpers to fit, save and apply MLlib models.

Training scans the trips once and aggregates them into weighted rows, which are the only input to MLlib.
Each categorical value, including null, gets its own coefficient. Values unseen in training get none.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    map_from_arrays,
    size,
    when,
)

from flagfall.functions.clock import timestamp_ntz_literal
from flagfall.sources.scratch import materialize, create_scratch_folder, work_folder

TRAINING_END = date(2025, 1, 1)

# Fitting stops when the loss converges within this tolerance. Reaching the iteration limit raises an error.
TOLERANCE = 1e-4
GUARD_ITERATIONS = 10_000


def picked_up_before(day: date) -> Column:
    """Return whether the pickup is before ``day``, or null if the pickup time is missing."""
    return col("pickup_datetime") < timestamp_ntz_literal(day)


def resolve_model_dir(spark: SparkSession, model_dir: str | None) -> str:
    """Return ``model_dir`` or a temporary path. The path must not exist, as saved models are never overwritten."""
    return model_dir or create_scratch_folder(spark, "model") / "model"


@contextmanager
def condensed(
    df: DataFrame, group_cols: Sequence[Column | str], averaged: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield a DataFrame with one row per group: the means of ``averaged`` and the row count as ``weight``.

    Every input row contributes, but the output size depends only on the number of groups.
    The result is only valid inside the ``with`` block.
    """
    means = [avg(name).alias(name) for name in averaged]
    with work_folder(df.sparkSession) as work_dir:
        yield materialize(
            df.groupBy(*group_cols).agg(count("*").alias("weight"), *means), work_dir
        )


def fit_regression(
    weighted_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    model_dir: str,
) -> None:
    """Fit and save a ridge regression for ``label``, using weighted rows from :func:`condensed`."""
    if weighted_df.isEmpty():
        _store(
            [_make_column_transformer("CAST(NULL AS DOUBLE) AS prediction")], model_dir
        )
        return
    estimator = LinearRegression(
        weightCol="weight", regParam=1e-3, standardization=False
    )
    _store(
        _fit_pipeline_stages(estimator, weighted_df, numeric_cols, categorical_cols),
        model_dir,
    )


def predict_regression(df: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``prediction`` column from a saved regression model. It is null if the training set was empty."""
    return PipelineModel.load(model_dir).transform(df)


def fit_classifier(
    train_df: DataFrame, categorical_cols: Sequence[str], model_dir: str
) -> None:
    """Fit and save a logistic regression for a low-cardinality integer ``label``."""
    with condensed(train_df, ["label", *categorical_cols]) as weighted_df:
        class_counts = dict(weighted_df.groupBy("label").agg(F.sum("weight")).collect())
        labels = sorted(class_counts)
        stages = [
            _make_column_transformer(
                f"CAST(array({', '.join(map(str, labels))}) AS ARRAY<BIGINT>) AS labels"
            )
        ]
        if len(labels) > 1:
            indexed = weighted_df.withColumn(
                "label", array_position(lit(labels), col("label")) - 1.0
            )
            # This L2 penalty is a standard normal prior on each coefficient; its effect shrinks with more data.
            estimator = LogisticRegression(
                weightCol="weight",
                regParam=1 / sum(class_counts.values()),
                standardization=False,
            )
            stages += _fit_pipeline_stages(estimator, indexed, [], categorical_cols)
        _store(stages, model_dir)


def predict_class(df: DataFrame, model_dir: str) -> DataFrame:
    """Apply a saved classifier, adding ``chances`` (training label to probability) and ``likeliest`` (predicted label).

    Both are null if the training set was empty.
    """
    scored = PipelineModel.load(model_dir).transform(df)
    labels = when(size("labels") > 0, col("labels"))
    probabilities = (
        vector_to_array(col("probability"))
        if "probability" in scored.columns
        else array(lit(1.0))
    )
    label_index = (
        col("prediction").cast("int") if "prediction" in scored.columns else lit(0)
    )
    return scored.select(
        *df.columns,
        map_from_arrays(labels, probabilities).alias("chances"),
        get(labels, label_index).alias("likeliest"),
    )


def _fit_pipeline_stages(
    estimator: LinearRegression | LogisticRegression,
    weighted_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> list:
    """Fit the feature encoders and the estimator and return the fitted stages. Raise if the fit does not converge."""
    string_cols, index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("text", "code", "flags")
    )
    stages = [
        _make_column_transformer(
            ", ".join(
                f"coalesce(CAST({name} AS STRING), 'null') AS {name}_text"
                for name in categorical_cols
            )
        ),
        StringIndexer(
            inputCols=string_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"),
        estimator.setTol(TOLERANCE).setMaxIter(GUARD_ITERATIONS),
    ]
    fitted_stages = Pipeline(stages=stages).fit(weighted_df).stages
    if fitted_stages[-1].summary.totalIterations >= GUARD_ITERATIONS:
        raise ArithmeticError(
            f"the fit has not converged after {GUARD_ITERATIONS} iterations"
        )
    return fitted_stages


def _make_column_transformer(select_expr: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {select_expr} FROM __THIS__")


def _store(stages: list, model_dir: str) -> None:
    PipelineModel(stages).save(model_dir)
