"""Score text quality using only positive labels.

Features come solely from a document's full text: text statistics and the rarity of its trigrams in
the corpus. Null text is treated as empty, text without words scores 0, and identical texts get
identical scores. Null, duplicate or unknown trusted ids have no effect. If there are no trusted
documents, every score is 0.5. Empty input produces an empty result.
"""

from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.llm.positive_unlabelled import LogisticModel, PositiveUnlabelledLearner
from covercast.llm.rare_trigrams import rare_share, compute_trigram_rarity
from covercast.llm.tasks import apply_in_slices, share, store, to_utf8
from covercast.llm.text_statistics import COUNTS_SCHEMA, count_texts, text_rates

# Favour recall: dropping a good document is considered worse than keeping a bad one.
THRESHOLD = 0.3
_SMOOTHING = 5


def quality_features(metrics: Column) -> list[Column]:
    """Build the feature columns. Square roots stop outliers from dominating the weights."""
    rates = [*text_rates(metrics["counts"], _SMOOTHING).values(), metrics["rare_share"]]
    return [F.sqrt(rate) for rate in rates]


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    learner: PositiveUnlabelledLearner = PositiveUnlabelledLearner(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id and a ``score`` from 0 to 1 for each input row. Other columns are ignored.

    ``trusted_ids`` identifies known high-quality documents, which serve as the positives. All of
    ``docs`` serves as the unlabelled set.
    """
    metrics_df = store(
        docs.select(id_column, _text_metrics(docs, text)).toDF("id", "measures"),
        "counts",
    )
    model = _fit(metrics_df, trusted_ids.select(id_column), learner)
    return metrics_df.select(
        F.col("id").alias(id_column), _quality_score(model).alias("score")
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    threshold: float = THRESHOLD,
    learner: PositiveUnlabelledLearner = PositiveUnlabelledLearner(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged.

    The text is read a second time for scoring to avoid shuffling it.
    """
    metrics = _text_metrics(docs, text)
    metrics_df = docs.select(id_column, metrics).toDF("id", "measures")
    model = _fit(metrics_df, trusted_ids.select(id_column), learner)
    docs_with_metrics = docs.select(F.struct("*"), metrics).toDF("row", "measures")
    return docs_with_metrics.where(_quality_score(model) >= threshold).select("row.*")


def _text_metrics(docs: DataFrame, text: str) -> Column:
    rarity = share(docs.sparkSession, compute_trigram_rarity(docs, text))
    result_type = f"struct<counts: {COUNTS_SCHEMA}, rare_share: double>"
    return apply_in_slices(
        partial(_compute_metrics_batch, rarity), result_type, to_utf8(text)
    )


def _compute_metrics_batch(rarity: Broadcast, texts: list[bytes]) -> pa.StructArray:
    rare_shares = pa.array(
        [rare_share(rarity.value, text, _SMOOTHING) for text in texts]
    )
    return pa.StructArray.from_arrays(
        [count_texts(texts), rare_shares], ["counts", "rare_share"]
    )


def _fit(
    metrics_df: DataFrame, trusted_ids: DataFrame, learner: PositiveUnlabelledLearner
) -> LogisticModel:
    labels_df = trusted_ids.toDF("id").distinct().withColumn("trusted", F.lit(True))
    train_df = metrics_df.join(store(labels_df, "labels"), "id", "left")
    return learner.fit(train_df, quality_features(F.col("measures")), F.col("trusted"))


def _quality_score(model: LogisticModel) -> Column:
    """Build the score column. Text without words gets 0, as the model detects no defects in it."""
    score = model.score(quality_features(F.col("measures")))
    is_empty = (F.col("measures.counts.n_words") == 0) & F.lit(model.prior is not None)
    return F.when(is_empty, 0.0).otherwise(score)
