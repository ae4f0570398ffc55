"""Mine collocations: phrases whose words occur together far more often than separately."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covercast.llm.phrase_counting import DynamicPhraseCounter
from covercast.llm.tasks import store, to_utf8
from covercast.operators.joins import join_dimension

UNKNOWN_LANGUAGE = "und"

_SCORE_SCALE = 1_000_000
# Pre-rank each language's phrases in this many hash partitions so no single task sorts them all.
_RANKING_PARTITIONS = 256


@dataclass(frozen=True)
class CollocationRanker:
    """Ranks the frequent multi-word phrases found by ``counting``.

    A phrase with frequency a, split into parts with frequencies l and r, scores
    ``floor(10**6 * a * a / (l * r))`` in exact integer arithmetic. The lowest-scoring split is
    used, with ties going to the earliest. A phrase is dropped as a fragment if a longer frequent
    phrase containing it accounts for at least ``fragment_percent`` percent of its occurrences.
    """

    counting: DynamicPhraseCounter = DynamicPhraseCounter()
    fragment_percent: int = 50
    top: int = 2000

    def mine(
        self, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> DataFrame:
        """Return the ``top`` highest-scoring phrases per language.

        The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
        ``score``, where ``n`` is the language's total word count. Ranks start at 1, with ties
        broken by descending frequency, then byte order. Words are delimited by spaces and tabs,
        and phrases never span punctuation or line breaks.

        Null text is treated as empty and a null language as ``und``. Text is never truncated, and
        duplicate rows are all counted. Other columns are ignored. Empty input gives empty output.
        """
        language = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE))
        docs = docs.select(language, to_utf8(text_col)).toDF("lang", "text")
        phrases_df = self.counting.frequent_phrases(docs)
        phrases_df = phrases_df.withColumn("phrase", F.col("phrase").cast("string"))
        candidates_df = phrases_df.where("length >= 2").withColumnRenamed("count", "a")
        filtered_df = store(self._without_fragments(candidates_df), "phrases")
        scored_df = _find_weakest_splits(filtered_df, phrases_df)
        local_top_df = self._best(
            scored_df, "lang", F.pmod(F.xxhash64("phrase"), _RANKING_PARTITIONS)
        )
        totals_df = phrases_df.where("length = 0").select(
            "lang", F.col("count").alias("n")
        )
        ranked_df = self._best(local_top_df, "lang").join(totals_df, "lang")
        return ranked_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

    def _without_fragments(self, candidates_df: DataFrame) -> DataFrame:
        """Drop candidates that are fragments of longer phrases.

        A phrase is never more frequent than its subphrases, so checking one-word extensions is
        sufficient.
        """
        subphrases = F.array(_slice_phrase("length - 1"), _slice_phrase("1 - length"))
        extension_counts_df = (
            candidates_df.where("length > 2")
            .select("lang", F.explode(subphrases).alias("phrase"), "a")
            .groupBy("lang", "phrase")
            .agg(F.max("a").alias("around"))
        )
        is_fragment = 100 * F.col("around") >= self.fragment_percent * F.col("a")
        joined_df = candidates_df.join(extension_counts_df, ["lang", "phrase"], "left")
        return joined_df.where(~is_fragment.eqNullSafe(True)).drop("around")

    def _best(self, scored_df: DataFrame, *group_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        ranked_df = scored_df.withColumn(
            "rank", F.row_number().over(window).cast("long")
        )
        return ranked_df.where(F.col("rank") <= self.top)


def _slice_phrase(count_expr: str) -> Column:
    """Return the first ``count_expr`` words of ``phrase``, or the last if the count is negative."""
    return F.expr(f"substring_index(phrase, ' ', {count_expr})")


def _find_weakest_splits(candidates_df: DataFrame, phrases_df: DataFrame) -> DataFrame:
    splits_df = candidates_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))
    )
    for side, count_expr in (("l", "cut"), ("r", "cut - length")):
        counts_df = phrases_df.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(side)
        )
        parts_df = splits_df.withColumn("part", _slice_phrase(count_expr))
        splits_df = store(
            join_dimension(parts_df, counts_df, ["lang", "part"]).drop("part"), "cuts"
        )
    a, left, right = (F.col(name).cast("decimal(19)") for name in "alr")
    score = F.call_function("div", a * a * _SCORE_SCALE, left * right).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    group_cols = ["lang", "phrase", "a"]
    return (
        splits_df.groupBy(group_cols)
        .agg(weakest_split)
        .select(*group_cols, "weakest.*")
    )
