"""Fill in missing check types (检核类型) of rules from their SQL and notes.

A rule's check type says what its SQL tests (completeness, uniqueness,
timeliness, ...). Many banners leave it out. This learns it from the rules
that have it, with a Spark ML pipeline that runs on the executors: the
tokens of the rule's standalone SQL, name and note are hashed into a sparse
term-frequency vector, weighted by inverse document frequency, and fed to a
complement naive Bayes model, which suits types of uneven size and needs only
one pass over the rules.

Every rule gets a prediction, also those with a check type. The rules are
dealt into folds, and each fold is predicted by a model of the others' rules,
so a rule's own check type plays no part and the known ones show how good the
filling is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebook.operators.extract import _attr, explode_rules
from rulebook.operators.similarity import sql_tokens
from rulebook.settings import DEFAULT_FORMAT, ScriptFormat

#: Folds the rules are dealt into.
FOLDS = 3
#: Most check types a model tells apart, the commonest first. Banners are free text, and the model grows with its types.
MOST_TYPES = 50


def labelled_rules(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Per rule: tokens of SQL, name and note, and the check type as written (null if absent or empty)."""
    rules = explode_rules(parsed).select("script_id", "rule_seq", "rule_sql", "attrs")
    notes = [F.coalesce(_attr(F.col("attrs"), key), F.lit("")) for key in (fmt.note_key, fmt.name_key)]
    check_type = _attr(F.col("attrs"), fmt.check_type_key)
    return rules.select(
        "script_id",
        "rule_seq",
        sql_tokens(F.concat_ws(" ", F.col("rule_sql"), *notes)).alias("tokens"),
        F.when(check_type != "", check_type).alias("check_type"),
    )


def fold_of(folds: int, seed: int = 11) -> Column:
    """A rule's fold, fixed whatever the partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("script_id"), F.col("rule_seq")), F.lit(folds))


def check_type_pipeline(features: int = 1 << 14) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="check_type", outputCol="label"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            NaiveBayes(modelType="complement"),
        ]
    )


def common_types(rules: DataFrame, most: int) -> list[str]:
    """The ``most`` commonest check types, ties to the smaller name."""
    counts = rules.where(F.col("check_type").isNotNull()).groupBy("check_type").count()
    return [r["check_type"] for r in counts.orderBy(F.desc("count"), "check_type").limit(most).collect()]


def with_prediction(rules: DataFrame, known: DataFrame, otherwise: str | None) -> DataFrame:
    """Add ``predicted``, learned from ``known``; ``otherwise`` where that holds no check type."""
    types = common_types(known, MOST_TYPES)
    if len(types) < 2:
        return rules.withColumn("predicted", F.lit(types[0] if types else otherwise).cast("string"))
    model = check_type_pipeline().fit(known.where(F.col("check_type").isin(types)))
    indexer, *later = model.stages
    for stage in [*later, IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labelsArray[0])]:
        rules = stage.transform(rules)
    return rules


def predict_check_type(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """``script_id, rule_seq, check_type, predicted`` of every rule.

    ``predicted`` is one of the check types present, spelled as there; it is
    null only if no rule has one.
    """
    rules = labelled_rules(parsed, fmt).withColumn("fold", fold_of(FOLDS)).checkpoint()
    otherwise = next(iter(common_types(rules, 1)), None)
    parts = [with_prediction(rules.where(F.col("fold") == k), rules.where(F.col("fold") != k), otherwise) for k in range(FOLDS)]
    return reduce(DataFrame.unionAll, [part.select("script_id", "rule_seq", "check_type", "predicted") for part in parts])
