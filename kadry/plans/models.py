"""Small models learned with Spark aggregations.

* Gender from name parts: a naive Bayes classifier over the endings (1 to 3
  letters) and the whole folded value of surname, first name and patronymic.
  Training is a grouped count per (feature, label); prediction is a join of
  each name part's values with the log-likelihood table, and a sum per employee.
* Feminine surname forms: for every stored pair the rewrite that turns the
  masculine form into the feminine one (drop k letters, append a text) is
  counted per masculine ending of 1 to 4 letters; a new surname takes the most
  frequent rewrite of its longest ending seen often enough.

Both hold out a random 10% of the labelled rows (a hash draw of the row key)
and report the held-out accuracy.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kadry import DEFAULT_SEED
from kadry.functions.draws import draw, keep_with_probability
from kadry.functions.text import clean_part, fold_key
from kadry.operators.joins import broadcast_if_small
from kadry.plans.audits import NAME_PARTS
from kadry.plans.dictionaries import candidate_surnames
from kadry.session import cut_lineage, work_folder
from kadry.sources.tables import distinct_staff, read_table

HOLDOUT = 0.1


def _write_metrics(spark: SparkSession, folder: str, metrics: dict) -> None:
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.mode("errorifexists").text(folder)


# ---------------------------------------------------------------- gender


def name_features(values: DataFrame) -> DataFrame:
    """``values`` (part, value, ...) with each ``feature`` of a name part's value:
    its folded endings and the whole."""
    v = fold_key(clean_part("value"))
    feats = [F.concat("part", F.lit("="), v)]
    for k in (1, 2, 3):
        feats.append(F.when(F.char_length(v) >= k, F.concat("part", F.lit(f"-{k}:"), F.substring(v, -k, k))))
    return values.select("*", F.explode(F.array(*feats)).alias("feature")).where(F.col("feature").isNotNull())


def name_values(staff: DataFrame, *counts: Column) -> DataFrame:
    """(part, value, counts...): the distinct values of the name parts.  They are
    far fewer than staff, so what depends on a value alone is worked out once."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("part"), F.col(c).alias("value")) for c in NAME_PARTS]))
    rows = staff.select("gender", values.alias("v")).select("gender", "v.*").where("value is not null").groupBy("part", "value")
    return rows.agg(*counts) if counts else rows.count().drop("count")


def train_gender_model(labelled: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, float]:
    """Log-likelihood ratio log P(f|M)/P(f|W) per feature, and the prior ratio."""
    totals = {r.gender: r.n for r in labelled.groupBy("gender").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_m, n_w = totals.get("M", 0), totals.get("W", 0)
    by_value = name_values(labelled, *[F.count(F.when(F.col("gender") == g, 1)).alias(c) for g, c in (("M", "m"), ("W", "w"))])
    counts = name_features(by_value).groupBy("feature").agg(F.sum("m").alias("m"), F.sum("w").alias("w"))
    counts = cut_lineage(counts)
    vocab = max(counts.count(), 1)
    llr = F.log((F.col("m") + alpha) / F.lit(n_m + alpha * vocab)) - F.log((F.col("w") + alpha) / F.lit(n_w + alpha * vocab))
    model = counts.select("feature", llr.alias("llr"))
    prior = math.log((n_m + 1) / (n_w + 1))
    return model, prior


def predict_gender(rows: DataFrame, model: DataFrame, prior: float) -> DataFrame:
    scores = name_features(name_values(rows)).join(broadcast_if_small(model), "feature")
    scores = cut_lineage(scores.groupBy("part", "value").agg(F.sum("llr").alias("s")))
    score = F.lit(prior)
    for c in NAME_PARTS:
        part = scores.where(F.col("part") == c).select(F.col("value").alias(c), F.col("s").alias(f"_{c}"))
        rows = rows.join(broadcast_if_small(part), c, "left")
        score = score + F.coalesce(f"_{c}", F.lit(0.0))
    return rows.select("Id", F.when(score >= 0, "M").otherwise("W").alias("predicted_gender"))


def build_infer_missing_gender(staff: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, float]:
    """(predictions for staff without a valid gender, held-out accuracy)."""
    staff = cut_lineage(staff)
    labelled = staff.where(F.col("gender").isin("M", "W"))
    held = keep_with_probability(draw(seed, "holdout", "Id"), HOLDOUT)
    train, test = labelled.where(~held), labelled.where(held)
    model, prior = train_gender_model(train)
    model = model.cache()
    checked = predict_gender(test, model, prior).join(test.select("Id", "gender"), "Id")
    acc = checked.agg(F.avg((F.col("predicted_gender") == F.col("gender")).cast("double"))).first()[0]
    unlabelled = staff.where(~F.coalesce(F.col("gender").isin("M", "W"), F.lit(False)))
    return predict_gender(unlabelled, model, prior), float(acc or 0.0)


def infer_missing_gender(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Predicted gender for staff whose gender is missing or invalid; the
    held-out accuracy is written to the run folder's ``metrics``."""
    staff = distinct_staff(read_table(spark, data_dir, "personnels"))
    predictions, accuracy = build_infer_missing_gender(staff, seed)
    _write_metrics(spark, f"{out_dir or work_folder(spark, 'infer_missing_gender')}/metrics", {"heldout_accuracy": accuracy})
    return predictions


# ---------------------------------------------------------------- feminine surnames

MAX_ENDING = 4
MIN_SUPPORT = 2


def _common_prefix_length(a: str, b: str):
    n = F.least(F.char_length(a), F.char_length(b))
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        F.lit(0),
        lambda acc, i: F.when(
            (acc == i - 1) & (i <= n) & (F.substring(F.col(a), i, F.lit(1)) == F.substring(F.col(b), i, F.lit(1))), i
        ).otherwise(acc),
    )


def rewrite_rules(pairs: DataFrame) -> DataFrame:
    """(ending, drop, append, n): rewrites seen per masculine ending."""
    lcp = _common_prefix_length("msurname", "wsurname")
    r = pairs.select(
        "msurname",
        (F.char_length("msurname") - lcp).alias("drop"),
        F.col("wsurname").alias("_w"),
        lcp.alias("_lcp"),
    ).withColumn("append", F.expr("substring(_w, _lcp + 1)"))
    endings = F.explode(
        F.array(*[F.struct(F.lit(k).alias("k"), F.substring("msurname", -k, k).alias("ending")) for k in range(1, MAX_ENDING + 1)])
    )
    e = r.select("drop", "append", endings.alias("_e"), F.char_length("msurname").alias("_len")).where(
        F.col("_len") >= F.col("_e.k")
    )
    return e.groupBy(F.col("_e.k").alias("k"), F.col("_e.ending").alias("ending"), "drop", "append").agg(
        F.count(F.lit(1)).alias("n")
    )


def best_rules(rules: DataFrame) -> DataFrame:
    """The most frequent rewrite per ending with enough support."""
    w = Window.partitionBy("k", "ending").orderBy(F.col("n").desc(), F.col("drop"), F.col("append"))
    total = F.sum("n").over(Window.partitionBy("k", "ending"))
    ranked = rules.withColumn("_total", total).withColumn("_r", F.row_number().over(w))
    return ranked.where((F.col("_r") == 1) & (F.col("_total") >= MIN_SUPPORT)).select("k", "ending", "drop", "append")


def predict_feminine(new: DataFrame, rules: DataFrame) -> DataFrame:
    """``new`` (msurname) with the predicted wsurname."""
    endings = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.substring("msurname", -k, k).alias("ending")) for k in range(1, MAX_ENDING + 1)]))
    cand = new.select("msurname", endings.alias("_e")).where(F.char_length("msurname") >= F.col("_e.k"))
    cand = cand.select("msurname", "_e.k", "_e.ending").join(broadcast_if_small(rules), ["k", "ending"])
    cand = cand.where(F.char_length("msurname") > F.col("drop"))
    chosen = cand.groupBy("msurname").agg(F.max(F.struct("k", "drop", "append")).alias("_b"))
    out = new.select("msurname").join(chosen, "msurname", "left")
    rewritten = F.concat(F.expr("substring(msurname, 1, char_length(msurname) - _b.drop)"), F.col("_b.append"))
    return out.select("msurname", F.coalesce(rewritten, F.concat("msurname", F.lit("а"))).alias("wsurname"))


def build_predict_feminine_surnames(surnames: DataFrame, lists: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, dict]:
    held = keep_with_probability(draw(seed, "holdout", "Id"), HOLDOUT)
    train, test = surnames.where(~held), surnames.where(held)
    rules = best_rules(rewrite_rules(train)).cache()
    checked = predict_feminine(test.select("msurname"), rules).join(
        test.select("msurname", F.col("wsurname").alias("_true")), "msurname"
    )
    ok = (F.col("wsurname") == F.col("_true")).cast("double")
    adjectival = F.col("msurname").endswith("ий") | F.col("msurname").endswith("ый")
    m = checked.agg(F.avg(ok).alias("all"), F.avg(F.when(adjectival, ok)).alias("adjectival")).first()
    metrics = {"heldout_accuracy": m["all"], "heldout_accuracy_ий_ый": m["adjectival"]}
    full_rules = best_rules(rewrite_rules(surnames))
    new = candidate_surnames(lists).select("msurname").join(surnames.select("msurname"), "msurname", "left_anti")
    return predict_feminine(new, full_rules), metrics


def predict_feminine_surnames(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Predicted feminine forms of the new surnames in the fetched lists;
    held-out accuracy is written to the run folder's ``metrics``."""
    predictions, metrics = build_predict_feminine_surnames(
        read_table(spark, data_dir, "surnames"), read_table(spark, data_dir, "surname_lists"), seed
    )
    _write_metrics(spark, f"{out_dir or work_folder(spark, 'predict_feminine_surnames')}/metrics", metrics)
    return predictions
