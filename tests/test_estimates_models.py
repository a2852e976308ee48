from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kadry.plans import models
from kadry.sources.tables import read_table

BLANKS = "' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11) || chr(160)"


def test_gender_model_heldout_accuracy(spark, sf001):
    staff = read_table(spark, sf001, "personnels").dropDuplicates(["Id"])
    predictions, accuracy = models.build_infer_missing_gender(staff)
    assert accuracy >= 0.97
    unlabelled = staff.where(~F.coalesce(F.col("gender").isin("M", "W"), F.lit(False)))
    assert predictions.count() == unlabelled.count()
    assert {r.predicted_gender for r in predictions.collect()} <= {"M", "W"}


def test_feminine_surname_model_heldout_accuracy(spark, sf001):
    preds, metrics = models.build_predict_feminine_surnames(
        read_table(spark, sf001, "surnames"), read_table(spark, sf001, "surname_lists")
    )
    assert metrics["heldout_accuracy"] >= 0.95
    assert metrics["heldout_accuracy_ий_ый"] >= 0.90
    rows = preds.collect()
    assert rows and all(r.wsurname for r in rows)
    assert len({r.msurname for r in rows}) == len(rows)


def test_gender_scores_are_worked_out_once_a_value(spark):
    # Made-up staff: many namesakes, and one without a name.
    people = [(i, *("M", "Иванов", "Иван")) if i % 2 else (i, *("W", "Иванова", "Анна")) for i in range(100)] + [(100, None, None, None)]
    staff = spark.createDataFrame(people, "Id long, gender string, surname string, name string").withColumn("patronymic", F.lit(None).cast("string"))
    assert models.name_values(staff).count() == 4
    model, prior = models.train_gender_model(staff.where("gender is not null"))
    known = {r.feature: r.llr for r in model.collect()}
    assert len(known) == 16 and prior == 0
    got = {r.Id: r.predicted_gender for r in models.predict_gender(staff, model, prior).collect()}
    assert got == {i: gender or "M" for i, gender, *_ in people}
