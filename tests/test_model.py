"""The name-to-sex model learns a spelling rule and is judged on held-out names."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from fixture_tables import line_rows, write_table
from tallyframe.plans import model


def test_model_learns_a_suffix_rule_on_held_out_names(spark, tmp_path):
    # Invented names for the test: girls' names end in "a", boys' in "o".
    stems = ["".join(p) for p in itertools.product("bdklmnrst", "aeiou", "lnrv")]
    lines = ['"year","name","percent","sex"']
    for stem in stems:
        lines.append(f'1950,"{stem.capitalize()}a",0.001,"girl"')
        lines.append(f'1950,"{stem.capitalize()}o",0.001,"boy"')
    write_table(spark, str(tmp_path), "name_fact_lines", line_rows("names/r0/yob1950.txt", lines))
    scored = model.name_gender_model(spark, str(tmp_path))
    held_out = scored.where("held_out")
    assert held_out.count() > 30
    accuracy = held_out.agg(F.avg((F.col("predicted_sex") == F.col("recorded_sex")).cast("double"))).first()[0]
    assert accuracy > 0.9
    assert scored.count() == 2 * len(stems)


def test_labels_follow_the_larger_share(spark):
    facts = spark.createDataFrame(
        [("Ann", "girl", 0.5), ("ANN", "boy", 0.1), ("Bo", "Boy", 0.2), ("Cy", "x", 0.3)],
        "name string, gender string, percent double",
    )
    got = {r["name"]: r["recorded_sex"] for r in model.labelled_names(facts).collect()}
    assert got == {"ANN": "girl", "BO": "boy"}


def test_spelling_predicts_the_sex_of_new_names(spark, data_root):
    scored = model.new_name_gender_model(spark, f"{data_root}/sf0.01").where("held_out")
    right = scored.agg(F.avg((F.col("predicted_sex") == F.col("recorded_sex")).cast("double")), F.count("name")).first()
    assert right[0] > 0.75 and right[1] > 20
