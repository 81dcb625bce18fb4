"""CSV files keep every value."""

import os

from rentlens.plans import jobs, modelling
from rentlens.sources import read_csv, write_csv
from tests.conftest import data_dir


def test_made_up_values_survive(spark, scratch_dir):
    values = [None, "", " ", "ENGLISH ", " x", "01", "a\nb", "a\r\nb", 'say "x"', "back\\slash", "a,b", "é ", '""', "\\"]
    df = spark.createDataFrame(list(enumerate(values)), "n int, v string").repartition(2)
    path = os.path.join(scratch_dir, "values")
    write_csv(df, path)
    assert dict(map(tuple, read_csv(spark, path, df.schema).collect())) == dict(enumerate(values))


def test_modelling_table_survives(spark, scratch_dir):
    table = modelling.modelling_table(spark, data_dir("sf0.01"))
    path = os.path.join(scratch_dir, "model")
    write_csv(table, path)
    back = jobs.read_modelling_csv(spark, path)
    assert back.columns == table.columns
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, map(tuple, table.collect())))
    assert "last_arrears_status" not in read_csv(
        spark, path, jobs.MODELLING_SCHEMA).drop("last_arrears_status").columns
