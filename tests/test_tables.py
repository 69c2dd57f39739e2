"""Catalog tables and partition writes: what is created, kept and left alone."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.operators.sinks import (
    create_table_if_absent,
    create_table_strict,
    declare_table,
    insert_by_position,
    overwrite_partitions,
    register_location,
    write_external_table,
    write_path,
)
from paddock.plans.table_jobs import work_database
from paddock.session import file_stamps, fresh_dir


def _local(path):
    return path.replace("file:", "")


def test_managed_table_refuses_a_second_create_and_drop_deletes_files(spark):
    db = work_database(spark)
    df = spark.createDataFrame([(1, "a")], "k BIGINT, v STRING")
    create_table_strict(df, f"{db}.t")
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {db}.t").where("col_name = 'Location'").first()[1]
    with pytest.raises(Exception):
        create_table_strict(spark.createDataFrame([(2, "b")], "k BIGINT, v STRING"), f"{db}.t")
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [(1, "a")]
    assert os.path.isdir(_local(location))
    spark.sql(f"DROP TABLE {db}.t")
    assert not os.path.exists(_local(location))


def test_create_if_absent_is_a_no_op_when_the_table_exists(spark):
    db = work_database(spark)
    assert create_table_if_absent(spark.createDataFrame([(1,)], "k INT"), f"{db}.once")
    assert not create_table_if_absent(spark.createDataFrame([(2,)], "k INT"), f"{db}.once")
    assert [r.k for r in spark.table(f"{db}.once").collect()] == [1]


def test_external_table_drop_keeps_files(spark):
    db = work_database(spark)
    path = fresh_dir(spark, "ext")
    write_external_table(spark.createDataFrame([(1,)], "k INT"), f"{db}.ext", path)
    spark.sql(f"DROP TABLE {db}.ext")
    assert [r.k for r in spark.read.parquet(path).collect()] == [1]


def test_insert_by_position_casts_and_refuses_overflow(spark):
    db = work_database(spark)
    declare_table(spark, f"{db}.typed", "race_year INT, team STRING, total_points INT, wins INT, rank INT")
    src = spark.createDataFrame(
        [(2020, "T", 12.5, 3, 1), (2020, "U", None, 0, 2), (2020, "V", -7.9, 0, 3)],
        "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT",
    )
    insert_by_position(src, f"{db}.typed")
    got = {r.team: r.total_points for r in spark.table(f"{db}.typed").collect()}
    assert got == {"T": 12, "U": None, "V": -7}
    big = spark.createDataFrame([(2020, "W", 1e12, 0, 1)], src.schema)
    with pytest.raises(Exception):
        insert_by_position(big, f"{db}.typed")


def test_dynamic_overwrite_leaves_other_partitions_and_registration_writes_nothing(spark):
    path = fresh_dir(spark, "races")
    df = spark.range(0, 30).select(F.col("id").alias("race_id"), (F.col("id") % 3 + 2020).cast("int").alias("race_year"))
    write_path(df, path, ["race_year"])
    before = file_stamps(spark, path)
    overwrite_partitions(
        spark.createDataFrame([(100, 2022)], "race_id BIGINT, race_year INT"), path, ["race_year"]
    )
    after = file_stamps(spark, path)
    for k, v in before.items():
        if k.startswith(("race_year=2020/", "race_year=2021/")):
            assert after[k] == v
    assert [r.race_id for r in spark.read.parquet(path).where("race_year = 2022").collect()] == [100]
    db = work_database(spark)
    table = register_location(spark, f"{db}.races", path, "race_id BIGINT, race_year INT", ["race_year"])
    assert table.count() == 21
    assert file_stamps(spark, path) == after


def test_a_taken_name_is_not_attached_to_another_folder(spark, workdir):
    for name in ("one", "two"):
        spark.range(3).write.parquet(f"{workdir}/{name}")
    table = f"attached_{abs(hash(workdir))}"
    assert register_location(spark, table, f"{workdir}/one", "id BIGINT").count() == 3
    assert register_location(spark, table, f"{workdir}/one", "id BIGINT").count() == 3
    with pytest.raises(ValueError):
        register_location(spark, table, f"{workdir}/two", "id BIGINT")
