"""Stored tables that are partitioned by a column."""

from cartlens.sinks import several_open_files


def test_rows_are_not_sorted_by_folder_before_they_are_written(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.sql(f"CREATE TABLE by_year (id BIGINT, year BIGINT) USING parquet PARTITIONED BY (year) LOCATION '{tmp_path}/by_year'")
    try:
        with several_open_files(spark):
            plan = spark.sql("EXPLAIN INSERT INTO by_year SELECT id, id % 3 FROM range(9)").first()[0]
            spark.sql("INSERT INTO by_year SELECT id, id % 30 FROM range(90)")
        assert "Sort" not in plan
        assert spark.conf.get(name) == before
        # more folders than files kept open
        assert sorted(map(tuple, spark.table("by_year").collect())) == [(i, i % 30) for i in range(90)]
    finally:
        spark.sql("DROP TABLE by_year")
