"""Named analytics jobs. Each job is a function ``(spark, data_dir) -> DataFrame`` that reads
``<data_dir>/<table>.parquet`` inputs and returns its result; jobs whose exact answer SQL
can state carry it as a DuckDB SQL constant beside the function."""
