"""Column expressions built from native Spark functions. None of them runs Python on executors."""
