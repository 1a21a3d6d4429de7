"""Jobs over a folder of tables; every public function takes ``(spark, tables_dir)``."""
