"""Named jobs taking ``(spark, tables_dir)``, with reference SQL for each in ``sql/``."""
