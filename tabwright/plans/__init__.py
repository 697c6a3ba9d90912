"""The jobs, one function per job; each entry point takes ``(spark, base_folder)``."""
