"""Statistical models of ad rates and audiences. Each job takes ``(spark, data_dir)``."""
