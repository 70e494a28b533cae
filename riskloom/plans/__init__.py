"""Ready-made jobs over a folder of landing tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns the report as a lazy DataFrame.
"""
