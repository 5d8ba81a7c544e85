import tests.conftest as shared

spark = shared.spark
