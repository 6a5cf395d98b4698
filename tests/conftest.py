from tests.support.fixtures import as_if_large, configure, folders, spark, warehouse

__all__ = ["as_if_large", "configure", "folders", "spark", "warehouse"]
