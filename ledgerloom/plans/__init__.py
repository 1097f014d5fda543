"""Job plans: each reads the stored tables of a chain folder and returns a DataFrame.

Every plan takes ``(spark, folder)``, where ``folder`` holds the stored tables as
``<name>.parquet``. Plans compose sources and operators lazily; nothing is collected
except commit metadata (a handful of block ranges per table).
"""
