"""ledgerloom: an EVM chain warehouse built from Spark DataFrame, SQL and Structured Streaming.

Raw JSON-RPC block and receipt payloads are flattened into block, transaction and log
tables, logs are decoded with contract ABIs, token metadata is read from contract calls,
and the results are joined into token transfers. Loads are incremental over committed
block ranges, with data-quality checks, profiling and time rollups alongside.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python tasks (JSON-RPC fetches, the ABI SQL functions) carry this package's code with
# them, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
