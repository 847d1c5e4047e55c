"""ledgerflow: Bitcoin block files to ledger tables and value-flow graphs on Spark.

The package turns raw ``blk*.dat`` block files into typed DataFrames of blocks,
transactions, inputs and outputs, resolves every input to the output it spends,
and derives payer-to-payee value flows, transaction graph edges, unspent
outputs, address balances and a family of ledger analytics.  Everything is a
function from DataFrames to DataFrames, so Catalyst plans the whole job.

Layout:

* ``sources``   -- block-file decoding, exported text readers, stored tables
* ``functions`` -- column functions: hashes, Base58Check addresses, time
* ``operators`` -- ledger joins, aggregations, graph and chain algorithms
* ``sinks``     -- CSV/text/Parquet writers
* ``plans``     -- whole jobs over a folder of tables, one per published query
* ``streaming`` -- Structured Streaming variants of the ledger jobs
"""

__version__ = "0.1.0"
