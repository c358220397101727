"""cardlake: card-payment data on Spark.

People hold cards and cards receive transactions. The package exports the
card store and the transaction log to day-partitioned Parquet (append,
partition-replacing and rerunnable incremental modes), posts transactions to
card balances in batch or as a stream, checks declared constraints, audits
exports against the source, and generates reproducible synthetic batches.

Every public function takes and returns DataFrames (or writes to a path the
caller passes); the session, paths, run times and seeds are always arguments.
"""

__version__ = "0.1.0"
