"""Streaming jobs that update tables incrementally as extract files arrive.

Each job processes all new files and returns its output table. Rerun it with the same
``warehouse_dir`` to resume from its checkpoints, after an interruption or when more files arrive.

Data can arrive days late and no row may be dropped, so there are no watermarks. State is therefore
retained for every key, in RocksDB rather than on the heap, and the cost of a micro-batch depends
only on the data that it affects.
"""
