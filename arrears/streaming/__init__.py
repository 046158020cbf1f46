"""Structured Streaming jobs.

Sources are read with ``readStream`` and their declared schemas. Each
micro-batch is handled with ``foreachBatch``: new ids are appended to a
de-duplication table partitioned by month or day (an anti-join limited to
the partitions the batch touches), and the result rows of exactly those
partitions are recomputed from it and swapped in. A replayed batch therefore changes
nothing, late rows land on their own day, and no per-key state grows
without bound in the state store. Progress lives in the checkpoint folder,
so a stopped job resumes where it stopped.
"""
