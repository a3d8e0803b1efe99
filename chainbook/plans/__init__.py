"""Reports and jobs.

Every public function named after a report takes ``(spark, data_dir)``: it
reads the raw feeds and the registry from ``data_dir`` and returns the
report as a lazy DataFrame.  The ``build_*`` functions take a
:class:`~chainbook.sources.ledger.Ledger` instead, so the same logic runs on
the clean ledgers, on a stream's micro-batches or on test rows.
"""
