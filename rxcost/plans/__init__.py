"""Jobs: silver and gold tables, data-quality checks, claims, prior-authorization and audit analytics.

Each module holds DataFrame-to-DataFrame transforms and, beside them, jobs of
the form ``job(spark, raw_dir) -> DataFrame`` that read a raw landing, run the
transforms and, where the table is part of a layer, replace it in the store.
"""
