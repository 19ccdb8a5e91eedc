"""Spark jobs for billing, ledger and collection analytics in multi-unit buildings.

``functions``  column expressions that parse and clean raw values
``sources``    raw feeds, ledger storage and published files
``operators``  DataFrame-to-DataFrame transformations
``jobs``       atomic, idempotent updates to a stored ledger
``streaming``  incremental updates to the same ledger as files arrive
``plans``      predefined queries of the form ``query(spark, folder)``
``llm``        text corpus preprocessing operators; nothing else depends on them
"""
