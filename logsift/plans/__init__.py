"""Jobs and reports over the stored log tables, each a function of
``(spark, tables_dir)`` returning a lazy DataFrame; see ``catalog`` for the
full list by name."""
