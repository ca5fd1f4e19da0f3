"""ordersmith: clean messy customer, order and product tables and report on them with Spark.

The package is a set of lazy DataFrame functions:

* ``ordersmith.functions``  -- column expressions (text stripping, null tokens, date, amount,
  status and email parsing, money arithmetic and display formatting);
* ``ordersmith.sources``    -- readers that bind raw tables by column name, and sinks;
* ``ordersmith.operators``  -- reusable table operators (keep-latest dedup, exact grouped
  medians, null-spreading left joins, null profiles);
* ``ordersmith.plans``      -- the cleaning, enrichment, report, quality and dashboard plans;
* ``ordersmith.streaming``  -- incremental intake, running counts, streaming revenue and upserts;
* ``ordersmith.jobs``       -- one entry point per report, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
