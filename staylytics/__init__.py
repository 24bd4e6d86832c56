"""staylytics: hotel booking, billing and receivables analytics on Apache Spark.

The package is organised by layer:

* ``sources``   -- explicit table schemas, readers, parameterised scans, cleaning loads
                   and the batch / JSON sinks;
* ``functions`` -- reusable column expressions (text normalisation, parsing of desk form
                   text, money formatting, masking) and the built-in default catalogues;
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: invoice summary, availability,
                   catalogues, customers, search, stays, workflow state, access, audit and the
                   desk command validators;
* ``plans``     -- runnable jobs of ``(spark, base_dir)`` that read the hotel tables, wire the
                   operators together with their business parameters and write their outputs;
* ``streaming`` -- Structured Streaming jobs over the desk event and request feeds.

Operators never collect fact rows to the driver and never read the wall clock: dates and
thresholds arrive as arguments or columns.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
