"""wikilake: Spark jobs for wiki dumps, page views, edit histories and category links.

The package is a library of ``DataFrame -> DataFrame`` operators and of named jobs
built from them. Everything runs on the caller's ``SparkSession``.

Layout:

* ``sources``   readers and writers: parquet tables, XML dumps, title files, CSV, web API
* ``functions`` column expressions (time, text, wikitext, JSON bodies, hashing)
* ``operators`` reusable DataFrame operators (view log cleaning, top-k, graph walks,
  sketches, topic scoring, incremental stores)
* ``plans``     the named jobs, each ``job(spark, tables_dir, **params) -> DataFrame``
* ``streaming`` Structured Streaming jobs over the view log and the revision history
* ``llm``       operators that prepare text corpora for training language models
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
